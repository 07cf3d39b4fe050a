"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels
and the benchmark, and processes the previous stage's full output. All but the last preserve their
input columns. See each stage's operator for how it handles null and empty texts, null IDs,
duplicate rows, extra columns and empty tables.

    python corpus_pipeline.py --data tables/ --output packed/
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32

from airshed.llm.corpus import read_corpus_table, stored
from airshed.llm.decontamination import drop_contaminated
from airshed.llm.near_duplicates import drop_near_duplicates
from airshed.llm.packing import tokenize_and_chunk, pack_chunks
from airshed.llm.pii import redact_personal_data
from airshed.llm.queries import END_ID, VOCABULARY
from airshed.llm.token_ids import get_vocabulary_path
from airshed.llm.toxicity import drop_toxic, fit_severity_model
from airshed.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents using a severity model fitted to the labeled data in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir)
    labels = read_corpus_table(spark, sf_dir, "labels")
    return drop_toxic(docs, fit_severity_model(training_docs, labels, "toxic"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, verbatim or with different numbers and names."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    length = coalesce(F.length("text").cast("bigint"), "n_chars")
    return redact_personal_data(docs).withColumn("n_chars", length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk with its token IDs, their checksum and its position in a 4096-token sequence."""
    chunks = tokenize_and_chunk(docs, get_vocabulary_path(VOCABULARY), END_ID)
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, scrub and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
