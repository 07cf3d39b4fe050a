"""Named queries that run each operator with production settings on a data directory's corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from airshed.llm.corpus import read_corpus_table
from airshed.llm.decontamination import flag_contaminated
from airshed.llm.lm_scoring import evaluate_language_model
from airshed.llm.minhash import cluster_similar_documents
from airshed.llm.near_duplicates import cluster_near_duplicates
from airshed.llm.packing import tokenize_and_chunk, pack_chunks
from airshed.llm.pii import BASE_PII_TYPES, find_personal_data
from airshed.llm.sharding import assign_shards
from airshed.llm.token_ids import get_vocabulary_path
from airshed.llm.token_store import read_token_store, write_token_store
from airshed.llm.toxicity import fit_severity_model, score_toxicity
from airshed.workspace import new_folder

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
SHARDS = 16
SHARD_DIMENSIONS = ("n_chars", "lang", "source")
FOLDS, HELD_OUT_FOLD = 7, 2


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and score each document's expected severity."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_severity_model(
        docs, read_corpus_table(spark, data_dir, "labels"), "toxic"
    )
    return score_toxicity(docs, model)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_and_chunk(
        read_corpus_table(spark, data_dir), get_vocabulary_path(VOCABULARY), END_ID
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a model trained on six of seven folds, and with the baseline."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    return evaluate_language_model(read_corpus_table(spark, data_dir), is_held_out)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through a token store and checksum each document's token ids."""
    store_dir = new_folder(spark, "token-store")
    docs = read_corpus_table(spark, data_dir)
    write_token_store(docs, store_dir, get_vocabulary_path(VOCABULARY), END_ID)
    return (
        read_token_store(spark, store_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def fingerprint_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with matching MinHash fingerprints and 80% shingle overlap."""
    return cluster_similar_documents(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items that have leaked into it."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot assignment.

    ``law`` records that shards are balanced by byte size. ``grown_shard`` is null because adding a
    shard rebuilds the partitioning tree, with no guarantee about which documents move.
    """
    manifest = assign_shards(
        read_corpus_table(spark, data_dir), SHARD_DIMENSIONS, shards=SHARDS
    )
    balance_by = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its lowest document id."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a digest for the base PII types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
