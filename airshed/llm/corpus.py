"""Corpus table schemas and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from airshed.operators.frames import broadcast_if_small
from airshed.session import configure
from airshed.sources.tables import table_path
from airshed.workspace import new_folder

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_MIN_SALTS = 256
_ROWS_PER_SALT = 250_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables in :data:`CORPUS_SCHEMAS` from a data directory."""
    return (
        configure(spark)
        .read.schema(CORPUS_SCHEMAS[name])
        .parquet(table_path(data_dir, name))
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the :func:`sanitise_text` output to avoid column name clashes."""
    return docs.select(col("doc_id").cast("bigint"), sanitise_text().alias("text"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage and read it back.

    Unlike a checkpoint, Parquet is columnar, so later reads benefit from column pruning.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``. Small id sets are broadcast to avoid a shuffle."""
    return _join_on_doc_id(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``ids``, using null-safe equality."""
    return _join_on_doc_id(docs, ids, "left_anti")


def number_within_groups(
    df: DataFrame, group_col: str, key_cols: list[str], output_col: str, row_count: int
) -> DataFrame:
    """Assign consecutive zero-based row numbers per group, in an order determined by ``key_cols``.

    Groups are salted to spread large ones across tasks, and each salt bucket is offset by the row
    count of the preceding buckets. ``df`` is read twice, so materialise it with :func:`stored`.
    """
    num_salts = max(_MIN_SALTS, row_count // _ROWS_PER_SALT)
    salted = df.withColumn("_salt", pmod(xxhash64(*key_cols), lit(num_salts)))
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy("_salt"))
    offsets = (
        salted.groupBy(group_col, "_salt")
        .count()
        .select(group_col, "_salt", (running_count - col("count")).alias("_start"))
    )
    row_index = (
        row_number().over(Window.partitionBy(group_col, "_salt").orderBy(*key_cols)) - 1
    )
    numbered = salted.join(offsets, [group_col, "_salt"]).withColumn(
        output_col, col("_start") + row_index
    )
    return numbered.drop("_salt", "_start")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    distinct_ids = broadcast_if_small(
        ids.select(col("doc_id").alias("listed")).distinct()
    )
    return docs.join(
        distinct_ids, docs["doc_id"].eqNullSafe(distinct_ids["listed"]), how
    )
