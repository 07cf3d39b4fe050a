"""Size-balanced sharding that co-locates similar metadata, using k-d tree partitioning.

The tree is built level by level. Each node is split along its widest dimension at the exact
byte-weighted median, which a few histogram passes find for all nodes of the level at once. Only
one row per node is collected to the driver, and everything runs as built-in expressions.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    call_function,
    coalesce,
    col,
    crc32,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from airshed.functions.numbers import finite_or_null
from airshed.llm.corpus import number_within_groups, stored, sanitise_text
from airshed.operators.frames import (
    broadcast_if_small,
    column_named,
    with_columns_no_pushdown,
)

# A key is a coordinate followed by a tie-breaking hash, so that skewed values can be split too.
_COORDINATE_BITS = 20
_TIEBREAK_BITS = 40
_HISTOGRAM_BINS = 2048
_MAX_UNSPLIT_GROUP_FRACTION = 0.25

# A lookup table keyed by node id. A node's id is the number of its first shard.
_ByNode = dict[int, dict[str, int]]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Nodes are split until they hold about ``target_bytes``. Alternatively, pass ``shards`` to
    divide the corpus into that many shards. A row's size is its text's UTF-8 byte length plus one,
    so a null or empty text has size 1. Slots are numbered from 0 within each shard.

    ``dimensions`` lists the metadata columns to split on. Numeric values are log-scaled, with null
    treated as 0; other values are hashed. Duplicate texts share a shard unless their combined size
    exceeds a quarter of the target. Rows with the same id and text, including null ids, always
    share a shard, and each gets its own slot. Texts are never split, so a very long one may push
    its shard over the target. Other columns are ignored. Empty input returns an empty manifest.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("Give either target_bytes or shards, as a positive number.")
    if not dimensions:
        raise ValueError("Name at least one metadata column to split along.")
    features = stored(_compute_doc_features(docs, dimensions), "shard-rows")
    stats = features.agg(
        F.count("*").alias("rows"), *_size_and_bounds_aggs("place", len(dimensions))
    ).first()
    total_bytes = stats.total or 1
    shards = shards or -(-total_bytes // target_bytes)
    points = stored(
        _with_dimension_keys(features, stats.lows, stats.highs, total_bytes / shards),
        "shard-points",
    )

    leaf_counts = {0: shards}
    points = points.withColumn("shard", lit(0))
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        splits = _find_node_splits(points, leaf_counts, len(dimensions))
        split = _lookup_node_entry(splits, "axis", "cut", "left_leaves")
        shard_offset = when(
            _key_for_axis(split["axis"]) > split["cut"], split["left_leaves"]
        ).otherwise(0)
        points = with_columns_no_pushdown(
            points, shard=(col("shard") + shard_offset).cast("int")
        )
        left_counts = {node: split["left_leaves"] for node, split in splits.items()}
        leaf_counts = left_counts | {
            node + left: leaf_counts[node] - left for node, left in left_counts.items()
        }

    manifest = points.drop("keys")
    numbered = number_within_groups(
        manifest, "shard", ["doc_id", "text_crc32"], "slot", stats.rows
    )
    return numbered.select(*manifest.columns, "slot")


def write_shards(docs: DataFrame, manifest: DataFrame, folder: str) -> None:
    """Write ``docs`` to a new folder as Parquet, partitioned by shard."""
    assignments = manifest.select(
        col("doc_id").alias("home_id"), "text_crc32", "shard"
    ).distinct()
    rows = docs.drop("shard").select(struct("*").alias("row"))
    join_condition = col("row.doc_id").eqNullSafe(col("home_id")) & (
        crc32(sanitise_text("row.text")) == col("text_crc32")
    )
    sharded = rows.join(broadcast_if_small(assignments), join_condition).select(
        "row.*", "shard"
    )
    sharded.hint("rebalance", "shard").write.parquet(folder, partitionBy="shard")


def _compute_doc_features(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    def to_coordinate(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return xxhash64(column_named(name)).cast("double")
        return asinh(
            coalesce(finite_or_null(column_named(name).cast("double")), lit(0.0))
        )

    coordinates = array(*map(to_coordinate, dimensions)).alias("place")
    return docs.select("doc_id", sanitise_text().alias("text"), coordinates).select(
        "doc_id",
        (octet_length("text").cast("bigint") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        xxhash64("text").alias("group"),
        "place",
    )


def _size_and_bounds_aggs(vector_column: str, num_axes: int) -> list[Column]:
    """Return aggregate expressions for the rows' total size and bounding box."""
    return [
        F.sum("size").alias("total"),
        array(*(F.min(col(vector_column)[axis]) for axis in range(num_axes))).alias(
            "lows"
        ),
        array(*(F.max(col(vector_column)[axis]) for axis in range(num_axes))).alias(
            "highs"
        ),
    ]


def _with_dimension_keys(
    features: DataFrame, lows: list, highs: list, target_bytes: float
) -> DataFrame:
    """Add an integer key per dimension. Small groups of duplicate texts share the same keys."""
    duplicate_groups = (
        features.groupBy("group")
        .agg(
            F.sum("size").alias("bytes"),
            F.min("place").alias("shared"),
            F.count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    coordinates = coalesce("shared", "place")
    is_small_group = col("bytes") <= _MAX_UNSPLIT_GROUP_FRACTION * target_bytes
    tiebreaker = when(is_small_group, col("group")).otherwise(
        xxhash64("group", "doc_id")
    )

    def build_key(axis: int) -> Column:
        span = highs[axis] - lows[axis] if highs[axis] != lows[axis] else 1.0
        scaled = (coordinates[axis] - lit(lows[axis])) / span
        coordinate = floor(scaled * ((1 << _COORDINATE_BITS) - 1))
        return shiftleft(coordinate, _TIEBREAK_BITS) + shiftrightunsigned(
            tiebreaker, 64 - _TIEBREAK_BITS
        )

    keys = array(*map(build_key, range(len(lows)))).alias("keys")
    joined = features.join(broadcast_if_small(duplicate_groups), "group", "left")
    return joined.select("doc_id", "size", "text_crc32", keys)


def _find_node_splits(
    points: DataFrame, leaf_counts: dict[int, int], num_axes: int
) -> _ByNode:
    """Find each non-empty node's widest ``axis`` and its ``cut``; keys <= ``cut`` go left.

    A node with an odd leaf count is split in proportion to its children's leaves, not in half.
    """
    searches = {}
    for node, total_bytes, lows, highs in (
        points.groupBy("shard").agg(*_size_and_bounds_aggs("keys", num_axes)).collect()
    ):
        if node in leaf_counts:
            axis = max(range(num_axes), key=lambda axis: highs[axis] - lows[axis])
            target_offset = total_bytes * (leaf_counts[node] // 2) // leaf_counts[node]
            searches[node] = dict(
                axis=axis, low=lows[axis], high=highs[axis], wanted=target_offset
            )

    splits = {}
    while searches:
        for node, low, high, bytes_before, bin_bytes in _find_median_bins(
            points, searches
        ).collect():
            search = searches.pop(node)
            target_offset = search["wanted"] - bytes_before
            if low < high:
                searches[node] = search | {
                    "low": low,
                    "high": high,
                    "wanted": target_offset,
                }
            else:
                cut = low if 2 * target_offset >= bin_bytes else low - 1
                splits[node] = dict(
                    axis=search["axis"], cut=cut, left_leaves=leaf_counts[node] // 2
                )
    return splits


def _find_median_bins(points: DataFrame, searches: _ByNode) -> DataFrame:
    """Narrow each node's key range to the histogram bin containing its target byte offset."""
    search = _lookup_node_entry(searches, "axis", "low", "high", "wanted")
    key = _key_for_axis(search["axis"])
    bin_width = (
        call_function("div", search["high"] - search["low"], lit(_HISTOGRAM_BINS)) + 1
    )
    cumulative_bytes = F.sum("weight").over(Window.partitionBy("shard").orderBy("low"))
    return (
        points.filter(key.between(search["low"], search["high"]))
        .groupBy(
            "shard", call_function("div", key - search["low"], bin_width).alias("bin")
        )
        .agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("size").alias("weight"),
        )
        .select(
            "shard",
            "low",
            "high",
            (cumulative_bytes - col("weight")).alias("before"),
            "weight",
        )
        .filter((search["wanted"] - col("before")).between(0, col("weight") - 1))
    )


def _key_for_axis(axis: Column) -> Column:
    return get("keys", axis.cast("int"))


def _lookup_node_entry(table: _ByNode, *fields: str) -> Column:
    """Return the entry for a row's node, or null. The table is embedded as one JSON literal."""
    entries = json.dumps([table.get(node) for node in range(max(table, default=0) + 1)])
    entry_schema = ", ".join(f"{field}: bigint" for field in fields)
    return get(from_json(lit(entries), f"array<struct<{entry_schema}>>"), "shard")
