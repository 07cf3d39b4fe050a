import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from airshed.llm.corpus import read_corpus_table
from airshed.llm.queries import shard_manifest
from airshed.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS


def bytes_by_shard(manifest_df):
    """Return total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for shard, slot, size in collect_rows(manifest_df.select("shard", "slot", "size")):
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def expected_sizes_and_checksums(rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]


def test_query_balances_shard_sizes_and_splits_only_large_duplicate_groups(
    spark, medium_dir
):
    docs = collect_rows(read_corpus_table(spark, medium_dir).select("doc_id", "text"))
    manifest_df = shard_manifest(spark, medium_dir).cache()
    assert "Python" not in manifest_df._jdf.queryExecution().toString()
    assert_same_rows(
        manifest_df.select("doc_id", "size", "text_crc32"),
        expected_sizes_and_checksums(docs),
    )
    groups = collect_rows(
        manifest_df.groupBy("text_crc32").agg(count_distinct("shard"), F.sum("size"))
    )
    sizes = bytes_by_shard(manifest_df)
    max_group_size = max(size for *_, size in groups)
    assert all(
        num_shards == 1 or size > sizes.total() / 16 / 4
        for _, num_shards, size in groups
    )
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sizes.total() / 16) <= max_group_size for size in sizes.values()
    )


def test_shards_have_target_size_and_disjoint_bounding_boxes(spark):
    grid_df = spark.range(1600).selectExpr(
        "id AS doc_id",
        "lpad(id, 9, '0') AS text",
        "1000 + id % 40 AS x",
        "1000 + id DIV 40 AS y",
    )
    manifest_df = assign_shards(grid_df, ["x", "y"], target_bytes=4000).cache()
    assert bytes_by_shard(manifest_df) == dict.fromkeys(range(4), 4000)
    bounds = [agg_fn(axis) for axis in "xy" for agg_fn in (F.min, F.max)]
    boxes = collect_rows(
        manifest_df.join(grid_df, "doc_id").groupBy("shard").agg(*bounds).drop("shard")
    )
    assert {(right - left, top - bottom) for left, right, bottom, top in boxes} == {
        (19, 19)
    }
    assert all(a != b for a, b in combinations(boxes, 2))


def test_splits_skewed_key_and_duplicate_text_across_shards(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "lpad(if(id % 2 = 0, 0, id), 9, '0') AS text",
        "'only' AS source",
    )
    sizes = bytes_by_shard(assign_shards(docs_df, ["source"], shards=5))
    assert sizes == dict.fromkeys(range(5), 18_000)


def test_assigns_and_writes_every_edge_case_row(spark, odd_docs, tmp_path):
    year = expr(
        "get(array(double('NaN'), double('-Inf'), null, -1e308, 2020), int(doc_id % 5))"
    )
    docs_df = odd_docs.withColumn("year", year)
    manifest_df = assign_shards(docs_df, ["year", "size"], shards=3).cache()
    assert_same_rows(
        manifest_df.select("doc_id", "size", "text_crc32"),
        expected_sizes_and_checksums(EDGE_CASE_ROWS),
    )
    assert set(bytes_by_shard(manifest_df)) <= {0, 1, 2}

    write_shards(docs_df, manifest_df, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard")
    assert_same_rows(written_df, collect_rows(manifest_df.select("doc_id", "shard")))


def test_empty_input_returns_empty_manifest(no_docs):
    assert assign_shards(no_docs, ["size"], shards=4).collect() == []


@pytest.mark.parametrize(
    "sizing", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_requires_exactly_one_valid_sizing_option(no_docs, sizing):
    with pytest.raises(ValueError):
        assign_shards(no_docs, ["size"], **sizing)
