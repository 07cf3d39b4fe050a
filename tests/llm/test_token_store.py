import zlib

import numpy as np
import pytest

from airshed.errors import MalformedInputError
from airshed.llm.corpus import read_corpus_table
from airshed.llm.queries import END_ID, stored_token_ids
from airshed.llm.range_coder import ID_LIMIT, decode_block, encode_block
from airshed.llm.token_store import read_token_store, write_token_store
from airshed.operators.frames import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text

RNG = np.random.default_rng(1)
BLOCKS = {
    "one id": np.array([7]),
    "extremes": np.array([0, ID_LIMIT - 1] * 5),
    "constant": np.full(5000, 3),
    "one past a lane": RNG.integers(0, 50, 1025),
    "noise": RNG.integers(0, ID_LIMIT, 300_000),
    "skewed": np.minimum(RNG.zipf(1.3, 300_000), 49_000),
    "surprise at the end": np.r_[np.full(100_000, 9), np.arange(3000)],
}


def expected_stored_rows(rows, tokenize):
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = np.array(tokenize(text), "<u4")
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_round_trip(name):
    assert np.array_equal(decode_block(encode_block(BLOCKS[name])), BLOCKS[name])


@pytest.mark.parametrize("order", [0, 1, 2])
def test_each_context_order_compresses_predictable_ids(order):
    """An id determined by the previous ``order`` ids (16 values each) should cost almost no bits."""
    random_ids = np.random.default_rng(order).integers(0, 16, (100_000, order))
    sums = random_ids.sum(axis=1, keepdims=True) % 16
    ids = (np.hstack([random_ids, sums]) + 16 * np.arange(order + 1)).ravel()
    random_id_bits = order * np.log2(16 * (order + 1))
    assert 8 * len(encode_block(ids)) / len(random_ids) < random_id_bits + 0.25


@pytest.mark.parametrize("place", [0, 20, -30, -1])
def test_decode_detects_bit_flip(place):
    # Deliberately corrupt the block.
    block = bytearray(encode_block(BLOCKS["one past a lane"]))
    block[place] ^= 1
    with pytest.raises(MalformedInputError):
        decode_block(bytes(block))


@pytest.mark.parametrize("ids", [[], [ID_LIMIT]])
def test_encode_rejects_empty_or_out_of_range_ids(ids):
    with pytest.raises(ValueError):
        encode_block(np.array(ids, np.uint32))


def test_stored_token_ids_match_tokenizer_output(spark, medium_dir, ids_of):
    docs = collect_rows(read_corpus_table(spark, medium_dir).select("doc_id", "text"))
    expected = [
        (*row, zlib.crc32(ids)) for *row, ids in expected_stored_rows(docs, ids_of)
    ]
    assert_same_rows(stored_token_ids(spark, medium_dir), expected)


def test_edge_case_rows_round_trip_in_independently_decodable_blocks(
    spark, odd_docs, tokenizer_file, ids_of, tmp_path, use_settings
):
    use_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            BROADCAST_LIMIT_SETTING: "0",
        }
    )
    write_token_store(odd_docs, str(tmp_path), tokenizer_file, END_ID, block_ids=100)
    expected = list(expected_stored_rows(EDGE_CASE_ROWS, ids_of))
    assert_same_rows(read_token_store(spark, str(tmp_path)), expected)

    blocks = spark.read.parquet(f"{tmp_path}/blocks").orderBy(
        "segment", "start_in_segment"
    )
    decoded = [
        decode_block(block).tobytes()
        for (block,) in collect_rows(blocks.select("coded"))
    ]
    assert len(decoded) > 4
    assert b"".join(decoded) == b"".join(row[3] for row in expected)


def test_skewed_doc_id_is_split_across_tasks_preserving_order(
    spark, tokenizer_file, ids_of, tmp_path, use_settings
):
    use_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None, generate_text(30, seed)) for seed in range(200)]
    write_token_store(documents(spark, rows), str(tmp_path), tokenizer_file, END_ID)
    assert spark.read.parquet(f"{tmp_path}/segments").count() > 4
    assert_same_rows(
        read_token_store(spark, str(tmp_path)), list(expected_stored_rows(rows, ids_of))
    )


def test_empty_input_writes_empty_store(spark, no_docs, tokenizer_file, tmp_path):
    write_token_store(no_docs, str(tmp_path), tokenizer_file, END_ID)
    assert read_token_store(spark, str(tmp_path)).count() == 0
