import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm.corpus import read_corpus_table
from airshed.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    plan_slots,
)
from airshed.llm.queries import END_ID, packed_pieces
from tests.comparing import assert_same_rows, collect_rows


def reference_best_fit_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            i for i, fill in enumerate(fills) if fill + length <= capacity
        ]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += length
        else:
            fills.append(length)
    return sorted(fills)


def validate_sequence_fills(slots):
    """Assert (sequence, offset, length) slots are contiguous and return sorted sequence lengths."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(slots):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills) == list(range(len(fills)))
    return sorted(fills.values())


def expected_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array(encode(text), "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    slots = []
    for run in plan_slots(Counter(lengths), 20):
        for i in range(run.end_rank - run.first_rank):
            sequence_index, slot_index = divmod(i, run.per_sequence)
            offset = run.first_offset + slot_index * run.length
            slots.append((run.first_sequence + sequence_index, offset, run.length))
    assert sorted(length for *_, length in slots) == sorted(lengths)
    assert validate_sequence_fills(slots) == reference_best_fit_fills(lengths, 20)


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // length for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 30_000


@pytest.mark.parametrize("length", [0, 21, None])
def test_plan_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError):
        plan_slots({length: 1}, 20)


def test_query_packing_matches_best_fit_decreasing(spark, medium_dir, ids_of):
    docs = collect_rows(read_corpus_table(spark, medium_dir).select("doc_id", "text"))
    expected = [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected_chunks(docs, ids_of, 4096)
    ]
    packed_rows = collect_rows(packed_pieces(spark, medium_dir))
    assert_same_rows([row[:5] for row in packed_rows], expected)
    fills = validate_sequence_fills((row[5], row[6], row[3]) for row in packed_rows)
    assert fills == reference_best_fit_fills([chunk[3] for chunk in expected], 4096)


def test_packs_and_assembles_every_edge_case_row(odd_docs, tokenizer_file, ids_of):
    packed_df = pack_chunks(
        tokenize_and_chunk(odd_docs, tokenizer_file, END_ID, 500), 500
    )
    rows = collect_rows(packed_df)
    expected = expected_chunks(
        collect_rows(odd_docs.select("doc_id", "text")), ids_of, 500
    )
    assert_same_rows([row[:5] for row in rows], expected)
    assert max(validate_sequence_fills((row[5], row[6], row[3]) for row in rows)) == 500

    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for *_, ids, sequence_id, offset in rows:
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_handles_skewed_lengths_and_conflicting_columns(spark):
    chunks_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "if(id % 2 = 0, 7, 1 + id % 50) AS length",
        "'r' AS rank",
        "'o' AS offset",
    )
    packed_rows = collect_rows(
        pack_chunks(chunks_df, 64).select("sequence_id", "offset", "length", "rank")
    )
    assert Counter(row[3] for row in packed_rows) == {"r": 30_000}
    assert max(validate_sequence_fills(row[:3] for row in packed_rows)) == 64


def test_empty_input_returns_no_chunks(no_docs, tokenizer_file):
    assert pack_chunks(tokenize_and_chunk(no_docs, tokenizer_file, END_ID)).count() == 0
