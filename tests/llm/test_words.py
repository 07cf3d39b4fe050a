import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airshed.llm.batches import slice_batch
from airshed.llm.token_ids import WordTokenizer, get_vocabulary_path
from airshed.llm.words import (
    to_weighted_sets,
    letters_and_digits,
    not_space,
    shingles,
    split_words,
)
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, shingle_counts, tokens

TEXT_LISTS = st.lists(
    st.text("abAB éÉжЖ漢\n\t\x00", max_size=120), min_size=1, max_size=8
)


@settings(max_examples=200)
@given(TEXT_LISTS)
def test_hashes_match_iff_words_are_equal_ignoring_case(texts):
    words = split_words(pa.array(texts), not_space)
    expected = [word for text in texts for word in tokens(text.lower())]
    assert np.diff(words.bounds).tolist() == [len(tokens(text)) for text in texts]
    pairs = set(zip(expected, words.hashes, strict=True))
    assert len(pairs) == len(set(expected)) == len(set(words.hashes))


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(split_words(pa.array(variants), not_space).hashes)) == 100


@settings(max_examples=200)
@given(TEXT_LISTS)
def test_shingles_are_counted_within_each_text(texts):
    weighted_sets = to_weighted_sets(*shingles(pa.array(texts), 5))
    for i, text in enumerate(texts):
        counts = weighted_sets.part(i, i + 1).weights
        assert sorted(counts) == sorted(shingle_counts(text).values())


def test_punctuation_splits_words_but_not_numbers():
    words = split_words(
        pa.array(["“Él” paid—1,000.50, then left."]), letters_and_digits
    )
    decoded = [
        bytes(words.lowered[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert decoded == ["él", "paid", "1,000.50", "then", "left"]


def test_slice_batch_preserves_rows_and_bounds_slice_size():
    texts = ["x" * size for size in (10, 3000, 400, 400, 400, 0, 900)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in slice_batch(pa.record_batch({"text": texts}), 1000)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[1:])) <= 1000 for chunk in chunks)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name):
    reference = Tokenizer.from_file(get_vocabulary_path(name))
    small_cache_tokenizer = WordTokenizer(reference.to_str(), slots=64)

    def assert_ids_match(texts):
        ids, offsets = small_cache_tokenizer.encode(pa.array(["unused", *texts])[1:])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match([(text or "")[:9000] for _, text in EDGE_CASE_ROWS])
    for seed in range(3):
        assert_ids_match([generate_text(200, seed), "a ́b 's Σ ΑΣ Σ"])
    european_text = st.text(st.characters(max_codepoint=0x520))
    text_strategy = st.text() | european_text | st.text("aJsßİΣéЖ\u030c .,'!<|")
    settings(max_examples=500)(
        given(st.lists(text_strategy, min_size=1, max_size=5))(assert_ids_match)
    )()
