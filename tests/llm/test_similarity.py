import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from airshed.llm.banding import weighted_jaccard, cluster_by_similarity
from airshed.llm.corpus import read_corpus_table
from airshed.llm.minhash import (
    MinHash,
    estimate_jaccard,
    cluster_similar_documents,
    with_fingerprints,
)
from airshed.llm.near_duplicates import (
    DartMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from airshed.llm.queries import fingerprint_matches, near_duplicates
from airshed.llm.words import GOLDEN_GAMMA, WeightedSets, mix64
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    brute_force_clusters,
    damped_weights,
    documents,
    generate_text,
    set_weights,
    similarity,
    generate_words,
)


@dataclass(frozen=True)
class SingleBucketHasher(DartMinHash):
    """Hash every text to the same bucket, the worst case for LSH banding."""

    def signatures(self, sets):
        return np.zeros((len(sets), self.band_rows), np.uint64)


def apply_random_edits(words, num_edits, seed):
    edited = list(words)
    for i in random.Random(seed).sample(range(len(edited)), num_edits):
        edited[i] = f"edit{seed}"
    return edited


def make_adversarial_corpus():
    """Build a corpus of chained edits, near-threshold variants and texts sharing only a passage."""
    texts, revision, passage = (
        [],
        generate_words(150, "chain"),
        generate_words(100, "passage"),
    )
    for step in range(12):
        texts.append(revision := apply_random_edits(revision, 2, step))
    texts += [
        apply_random_edits(generate_words(120, "crowd"), seed % 4, seed)
        for seed in range(60)
    ]
    texts += [passage + generate_words(4 + seed, seed) for seed in range(40)]
    texts += [
        generate_words(8, "tie"),
        generate_words(9, "tie"),
        generate_words(10, "refrain") * 9,
        generate_words(10, "refrain") * 3,
    ]
    random.Random(0).shuffle(texts)
    return {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}


def test_minhash_signature_is_minimum_of_each_hash_function():
    hasher = MinHash(bands=2, band_rows=2)
    sets = hasher.sets(pa.array(["", generate_text(70_000, 1), generate_text(9, 2)]))
    coefficients = mix64(np.arange(1, 9, dtype=np.uint64) * GOLDEN_GAMMA).tolist()
    for row, signature in enumerate(hasher.signatures(sets)):
        keys = (sets.part(row, row + 1).hashes >> 32).tolist()
        hash_params = zip(coefficients[::2], coefficients[1::2], strict=True)
        minima = [min((a * x + b) % 2**64 >> 32 for x in keys) for a, b in hash_params]
        assert signature.tolist() == minima


@pytest.mark.parametrize(
    ("hasher", "weights_of"), [(MinHash, set_weights), (DartMinHash, damped_weights)]
)
@pytest.mark.parametrize("length", [7, 60, 9000])
def test_signature_match_rate_approximates_jaccard_similarity(
    hasher, weights_of, length
):
    shared = generate_text(length, "shared") + " "
    texts = [
        3 * shared + generate_text(length // 2, 1),
        shared + generate_text(length // 3, 2),
    ]
    hasher = hasher(bands=400)
    sets = hasher.sets(pa.array(texts))
    expected = similarity(*map(weights_of, texts))
    assert weighted_jaccard(sets.part(0, 1), sets.part(1, 2))[0] == pytest.approx(
        expected
    )
    assert np.equal(*hasher.signatures(sets)).mean() == pytest.approx(
        expected, abs=0.035
    )


def test_dart_minhash_supports_fractional_weights_and_hashes_sets_independently():
    hashes = np.tile(np.sort(mix64(np.arange(1, 4, dtype=np.uint64))), 2)
    sets = WeightedSets(
        hashes, np.array([0.2, 1.0, 6.5, 0.7, 2.5, 3.0]), np.array([0, 3, 6])
    )
    hasher = DartMinHash(bands=500)
    assert np.equal(*hasher.signatures(sets)).mean() == pytest.approx(
        4.2 / 9.7, abs=0.03
    )
    assert np.array_equal(
        hasher.signatures(sets)[1:], hasher.signatures(sets.part(1, 2))
    )


@pytest.mark.parametrize(
    ("hasher", "weights_of"),
    [
        (MinHash(), set_weights),
        (DartMinHash(), damped_weights),
        (SingleBucketHasher(), damped_weights),
    ],
)
def test_clusters_match_brute_force(spark, hasher, weights_of):
    texts = make_adversarial_corpus()
    expected = brute_force_clusters(texts, weights_of)
    assert 20 < len(set(expected.values())) < 80
    assert_same_rows(
        cluster_by_similarity(documents(spark, texts.items()), hasher), expected.items()
    )


@pytest.mark.parametrize(
    ("query", "weights_of"),
    [(fingerprint_matches, set_weights), (near_duplicates, damped_weights)],
)
def test_queries_match_brute_force(spark, data_root, query, weights_of):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_rows(read_corpus_table(spark, data_dir).select("doc_id", "text"))
    )
    assert_same_rows(
        query(spark, data_dir), brute_force_clusters(texts, weights_of).items()
    )


def test_assigns_cluster_to_every_edge_case_row(odd_docs):
    cluster_ids = {
        (2, ""): 1,
        (3, EDGE_CASE_ROWS[2][1]): 1,
        (None, None): 1,
        (6, EDGE_CASE_ROWS[5][1]): 5,
    }
    expected = [(row[0], cluster_ids.get(row, row[0])) for row in EDGE_CASE_ROWS]
    assert_same_rows(cluster_similar_documents(odd_docs), expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    near_duplicate_df = odd_docs.filter("doc_id = 4").withColumns(
        {"doc_id": lit(40), "text": concat("text", lit(" more"))}
    )
    expected_df = odd_docs.filter(
        "doc_id IS NULL OR doc_id NOT IN (2, 3, 6)"
    ).distinct()
    assert_same_rows(
        drop_near_duplicates(odd_docs.union(near_duplicate_df)),
        collect_rows(expected_df),
    )


def test_empty_input_returns_no_clusters_or_fingerprints(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
    assert with_fingerprints(no_docs, hash="text").collect() == []


def test_fingerprints_cover_full_text(spark, odd_docs):
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    pairs = [(None, ""), ("A b\nc", "a B c"), ("a", "b"), (LONG_TEXT, first_half)]
    fingerprints_df = with_fingerprints(
        make_df(spark, "a string, b string", pairs), a="a", b="b"
    )
    estimates = [
        value
        for (value,) in collect_rows(fingerprints_df.select(estimate_jaccard("a", "b")))
    ]
    assert estimates == [1, 1, 0, pytest.approx(0.5, abs=0.1)]
    overwritten_df = with_fingerprints(odd_docs, hash="text")
    assert overwritten_df.filter("length(hash) = 768").count() == len(EDGE_CASE_ROWS)
