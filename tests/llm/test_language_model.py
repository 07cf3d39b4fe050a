import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from airshed.llm import lm_scoring
from airshed.llm.context_mixing import ORDERS, Mixer
from airshed.llm.corpus import read_corpus_table
from airshed.llm.lm_scoring import (
    evaluate_language_model,
    score_documents,
    train_language_model,
)
from airshed.llm.queries import language_model_scores
from airshed.llm.word_baseline import count_words, score_by_frequency
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, generate_text, tokens

PHRASES = [
    "the cat sat down",
    "a dog ran off",
    "my old hat flew away",
    "we all sang well",
]


def make_story(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=30))


def lower_tokens(text):
    return [*tokens((text or "").encode().lower().decode()), None]


def reference_baseline_scores(rows, is_held_out):
    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    counts = Counter(token for text in train_texts for token in lower_tokens(text))
    total = counts.total()
    for doc_id, text in rows:
        freqs = [counts[token] for token in lower_tokens(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        yield doc_id, is_held_out(doc_id), len(freqs), sum(
            map(bool, freqs)
        ), total, score


def extract_byte_windows(data):
    spans = (data[i : i + 6] for i in range(len(data) - 5))
    return np.array([int.from_bytes(span, "little") for span in spans])


def coded(text):
    return "".join(f"{word} " for word in lower_tokens(text)[:-1]).encode() + b"\n"


def compute_window_costs(spark, model, windows):
    windows_df = make_df(
        spark, "window bigint", [(window,) for window in windows.tolist()]
    )
    costs = dict(collect_rows(model.costs(windows_df)))
    return np.array([costs[window] for window in windows.tolist()])


def iter_context_bits(text):
    data = b"\n" * 5 + coded(text)
    for i in range(5, len(data)):
        contexts = [data[i - order : i] for order in range(ORDERS)]
        for shift in range(7, -1, -1):
            yield contexts, (data[i] | 0x100) >> shift + 1, data[i] >> shift & 1


@pytest.fixture(scope="module")
def stories(spark):
    return documents(
        spark, [(n, f"{make_story(n)} {generate_text(10, n)}") for n in range(300)]
    )


@pytest.fixture(scope="module")
def model(stories):
    return train_language_model(stories)


@pytest.mark.parametrize("context", [b"\n" * 5, b"e cat", b"zq\xff\x00j"])
def test_next_byte_probabilities_sum_to_one(spark, model, context):
    windows = np.concatenate(
        [extract_byte_windows(context + bytes([byte])) for byte in range(256)]
    )
    assert np.exp2(-compute_window_costs(spark, model, windows)).sum() == pytest.approx(
        1
    )


@pytest.mark.parametrize("broadcast_windows", [0, 200, 1_000_000])
def test_deduplicated_window_scoring_matches_per_byte_scoring(
    spark, model, broadcast_windows
):
    texts = [make_story("a"), "", "", "  The\tCAT é\n", generate_text(100, 1)]
    doc_windows = [extract_byte_windows(b"\n" * 5 + coded(text)) for text in texts]
    costs = compute_window_costs(spark, model, np.concatenate(doc_windows))
    doc_costs = np.split(costs, np.cumsum([len(coded(text)) for text in texts[:-1]]))
    expected = [
        (float(-bits.sum() * math.log10(2)), float(bits.mean())) for bits in doc_costs
    ]
    docs_df = documents(spark, [(None, text) for text in texts]).coalesce(1)
    scores_df = score_documents(docs_df, model, broadcast_windows)
    assert_same_rows(scores_df.select("score", "bits_per_byte"), expected)


def test_windows_are_preserved_across_sort_batches(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_SORTED_AT_ONCE", 97)
    texts = [make_story("a"), "", "  The\tCAT é\n", generate_text(100, 1)]
    actual = Counter()
    for windows, counts, rows in lm_scoring._distinct_windows(pa.array(texts)):
        actual.update(
            zip(rows.tolist(), np.repeat(windows, counts).tolist(), strict=True)
        )
    doc_windows = (
        extract_byte_windows(b"\n" * 5 + coded(text)).tolist() for text in texts
    )
    assert actual == Counter(
        (row, window) for row, windows in enumerate(doc_windows) for window in windows
    )


def test_text_longer_than_sort_batch_is_fully_scored(spark, model):
    text = "the cat zq " * 600_000
    ((*_, score, bits_per_byte),) = collect_rows(
        score_documents(documents(spark, [(1, text)]), model)
    )
    costs = compute_window_costs(
        spark, model, extract_byte_windows(b"\n" * 5 + coded("the cat zq " * 2))
    )
    bits = costs.sum() + 599_998 * costs[11:22].sum()
    assert (score, bits_per_byte) == pytest.approx(
        (-bits * math.log10(2), bits / (len(text) + 1))
    )


def test_each_context_uses_only_its_own_counts(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_WINDOWS_PER_BLOCK", 300)
    train_texts = [f"{make_story(n)} {generate_text(30, n)}" for n in range(20)]
    counts = Counter(
        (context, node, bit)
        for text in train_texts
        for contexts, node, bit in iter_context_bits(text)
        for context in contexts
    )

    def reference_score(text):
        knots, score = np.arange(-12, 13), 0
        for contexts, node, bit in iter_context_bits(text):
            bit_counts = [
                (counts[c, node, bit], counts[c, node, 1 - bit]) for c in contexts
            ]
            logit = np.mean(
                [math.log((same + 0.2) / (other + 0.2)) for same, other in bit_counts]
            )
            interpolated_prob = np.interp(logit, knots, 1 / (1 + np.exp(-knots)))
            score += math.log10((1 / (1 + math.exp(-logit)) + interpolated_prob) / 2)
        return score

    trained_model = train_language_model(documents(spark, list(enumerate(train_texts))))
    texts = [train_texts[0], generate_text(60, "new"), "ζωή 7#q ~Ж"]
    scores_df = score_documents(
        documents(spark, list(enumerate(texts))), replace(trained_model, mixer=Mixer())
    )
    expected = {n: reference_score(text) for n, text in enumerate(texts)}
    assert dict(collect_rows(scores_df.select("doc_id", "score"))) == pytest.approx(
        expected, rel=1e-5
    )


def test_held_out_cost_is_near_entropy_and_sensitive_to_word_order(spark, model):
    shuffled = make_story("new").split()
    random.Random(0).shuffle(shuffled)
    docs_df = documents(spark, [(0, make_story("new")), (1, " ".join(shuffled))])
    bits_per_byte = dict(
        collect_rows(score_documents(docs_df, model).select("doc_id", "bits_per_byte"))
    )
    assert bits_per_byte[0] < 0.25
    assert bits_per_byte[1] > 4 * bits_per_byte[0]


def test_model_is_independent_of_partitioning(stories, model, use_settings):
    use_settings({"spark.sql.shuffle.partitions": "3"})
    retrained = train_language_model(stories.repartition(5))
    assert_same_rows(retrained.windows, collect_rows(model.windows))
    assert_same_rows(
        retrained.costs(retrained.windows), collect_rows(model.costs(model.windows))
    )
    assert retrained.mixer.to_sums() == pytest.approx(model.mixer.to_sums())


def test_query_baseline_matches_reference_and_model_generalises(spark, medium_dir):
    docs = collect_rows(read_corpus_table(spark, medium_dir).select("doc_id", "text"))
    rows = collect_rows(language_model_scores(spark, medium_dir))
    expected = reference_baseline_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row[6] < 0 for row in rows)
    assert np.median([row[7] for row in rows if row[1]]) < 2.5


def test_baseline_is_independent_of_broadcast_size(odd_docs):
    vocabulary = count_words(odd_docs.filter("doc_id > 4"))
    small_broadcast_df, large_broadcast_df = (
        score_by_frequency(odd_docs, vocabulary, count) for count in (3, 10_000)
    )
    assert_same_rows(small_broadcast_df, collect_rows(large_broadcast_df))


def test_scores_every_edge_case_row(odd_docs):
    rows = collect_rows(evaluate_language_model(odd_docs, col("doc_id") == 5))
    assert_same_rows(
        [row[:6] for row in rows],
        reference_baseline_scores(EDGE_CASE_ROWS, lambda n: n == 5),
    )
    scores = {row[0]: row[6] for row in rows}
    assert scores[1] == scores[2] == scores[3] < 0
    assert scores[5] == pytest.approx(scores[6])


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    scores_df = evaluate_language_model(documents(spark, [(1, "a b")]), lit(True))
    assert_same_rows(scores_df, [(1, True, 3, 0, 0, 0.0, -40 * math.log10(2), 8.0)])
    assert evaluate_language_model(no_docs, lit(False)).collect() == []
