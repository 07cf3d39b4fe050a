"""Benchmark decontamination tests. All benchmark questions are synthetic."""

import re

import pyarrow as pa
import pytest

from airshed.llm.corpus import read_corpus_table
from airshed.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from airshed.llm.queries import benchmark_contamination
from airshed.llm.templates import LITERAL, NAME, NUMBER, UNIT, to_template_tokens
from airshed.llm.words import letters_and_digits, split_words
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import measuring

QUESTION = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to the park. "
    "How much farther does {5} walk than {6} if both go there and back again?"
)
ITEM = QUESTION.format("Alice", "Bob", 3, 3, "miles", "Alice", "Bob")
SHORT_ITEM = "which of these birds cannot fly over the open sea"
CASES = {
    "verbatim": (ITEM, [(1, True)]),
    "shouted": (ITEM.upper().replace(" ", " - "), [(1, True)]),
    "new values": (
        QUESTION.format(
            "Mary Jane", "Émile", "twelve", "1,000.5", "km", "Mary Jane", "Émile"
        ),
        [(1, False)],
    ),
    "other people at the end": (
        QUESTION.format("Ann", "Joe", 4, 5, "km", "Sue", "Tom"),
        [],
    ),
    "two people made one": (
        QUESTION.format("Ann", "Ann", 4, 5, "km", "Ann", "Ann"),
        [],
    ),
    "a word put in": (ITEM.replace("the park", "the old park"), [(1, True)]),
    "only a phrase": (" ".join(ITEM.split()[-9:]), []),
    "a whole short item": (SHORT_ITEM, [(2, True)]),
    "nothing but slots": ("9 km, Ann 8 km, Joe 7 km, Sue 6 km, Tom 5 km", []),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    slots_only = "1 kg, Al 2 kg, Bo 3 kg, Cy 4 kg, Di 5 kg"
    rows = [
        (1, ITEM),
        (1, ITEM),
        (2, SHORT_ITEM),
        (3, slots_only),
        (4, None),
        (5, ""),
        (None, "word"),
    ]
    return make_df(spark, "item_id bigint, text string", rows)


def test_template_classifies_tokens_and_merges_multiword_slots():
    template = to_template_tokens(
        split_words(pa.array(["If Mary Jane ran twenty-two km"]), letters_and_digits)
    )
    assert template.kinds.tolist() == [LITERAL, NAME, LITERAL, NUMBER, UNIT]


def test_leaks_require_consistent_slot_values(spark, benchmark):
    cases = list(enumerate(CASES.values()))
    docs = [
        (n, f"{generate_text(20, n)} {text} {generate_text(20, -n)}")
        for n, (text, _) in cases
    ]
    leaks_df = find_leaks(documents(spark, docs), benchmark).drop("matched_tokens")
    assert_same_rows(
        leaks_df, [(n, *leak) for n, (_, expected) in cases for leak in expected]
    )


def test_detects_slot_heavy_questions_with_substituted_values(spark):
    questions = [
        "Alice runs {} km in {} minutes and Bob runs {} km in {} minutes. Who is faster?",
        "A train travels {} miles in {} hours and then {} miles in {} hours. "
        "What is its average speed?",
        "Add {} kg, {} grams, {} pounds and {} ounces.",
        "What is the mean of {}, {}, {}, {}, 1, 2, 3, 4, 5, 6, 7, 8?",
    ]
    items = [(n, question.format(5, 30, 8, 50)) for n, question in enumerate(questions)]
    texts = [question.format(7, 41, 9, 62) for question in questions]
    texts.append(f"the mean of {', '.join(map(str, range(30)))}")
    docs = [
        (n, f"{generate_text(20, n)} {text} {generate_text(20, -n)}")
        for n, text in enumerate(texts)
    ]
    leaks_df = find_leaks(
        documents(spark, docs), make_df(spark, "item_id bigint, text string", items)
    )
    assert_same_rows(
        leaks_df, [(n, n, size, False) for n, size in enumerate([18, 20, 10, 17])]
    )


def test_items_shorter_than_window_require_full_match(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in range(1, 8)]
    texts = items + [(-n, text.rpartition(" ")[0]) for n, text in items]
    items += [(8, "What is the capital of Australia?"), (9, "Who is Alice?")]
    texts += [
        *items[-2:],
        (10, "What is the capital of New Zealand?"),
        (11, "a man who is French"),
    ]
    docs = [
        (n, f"{generate_text(20, n)} {text} {generate_text(20, -n)}")
        for n, text in texts
    ] + [(12, "w1x0")]
    leaks_df = find_leaks(
        documents(spark, docs), make_df(spark, "item_id bigint, text string", items)
    )
    expected = [(8, 8, 6, True), (9, 9, 3, True), (10, 8, 6, False), (12, 1, 1, True)]
    assert_same_rows(leaks_df, [(n, n, n, True) for n in range(1, 8)] + expected)


def test_query_flags_documents_with_13_gram_overlap(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_rows = collect_rows(read_corpus_table(spark, medium_dir, "benchmark"))
    items = [(item_id, extract_ngrams(text)) for item_id, text in benchmark_rows]
    expected = []
    for doc_id, text in collect_rows(
        read_corpus_table(spark, medium_dir).select("doc_id", "text")
    ):
        doc_ngrams = extract_ngrams(text)
        leaked_ids = sorted(
            item_id for item_id, item_ngrams in items if doc_ngrams & item_ngrams
        )
        expected.append((doc_id, bool(leaked_ids), leaked_ids))
    flagged_df = benchmark_contamination(spark, medium_dir)
    assert any(leaked_ids for *_, leaked_ids in expected)
    assert_same_rows(
        flagged_df.select("doc_id", "is_contaminated", "item_ids"), expected
    )


def test_keeps_clean_edge_case_rows_and_drops_long_text_with_trailing_leak(
    spark, odd_docs, benchmark
):
    contaminated_df = documents(
        spark, [(50, f"{LONG_TEXT} {ITEM}"), (51, ITEM), (51, ITEM)]
    )
    clean_df = drop_contaminated(
        odd_docs.union(with_conflicting_columns(contaminated_df)), benchmark
    )
    # One edge-case row exactly matches the single-word benchmark item, which has a null item_id.
    assert_same_rows(
        clean_df, collect_rows(odd_docs.filter("text IS DISTINCT FROM 'word'"))
    )
    expected = [
        (doc_id, text == "word", [], int(text == "word"), False)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(flag_contaminated(odd_docs, benchmark), expected)


def test_ignores_short_overlap_despite_repeated_phrase_or_duplicate_doc_id(spark):
    phrase = generate_text(9, "phrase")
    other_phrase = generate_text(9, "other")
    item = f"{phrase} or {phrase} or {other_phrase}"
    docs_df = documents(spark, [(1, phrase), (2, phrase), (2, other_phrase), (3, item)])
    benchmark_df = make_df(spark, "item_id bigint, text string", [(1, item)])
    assert_same_rows(find_leaks(docs_df, benchmark_df), [(3, 1, 29, True)])


def test_boilerplate_phrase_does_not_cause_join_explosion(spark):
    phrase = "which of the following statements is the most accurate answer"
    items = [(n, f"{phrase} question{n} {generate_text(8, n)}") for n in range(300)]
    texts = [(n, f"{phrase} remark{n} {generate_text(8, n + 300)}") for n in range(300)]
    texts.append((300, items[7][1]))
    with measuring(spark) as metrics:
        benchmark_df = make_df(spark, "item_id bigint, text string", items)
        assert_same_rows(
            find_leaks(documents(spark, texts), benchmark_df), [(300, 7, 19, True)]
        )
    assert metrics.rows_shuffled < 15_000


def test_drops_contaminated_document_with_null_id(spark, benchmark):
    docs_df = documents(spark, [(None, ITEM), (1, "clean")])
    assert_same_rows(drop_contaminated(docs_df, benchmark), [(1, "clean")])


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, no_docs, benchmark):
    assert flag_contaminated(no_docs, benchmark).collect() == []
    assert (
        find_leaks(documents(spark, [(1, ITEM), (2, "")]), benchmark.limit(0)).collect()
        == []
    )
