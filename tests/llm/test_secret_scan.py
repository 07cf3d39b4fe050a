"""Secret scanning tests. All credentials are synthetic, and random ones use a seeded RNG."""

import random
import string
import uuid

import pytest
from pyspark.sql.functions import lit

from airshed.llm.secret_scan import (
    find_common_words,
    find_candidates,
    fit_secret_model,
    classify_candidates,
    scan_secrets,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)

DICTIONARY = (
    "window manager default settings request handler service account storage".split()
)
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def made_up_file(number):
    """Generate a labelled file row containing one candidate secret.

    Each negative example differs from a positive one in a single type of feature.
    """
    rng = random.Random(number)
    hexadecimal = "a1" + rng.randbytes(rng.randint(10, 20)).hex()
    letters = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(18, 24)))
    alphanumeric = "Z9" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=34)
    )
    line, path, is_secret = rng.choice(
        [
            (f"unlock {hexadecimal}", "app/main.py", True),
            (f"revision {hexadecimal}", "app/main.py", False),
            (f"password={letters}", "app/main.py", True),
            (f"password={''.join(rng.sample(DICTIONARY, 3))}", "app/main.py", False),
            (f"token: {alphanumeric}", "app/main.py", True),
            (f"token: {alphanumeric}", "docs/tutorial.md", False),
            (f"token: {uuid.UUID(bytes=rng.randbytes(16))}", "app/main.py", False),
        ]
    )
    return (
        number,
        path,
        f"{generate_text(8, number)} {line} {generate_text(8, -number)}",
        is_secret,
    )


@pytest.fixture(scope="module")
def files(spark):
    schema = "doc_id bigint, path string, text string, is_secret boolean"
    return make_df(spark, schema, map(made_up_file, range(1500)))


@pytest.fixture(scope="module")
def model(files):
    train_df = files.filter("doc_id < 1000")
    findings_df = find_candidates(train_df).join(
        train_df.select("doc_id", "is_secret"), "doc_id"
    )
    return fit_secret_model(findings_df, DICTIONARY)


def test_candidates_have_exact_offsets_and_context(spark):
    text = 'é🙂 pwd = "hunter2!x" https://example.org/page short=abc '
    text += "ABCDEFGH12345678==, 1234567890123456."
    docs_df = make_df(
        spark, "doc_id bigint, path string, text string", [(1, None, text)]
    )
    first, second = sorted(collect_rows(find_candidates(docs_df)))
    assert first[:6] == (1, "", 10, 19, "hunter2!x", 'é🙂 pwd = "')
    assert text[second[2] : second[3]] == second[4] == "ABCDEFGH12345678=="
    assert second[6] == ", 1234567890123456."


def test_random_forest_filters_held_out_false_positives(files, model):
    held_out_df = files.filter("doc_id >= 1000")
    findings_df = scan_secrets(held_out_df, model)
    detected_ids = {doc_id for (doc_id,) in collect_rows(findings_df.select("doc_id"))}
    expected_ids = {
        doc_id
        for (doc_id,) in collect_rows(held_out_df.filter("is_secret").select("doc_id"))
    }
    assert find_candidates(held_out_df).count() == 500
    assert len(detected_ids ^ expected_ids) <= 10
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows_and_secret_at_end_of_long_text(spark, odd_docs):
    line = "password=qzjxkvwpbfhgmdyrtlcn"
    secret_docs_df = documents(
        spark, [(50, f"{LONG_TEXT} {line}"), (51, line), (51, line), (None, line)]
    )
    accept_all_model = fit_secret_model(make_df(spark, FINDING_SCHEMA, []), [])
    findings_df = scan_secrets(
        odd_docs.union(with_conflicting_columns(secret_docs_df)), accept_all_model
    )
    starts = [(50, len(LONG_TEXT) + 10), (51, 9), (None, 9)]
    assert_same_rows(
        findings_df,
        [(n, "my path", start, start + 20, "qzjx", 1.0) for n, start in starts],
    )


def test_handles_very_long_candidate_and_empty_input(spark, model, no_docs):
    blob_df = documents(spark, [(1, "a1" * 100_000)]).withColumn("path", lit("blob"))
    assert classify_candidates(find_candidates(blob_df), model).first().end == 200_000
    assert scan_secrets(no_docs, model).collect() == []


def test_fits_constant_model_for_single_class_and_skips_null_labels(spark):
    findings_df = make_df(
        spark,
        FINDING_SCHEMA,
        [(None, None, None, None, False), ("x", "", "", "", None)],
    )
    constant_model = fit_secret_model(findings_df, ["it's", "naïve"])
    assert (constant_model.forest, constant_model.prior) == (None, 0.0)


def test_training_deduplicates_findings(spark):
    distinct_rows = [(f"a1b2c3d4e5f6g7h{i}", "", "", "", i > 0) for i in range(4)]
    findings_df = make_df(
        spark, FINDING_SCHEMA, distinct_rows + distinct_rows[:1] * 500
    )
    assert (
        fit_secret_model(findings_df, [], max_examples=4, trees=1, depth=1).prior
        == 0.75
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs_df = documents(
        spark, [(1, "beta alpha beta, a1beta of gamma"), (2, None), (3, "gamma")]
    )
    assert find_common_words(docs_df, 2) == ["beta", "gamma"]
