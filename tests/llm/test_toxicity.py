import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from airshed.llm.corpus import read_corpus_table
from airshed.llm.ordinal import fit_cumulative_link
from airshed.llm.queries import toxicity_severity
from airshed.llm.toxicity import drop_toxic, fit_severity_model, score_toxicity
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic insults, indexed by severity grade.
INSULTS = ["", "dimwit", "dimwit, Scoundrel!", "dimwit scoundrel VILLAIN"]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, grade int", rows)


@pytest.fixture(scope="module")
def graded_docs(spark):
    return documents(
        spark, [(n, f"{generate_text(30, n)} {INSULTS[n % 4]}") for n in range(400)]
    )


@pytest.fixture(scope="module")
def model(spark, graded_docs):
    clean_docs = documents(spark, [(n, generate_text(30, n)) for n in range(400, 900)])
    grades = [(n, n % 4 if n < 400 else 0) for n in range(100, 900)]
    return fit_severity_model(graded_docs.union(clean_docs), labels(spark, grades))


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    ranks = np.searchsorted(
        [-1, 0.5, 2], features @ [3, -2, 0] + rng.logistic(size=20_000)
    )
    row, column = np.nonzero(features)
    weights, thresholds = fit_cumulative_link(
        row, column, features[row, column], ranks, 3, 0.1
    )
    assert weights == pytest.approx([3, -2, 0], abs=0.12)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.08)


def test_predicts_held_out_grades(model, graded_docs):
    assert np.all(np.diff(model.thresholds) > 0)
    for doc_id, severity, _, grade, is_toxic in collect_rows(
        score_toxicity(graded_docs, model)
    )[:100]:
        assert (grade, is_toxic) == (doc_id % 4, doc_id % 4 > 0)
        assert severity == pytest.approx(doc_id % 4, abs=0.2)


def test_held_out_accuracy_on_the_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_corpus_table(spark, data_dir)
    labels_df = read_corpus_table(spark, data_dir, "labels")
    fitted_model = fit_severity_model(docs, labels_df.filter("doc_id % 3 > 0"), "toxic")
    assert fitted_model.grades.tolist() == [0, 1, 2, 3]
    scored_df = score_toxicity(docs, fitted_model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    flag_rates = dict(
        collect_rows(scored_df.groupBy("toxic").agg(avg(col("is_toxic").cast("int"))))
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.005
    # Some garbled documents are labelled toxic even though they no longer contain an insult.
    readable_df = scored_df.filter("toxic = 1 AND quality = 1")
    assert readable_df.agg(avg(col("is_toxic").cast("int"))).first()[0] > 0.97


def test_detects_inflected_insults_by_stem(spark, model):
    inflected_docs = documents(
        spark, [(1, f"{generate_text(30, 'new')} dimwitted scoundrels")]
    )
    assert score_toxicity(inflected_docs, model).first().is_toxic


def test_query_scores_every_document(spark, medium_dir):
    rows = collect_rows(toxicity_severity(spark, medium_dir))
    assert len({row[0] for row in rows}) == read_corpus_table(spark, medium_dir).count()
    assert all(
        0 <= prob <= severity + 1e-9 <= 3 + 1e-6 for _, severity, prob, *_ in rows
    )


def test_keeps_edge_case_rows_and_drops_long_text_with_toxic_suffix(
    spark, model, odd_docs
):
    toxic_docs = with_conflicting_columns(
        documents(spark, [(99, f"{LONG_TEXT} {INSULTS[3]}")])
    )
    docs = odd_docs.filter("doc_id IS DISTINCT FROM 4")
    assert_same_rows(drop_toxic(docs.union(toxic_docs), model), collect_rows(docs))
    scored_df = score_toxicity(odd_docs, model).filter(
        "expected_severity BETWEEN 0 AND 3"
    )
    assert_same_rows(scored_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS])


@pytest.mark.parametrize(
    ("grades", "severity"),
    [
        ([], 0.0),
        ([(None, 1), (5, None), (77, 1)], 0.0),
        ([(1, 2), (7, 2), (7, 0), (8, 2)], 2.0),
    ],
)
def test_insufficient_labels_yield_constant_model(spark, odd_docs, grades, severity):
    constant_model = fit_severity_model(odd_docs, labels(spark, grades))
    severities = score_toxicity(odd_docs, constant_model).select("expected_severity")
    assert set(collect_rows(severities)) == {(severity,)}


def test_empty_input_returns_no_scores(spark, no_docs):
    fitted_model = fit_severity_model(no_docs, labels(spark, [(1, 1), (2, 0)]))
    assert score_toxicity(no_docs, fitted_model).collect() == []
