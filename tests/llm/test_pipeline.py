"""Corpus pipeline tests. The toxic text, addresses and benchmark item are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from airshed.llm.corpus import CORPUS_SCHEMAS, read_corpus_table, stored
from airshed.sources.tables import table_path
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text, with_conflicting_columns

ITEM = generate_text(20, "item")
CLEAN = {doc_id: generate_text(60, doc_id) for doc_id in range(100, 300)}
TOXIC = {
    doc_id: f"{generate_text(60, doc_id)} dimwit scoundrel"
    for doc_id in range(300, 340)
}
INJECTED_DOCS = {
    400: CLEAN[100],
    401: f"{CLEAN[101]} again",
    402: f"{generate_text(60, 402)} {ITEM}",
    403: f"{generate_text(60, 403)} ann@example.org",
    404: generate_text(60, 300),
}


def write_corpus(spark, data_dir, rows, labels, benchmark_items):
    tables = {
        "documents": [
            (n, text, None, "web", text and len(text) or None) for n, text in rows
        ],
        "labels": labels,
        "benchmark": benchmark_items,
    }
    for name, table_rows in tables.items():
        make_df(spark, CORPUS_SCHEMAS[name], table_rows).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output for a corpus with edge-case rows and extra columns."""
    rows = [*EDGE_CASE_ROWS, *(CLEAN | TOXIC | INJECTED_DOCS).items()]
    labels = [(n, 1, int(n in TOXIC)) for n in CLEAN | TOXIC if n % 4]
    data_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, labels, [(1, ITEM)]
    )
    docs_df = with_conflicting_columns(read_corpus_table(spark, data_dir))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = stored(stage(spark, docs_df, data_dir), name)
    return results


@pytest.mark.parametrize(
    ("before", "after", "removed"),
    [
        ("input", "toxicity", set(TOXIC)),
        ("toxicity", "near_duplicates", {2, 3, 6, 400, 401}),
        ("near_duplicates", "decontamination", {402}),
        ("decontamination", "personal_data", set()),
    ],
)
def test_each_stage_drops_expected_rows_and_preserves_schema(
    stages, before, after, removed
):
    removed_df = (
        stages[before].select("doc_id").subtract(stages[after].select("doc_id"))
    )
    assert {doc_id for (doc_id,) in collect_rows(removed_df)} == removed
    assert stages[after].dtypes == stages["input"].dtypes


def test_packing_uses_redacted_text(stages, ids_of):
    redacted = f"{generate_text(60, 403)} <EMAIL>"
    row = stages["personal_data"].filter("doc_id = 403").first()
    assert (row.text, row.n_chars) == (redacted, len(redacted))
    [(ids,)] = collect_rows(stages["packing"].filter("doc_id = 403").select("ids"))
    assert np.frombuffer(ids, "<u4").tolist() == ids_of(redacted)
    assert (
        stages["packing"].filter("piece = 0").count() == stages["personal_data"].count()
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
