"""Score toxicity as expected severity, by cumulative-link ordinal regression on sparse term counts.

A term is a word or a word prefix, so the model generalises to other inflections of an insult.
The features are ``log(1 + count)`` of the terms associated with higher grades. They are not
divided by text length, so padding abuse with harmless text does not hide it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, sqrt, stddev_pop

from airshed.llm.batches import (
    Columns,
    as_binaries,
    flatten_bytes,
    map_slices,
    map_text,
)
from airshed.llm.corpus import stored, select_texts
from airshed.llm.ordinal import fit_cumulative_link, sigmoid
from airshed.llm.words import (
    HashLookup,
    to_weighted_sets,
    letters_and_digits,
    parent_indices,
    split_words,
    hash_words_and_stems,
)
from airshed.operators.sampling import exact_sample
from airshed.workspace import checkpointed

_SEVERITY_TYPE = (
    "struct<expected_severity: double, toxic_probability: double, grade: int>"
)
_STEM_BYTES = (3, 12)
_MAX_TERM_COUNT = 255
_MIN_Z_SCORE = 3.0
_MIN_GRADE_RATIO = 1.5


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model: term weights and the thresholds between adjacent grades."""

    terms: HashLookup
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        row, feature, counts = _count_terms(texts, self.terms)
        scores = np.bincount(row, np.log1p(counts) * self.weights[feature], len(texts))
        tail_probs = sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        return tail_probs[:, :-1] - tail_probs[:, 1:]

    def severity(self, text: Column | str) -> Column:
        """Return a text's expected severity, probability of a grade above 0, and median grade."""

        def predict(texts: pa.Array) -> pa.Array:
            probs = self.probabilities(texts)
            median_index = np.argmax(np.cumsum(probs, axis=1) > 0.5, axis=1)
            fields = {
                "expected_severity": probs @ self.grades,
                "toxic_probability": probs @ (self.grades > 0),
                "grade": self.grades[median_index].astype(np.int32),
            }
            return pa.record_batch(fields).to_struct_array()

        return map_text(text, predict, _SEVERITY_TYPE)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "grade",
    toxic_grades: int = 3,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    penalty: float = 0.5,
) -> SeverityModel:
    """Fit a model to ``labels``, which map ``doc_id`` to a grade: 0 is clean, higher is worse.

    Binary labels are first fitted as two grades. The toxic examples are then bucketed by that
    score into ``toxic_grades`` quantiles, and the model is refitted on the resulting grades.

    Training uses at most ``max_examples`` labels, sampled by id hash, and ``max_terms`` terms, so
    their product bounds the bytes collected to the driver. Labels with a null id or grade, or no
    matching document, are skipped. If an id has several grades or texts, the maximum is used.
    With a single grade the model always predicts it, and with no labels it predicts 0.
    """
    examples = _build_training_examples(docs, labels, grade_column, max_examples)
    terms = _select_predictive_terms(examples, max_terms)
    grades, sparse_features = _build_count_matrix(examples, HashLookup(terms))

    def fit(grades: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        levels, ranks = np.unique(grades, return_inverse=True)
        return (
            *fit_cumulative_link(*sparse_features, ranks, len(terms), penalty),
            levels,
        )

    weights, thresholds, levels = fit(grades)
    if levels.tolist() == [0, 1] and toxic_grades > 1:
        row, feature, value = sparse_features
        scores = np.bincount(row, value * weights[feature], len(grades))
        quantiles = np.quantile(
            scores[grades == 1], np.arange(1, toxic_grades) / toxic_grades
        )
        weights, thresholds, levels = fit(
            grades * (1 + np.searchsorted(quantiles, scores))
        )
    is_nonzero = weights != 0
    levels = levels if len(levels) else np.zeros(1, np.int32)
    return SeverityModel(
        HashLookup(terms[is_nonzero]), weights[is_nonzero], thresholds, levels
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``expected_severity``, ``toxic_probability``, ``grade`` and ``is_toxic``.

    Rows are scored independently, including null ids and duplicates; empty input returns no rows.
    A null or empty text has no words, and long texts are not truncated. A probability at or above
    ``threshold`` is flagged as toxic. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.severity("text").alias("severity"))
    is_toxic = col("severity.toxic_probability") >= threshold
    return scored.select("doc_id", "severity.*", is_toxic.alias("is_toxic"))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, keeping all columns."""
    return docs.filter(model.severity("text")["toxic_probability"] < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words_and_stems(split_words(texts, letters_and_digits), *_STEM_BYTES)


def _count_terms(
    texts: pa.Array, terms: HashLookup
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count ``terms`` in each text, returning sparse (text index, term index, count) arrays."""
    hashes, bounds = _extract_terms(texts)
    matched, term_indices = terms.find(hashes)
    counts = to_weighted_sets(term_indices, np.searchsorted(matched, bounds))
    return (
        parent_indices(counts.bounds),
        counts.hashes,
        np.minimum(counts.weights, _MAX_TERM_COUNT),
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, grade_column: str, limit: int
) -> DataFrame:
    grades = (
        labels.select("doc_id", col(grade_column).cast("int").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = exact_sample(checkpointed(grades), "doc_id", limit, seed=1)
    labelled = select_texts(docs).join(broadcast(sample), "doc_id")
    return stored(
        labelled.groupBy("doc_id", "grade").agg(F.max("text").alias("text")), "examples"
    )


def _select_predictive_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the terms whose mean grade is well above the overall mean, ranked by z-score."""

    def compute_term_stats(batch: pa.RecordBatch) -> Columns:
        counts = to_weighted_sets(*_extract_terms(batch["text"]))
        terms, term_indices = np.unique(counts.hashes, return_inverse=True)
        grades = batch["grade"].to_numpy()[parent_indices(counts.bounds)]
        return {
            "term": terms.view(np.int64),
            "texts": np.bincount(term_indices),
            "grades": np.bincount(term_indices, grades),
        }

    mean, stddev = examples.agg(avg("grade"), stddev_pop("grade")).first()
    if not stddev:
        return np.zeros(0, np.uint64)
    term_mean = F.sum("grades") / F.sum("texts")
    z_score = (term_mean - mean) / stddev * sqrt(F.sum("texts"))
    top_terms = (
        map_slices(
            examples, compute_term_stats, "term bigint, texts bigint, grades double"
        )
        .groupBy("term")
        .agg(term_mean.alias("mean"), z_score.alias("score"))
        .filter(col("mean") >= _MIN_GRADE_RATIO * mean)
        .filter(col("score") >= _MIN_Z_SCORE)
        .orderBy(desc("score"), "term")
        .limit(limit)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64).view(np.uint64)


def _build_count_matrix(
    examples: DataFrame, terms: HashLookup
) -> tuple[np.ndarray, tuple]:
    """Return the examples' grades and their non-zero features as (row, column, value) arrays."""

    def vectorize(texts: pa.Array) -> pa.Array:
        row, feature, counts = _count_terms(texts, terms)
        matrix = np.zeros((len(texts), len(terms)), np.uint8)
        matrix[row, feature] = counts
        return as_binaries(matrix)

    counts = map_text("text", vectorize, "binary").alias("counts")
    table = examples.select("doc_id", "grade", counts).toArrow().sort_by("doc_id")
    matrix = flatten_bytes(table["counts"].combine_chunks())[0].reshape(
        len(table), len(terms)
    )
    row, feature = np.nonzero(matrix)
    return table["grade"].to_numpy(), (
        row,
        feature,
        np.log1p(matrix[row, feature], dtype=float),
    )
