"""A unigram baseline with add-one smoothing, for comparison with language model scores.

Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.
Counts are exact and the vocabulary is never truncated. The most frequent words are broadcast, which
also keeps the hot keys out of the join that looks up the remaining words.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    explode,
    floor,
    lit,
    log10,
    log2,
    octet_length,
)

from airshed.llm.batches import Columns, map_slices
from airshed.llm.corpus import stored, select_texts
from airshed.llm.words import lengths_to_bounds, parent_indices

# Composite key that distinguishes the results of different rows, even if they share an id.
ROW_KEY = ("doc_id", "text_crc32")

_END_TOKEN = ""
_SLICE_BYTES = 8 << 20
_BROADCAST_WORD_BYTES = 32
_PARTIAL_SCHEMA = (
    "doc_id bigint, text_crc32 bigint, n_tokens bigint, n_known bigint, log_counts double, "
    "other_words array<string>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of each ``word``, plus the total and distinct token counts."""

    counts: DataFrame
    tokens: int
    distinct: int


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's :data:`ROW_KEY` and text."""
    return select_texts(docs).withColumn("text_crc32", crc32("text"))


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. The end token is the empty string, so it cannot collide with a word."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, _END_TOKEN, separator)
    )


def count_words(docs: DataFrame) -> Vocabulary:
    """Build a vocabulary by counting tokens across all rows."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = tokenize(batch["text"]).flatten().value_counts()
        return {"word": counts.field("values"), "count": counts.field("counts")}

    partial_counts = map_slices(
        select_texts(docs), count_batch, "word string, count bigint", _SLICE_BYTES
    )
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    total_tokens, distinct_tokens = counts.agg(F.sum("count"), count("*")).first()
    return Vocabulary(counts, total_tokens or 0, distinct_tokens)


def score_by_frequency(
    docs: DataFrame, vocabulary: Vocabulary, max_broadcast_words: int = 200_000
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (in-vocabulary) and ``base_score`` per :data:`ROW_KEY`.

    The score sums ``log10((count + 1) / (tokens + distinct + 1))`` over a text's tokens. It does
    not depend on how many words are broadcast.
    """
    short_words = vocabulary.counts.filter(
        octet_length("word") <= _BROADCAST_WORD_BYTES
    )
    frequent_words = (
        select_most_frequent(short_words, max_broadcast_words)
        .toArrow()
        .combine_chunks()
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def score_frequent_words(batch: pa.RecordBatch) -> Columns:
        tokens = tokenize(batch["text"])
        word_indices = pc.index_in(tokens.flatten(), broadcast_counts.value["word"])
        counts = (
            broadcast_counts.value["count"].take(word_indices).fill_null(0).to_numpy()
        )
        lengths = tokens.value_lengths().to_numpy()
        row = parent_indices(lengths_to_bounds(lengths))
        n_known = np.bincount(row[counts > 0], minlength=len(batch))
        unmatched_words = tokens.flatten().filter(word_indices.is_null())
        return {
            **{name: batch[name] for name in ROW_KEY},
            "n_tokens": lengths,
            "n_known": n_known,
            "log_counts": np.bincount(row, np.log10(counts + 1)),
            "other_words": pa.ListArray.from_arrays(
                lengths_to_bounds(lengths - n_known), unmatched_words
            ),
        }

    partial_scores = map_slices(
        select_keyed_texts(docs), score_frequent_words, _PARTIAL_SCHEMA, _SLICE_BYTES
    )
    partial_scores = stored(partial_scores.dropDuplicates(list(ROW_KEY)), "word-scores")
    remaining_scores = (
        partial_scores.select(*ROW_KEY, explode("other_words").alias("word"))
        .join(vocabulary.counts, "word")
        .select(*ROW_KEY, lit(0), lit(1), log10(col("count") + 1))
    )
    log_denominator = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    return (
        partial_scores.drop("other_words")
        .union(remaining_scores)
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("log_counts") - F.sum("n_tokens") * log_denominator).alias(
                "base_score"
            ),
        )
    )


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram cutoff.

    An exact top-k would make every task send ``limit`` rows to a single node.
    """
    bucket = floor(8 * log2("count"))
    cumulative_rows = 0
    for bucket_id, row_count in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            return counts.filter(bucket > bucket_id)
    return counts
