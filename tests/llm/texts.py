"""Synthetic test documents and pure-Python reference implementations of the operators."""

import math
import random
import re
from collections import Counter
from collections.abc import Callable, Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

_SYLLABLES = "an be ci do eu fa go hü il jo ka lé mi no ñu or pa qu re st".split()

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "a b count group hash ids keys length listed node offset path piece place rank row score "
    "sequence_id shard size slot spans start value word class_id grade severity text_crc32"
).split()


def generate_words(count: int, seed: object) -> list[str]:
    """Generate synthetic words with a skewed frequency distribution."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


LONG_TEXT = generate_text(250_000, "long")

# Covers null, empty and very long texts, ties, duplicate rows, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, generate_text(40, "tie")),
    (6, generate_text(40, "tie")),
    (7, generate_text(30, "repeated")),
    (7, generate_text(30, "repeated")),
    (8, generate_text(30, "one version")),
    (8, generate_text(30, "another version")),
    (9, "ÉCOLE İstanbul ΟΔΟΣ 漢字 🙂 é   a b \x00 \x1f <|endoftext|> it's"),
    (10, "x" * 5000),
    (-11, "word"),
    (None, generate_text(30, "no id")),
    (None, None),
]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def shingle_counts(text: str | None) -> Counter:
    words = tokens((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def set_weights(text: str | None) -> dict:
    return dict.fromkeys(shingle_counts(text), 1.0)


def damped_weights(text: str | None) -> dict:
    return {
        shingle: 1 + math.log(count) for shingle, count in shingle_counts(text).items()
    }


def similarity(left: dict, right: dict) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)


def brute_force_clusters(texts: dict[int, str], weight_fn: Callable) -> dict[int, int]:
    weights = {doc_id: weight_fn(text) for doc_id, text in texts.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if similarity(weights[left_id], weights[right_id]) >= 0.8 - 1e-12:
            low, high = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: low if label == high else label
                for doc_id, label in clusters.items()
            }
    return clusters
