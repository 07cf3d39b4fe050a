"""Detect benchmark items leaked into documents, verbatim or with different numbers and names.

Documents and items are split into sliding windows of :mod:`airshed.llm.templates` tokens and joined
on the window hash. Matches at the same relative offset form an alignment. An alignment is valid
only if its slots are consistent: names and units must map one-to-one between item and document.
Numbers are unconstrained, since two equal numbers in a question can be changed independently.

Windows are never dropped for having too many placeholders. Instead, match specificity is measured
by the literal tokens covered across all of a match's alignments. An item shorter than the window
size forms a single window of its own length, and documents are also windowed at those widths.

A Bloom filter of the benchmark windows removes nearly all document windows before the join. Its
size is fixed, so a very large benchmark only raises the false positive rate. A text is then joined
only to items whose match thresholds its remaining tokens can reach, so a boilerplate phrase shared
by many items and texts produces no candidate pairs on its own.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from airshed.llm import templates
from airshed.llm.batches import Columns, as_lists, map_partitions
from airshed.llm.corpus import stored, select_texts, exclude_by_ids
from airshed.llm.words import (
    lengths_to_bounds,
    letters_and_digits,
    split_words,
    windows,
)

WINDOW_TOKENS = 8
LEAK_TOKENS = 13

_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_SHIFTS = (32, 38, 44)
_WINDOW_SCHEMA = (
    "doc_id bigint, text_hash bigint, tokens int, tokens_in_windows int, "
    "literals int, literals_in_windows int, is_literal array<boolean>, "
    "is_template boolean, width int, hash bigint, position int, slots array<bigint>"
)
_MATCH_REQUIREMENT_COLUMNS = ("needed", "needed_literals", "width")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    leak_tokens: int = LEAK_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``matched_tokens`` and ``is_verbatim`` for each leak.

    An item has leaked if consistent alignments cover ``leak_tokens`` of its tokens (all of them for
    a shorter item) and span at least as many document tokens. The covered literals must exceed half
    the window size or include all of the item's literals. Items without literals only match
    verbatim. So do items shorter than a window with too few literals, since a template such as
    "who is NAME" is too generic.

    Matching ignores case and punctuation. Texts and items that are null or have no words never
    match, and long ones are not truncated. Leaks are aggregated per id, including null, so
    duplicate rows do not affect the result. Other columns are ignored. The result is empty if
    either input is empty.
    """
    items = benchmark.select(col("item_id").alias("doc_id"), "text")
    literal_threshold = window_tokens // 2 + 1
    min_literals = when(col("tokens") < window_tokens, literal_threshold).otherwise(1)
    all_window_configs = list(product((False, True), range(1, window_tokens + 1)))
    item_windows = stored(
        _extract_windows(items, all_window_configs)
        .filter(col("width") == least("tokens", lit(window_tokens)))
        .filter(col("literals") >= when(col("is_template"), min_literals).otherwise(1))
        .withColumn("needed", least("tokens", lit(leak_tokens)))
        .withColumn("needed_literals", least("literals", lit(literal_threshold))),
        "item-windows",
    )
    window_configs = [
        tuple(row)
        for row in item_windows.select("is_template", "width").distinct().collect()
    ]
    doc_windows = _expand_by_match_requirement(
        _extract_windows(docs, window_configs, _build_bloom_filter(item_windows)),
        item_windows,
    )
    renames = {name: f"item_{name}" for name in ("position", "slots", "is_literal")}
    renames["doc_id"] = "item_id"
    join_keys = ["is_template", "hash", *_MATCH_REQUIREMENT_COLUMNS]

    pair_keys = [
        "doc_id",
        "text_hash",
        "item_id",
        "is_template",
        *_MATCH_REQUIREMENT_COLUMNS,
    ]
    covered_positions = sequence(
        "item_position", col("item_position") + col("width") - 1
    )
    literal_positions = F.filter(
        covered_positions, lambda _, i: col("item_is_literal")[i]
    )
    alignments = (
        doc_windows.join(
            item_windows.select(*join_keys, *renames).withColumnsRenamed(renames),
            join_keys,
        )
        .groupBy(*pair_keys, col("position") - col("item_position"))
        .agg(
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(literal_positions).alias("covered_literals"),
            _collect_array_union(arrays_zip("item_slots", "slots")).alias("bindings"),
            F.min("position").alias("start"),
            F.max(col("position") + col("width")).alias("end"),
        )
    )
    # Cap at the document span: one occurrence of a phrase can match several repeats in the item.
    matched_tokens = least(
        size(_collect_array_union(col("covered"))), F.max("end") - F.min("start")
    )
    return (
        alignments.filter(_is_one_to_one("bindings", "item_slots", "slots"))
        .filter(size("covered_literals") > 0)
        .groupBy(*pair_keys)
        .agg(
            matched_tokens.alias("matched"),
            size(_collect_array_union(col("covered_literals"))).alias("literals"),
        )
        .filter(col("matched") >= col("needed"))
        .filter(col("literals") >= col("needed_literals"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("matched").alias("matched_tokens"),
            bool_or(~col("is_template")).alias("is_verbatim"),
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``is_contaminated``, leaked ``item_ids`` and max match length.

    ``is_reparameterised`` is true if at least one item matches only through its template.
    """
    leaks_by_doc = (
        find_leaks(docs, benchmark)
        .groupBy(col("doc_id").alias("leaked_id"))
        .agg(
            sort_array(collect_list("item_id")).alias("item_ids"),
            F.max("matched_tokens").alias("matched_tokens"),
            bool_and("is_verbatim").alias("is_verbatim"),
        )
    )
    join_condition = col("doc_id").eqNullSafe(col("leaked_id"))
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, join_condition, "left")
        .select(
            "doc_id",
            col("item_ids").isNotNull().alias("is_contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("matched_tokens", lit(0)).alias("matched_tokens"),
            coalesce(~col("is_verbatim"), lit(False)).alias("is_reparameterised"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is reported by :func:`find_leaks`, preserving all columns."""
    return exclude_by_ids(docs, find_leaks(docs, benchmark))


def _extract_windows(
    docs: DataFrame,
    window_configs: Sequence[tuple[bool, int]],
    prefilter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract token windows for each ``(is_template, width)`` pair in ``window_configs``.

    ``slots`` holds the value of each name or unit token, and 0 for all other tokens.
    """

    def build_window_columns(
        batch: pa.RecordBatch, tokens: templates.Tokens, is_template: bool, width: int
    ) -> Columns:
        hashes, starts = windows(tokens.canonical(), tokens.bounds, width)
        if prefilter:
            candidates = prefilter(hashes)
            hashes = hashes[candidates]
            starts = starts[candidates]
        is_literal = tokens.kinds == templates.LITERAL
        literal_cumsum = lengths_to_bounds(is_literal)
        row_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
        token_indices = starts[:, None] + np.arange(width)
        is_name_or_unit = np.isin(
            tokens.kinds[token_indices], [templates.NAME, templates.UNIT]
        )
        newly_covered = np.minimum(np.diff(starts, prepend=-width), width)
        new_literals = (
            literal_cumsum[starts + width]
            - literal_cumsum[starts + width - newly_covered]
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "tokens": np.diff(tokens.bounds)[row_indices],
            "tokens_in_windows": np.bincount(row_indices, newly_covered).astype(
                np.int32
            )[row_indices],
            "literals": np.diff(literal_cumsum[tokens.bounds])[row_indices],
            "literals_in_windows": np.bincount(row_indices, new_literals).astype(
                np.int32
            )[row_indices],
            "is_literal": as_lists(is_literal[token_indices]),
            "is_template": np.full(len(row_indices), is_template),
            "width": np.full(len(row_indices), width),
            "hash": hashes.view(np.int64),
            "position": starts - tokens.bounds[row_indices],
            "slots": as_lists(
                tokens.values[token_indices].view(np.int64) * is_name_or_unit
            ),
        }

    def extract_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"], letters_and_digits)
            tokens_by_mode = {
                False: templates.verbatim(words),
                True: templates.to_template_tokens(words),
            }
            for is_template, width in window_configs:
                yield build_window_columns(
                    batch, tokens_by_mode[is_template], is_template, width
                )

    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    return map_partitions(texts, extract_partition_windows, _WINDOW_SCHEMA)


def _expand_by_match_requirement(
    doc_windows: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Explode each document window into one row per match requirement its text can satisfy.

    The required token and literal counts are bounded by the leak length, so the fan-out is small.
    """
    requirements = [
        list(row)
        for row in item_windows.select(*_MATCH_REQUIREMENT_COLUMNS).distinct().collect()
    ]

    def is_satisfiable(requirement: Column) -> Column:
        return (
            (requirement[0] <= col("tokens_in_windows"))
            & (requirement[1] <= col("literals_in_windows"))
            & (requirement[2] == col("width"))
        )

    requirements_col = array(*map(lit, requirements)).cast("array<array<int>>")
    exploded = doc_windows.withColumn(
        "need", explode(F.filter(requirements_col, is_satisfiable))
    )
    return exploded.withColumns(
        {name: col("need")[i] for i, name in enumerate(_MATCH_REQUIREMENT_COLUMNS)}
    )


def _build_bloom_filter(item_windows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Bloom filter of item window hashes, with each hash setting three bits of one word.

    The returned function gives the indices of hashes that may match, with no false negatives.
    """
    mask_expr = " | ".join(
        f"shiftleft(1L, int((hash >>> {shift}) & 63))" for shift in _BLOOM_FILTER_SHIFTS
    )
    nonzero_words = (
        item_windows.groupBy(
            col("hash").bitwiseAND(_BLOOM_FILTER_WORDS - 1).alias("word")
        )
        .agg(bit_or(expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_WORDS, np.uint64)
    bitset[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    broadcast_bitset = item_windows.sparkSession.sparkContext.broadcast(bitset)

    def find_candidates(hashes: np.ndarray) -> np.ndarray:
        bits = broadcast_bitset.value.take(
            hashes.view(np.int64) & (_BLOOM_FILTER_WORDS - 1)
        )
        candidates = np.flatnonzero(bits)
        for shift in _BLOOM_FILTER_SHIFTS:
            candidates = candidates[
                bits[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates

    return find_candidates


def _collect_array_union(arrays: Column) -> Column:
    """Collect the distinct elements of a group's arrays. Here the item length bounds the size."""
    return array_distinct(flatten(collect_set(arrays)))


def _is_one_to_one(pairs_col: str, *fields: str) -> Column:
    min_distinct = least(
        *(size(array_distinct(col(pairs_col)[field])) for field in fields)
    )
    return min_distinct == size(pairs_col)
