"""Cluster similar documents with LSH banding, avoiding all-pairs comparisons within a bucket.

1. Identical texts are deduplicated into a single node, regardless of the number of copies.
2. Signatures are split into bands, and nodes that match on a band share a bucket.
3. Each bucket's members are compared exactly with its leader, the member with the most bucket
   collisions. This resolves a large group of near-duplicates with one comparison per member.
4. If a bucket's other members still span multiple clusters, they may be similar to each other. An
   exact prefix-filter join (Xiao, Wang, Lin and Yu, WWW 2008) finds those pairs without generating
   candidates for documents that only share a common passage.

Two similar texts that share any bucket therefore end up in the same cluster, with no cap on bucket
size. Per-bucket aggregates are materialised before being joined back, because Spark cannot
otherwise split a skewed bucket.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    first,
    least,
    max_by,
    sha2,
    struct,
    unhex,
)

from airshed.llm.batches import Columns, as_lists, map_slices, map_text
from airshed.llm.corpus import stored, select_texts, filter_by_ids
from airshed.llm.words import GOLDEN_GAMMA, WeightedSets, mix64, parent_indices
from airshed.operators.components import connected_components
from airshed.operators.frames import broadcast_if_small
from airshed.workspace import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

# Tolerance for comparing sums of weights, so that floating-point rounding cannot break a tie.
_ROUNDING_TOLERANCE = 1e-9


class Hasher(Protocol):
    """A text hasher whose signature collision probability equals the sets' Jaccard similarity."""

    band_rows: int

    def sets(self, texts: pa.Array) -> WeightedSets: ...

    def signatures(self, sets: WeightedSets) -> np.ndarray: ...


def cluster_by_similarity(
    docs: DataFrame, hasher: Hasher, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ID in its cluster.

    Clusters are connected components of texts with an exact Jaccard similarity >= ``threshold``.
    Null and empty texts are treated as identical, and long texts are not truncated. Duplicate rows
    are preserved, and texts that share an ID may be linked through that ID. A row with a null ID
    gets the cluster of its exact duplicates, or null if none of them has an ID. Other columns are
    ignored, and empty input produces empty output.
    """
    min_similarity = threshold - _ROUNDING_TOLERANCE
    texts = select_texts(docs)
    bands = map_text(
        "text", lambda texts: _compute_band_buckets(hasher, texts), "array<bigint>"
    )
    digest = unhex(sha2("text", 256))
    hashed_docs = stored(
        texts.select("doc_id", digest.alias("digest"), bands.alias("bands")), "bands"
    )
    dedup_aggs = [F.min("doc_id").alias("node"), first("bands").alias("bands")]
    nodes = stored(
        hashed_docs.groupBy("digest").agg(*dedup_aggs).dropna(), "distinct-texts"
    )

    members = _find_shared_bucket_members(nodes)
    candidate_texts = filter_by_ids(
        texts, members.select(col("node").alias("doc_id"))
    ).distinct()
    candidate_texts = stored(
        candidate_texts.withColumnRenamed("doc_id", "node"), "candidate-texts"
    )
    non_leaders = members.filter(col("node") != col("leader"))
    leader_pairs = non_leaders.select(col("node").alias("a"), col("leader").alias("b"))
    clusters = _build_clusters(
        _verify_pairs(leader_pairs, candidate_texts, hasher, min_similarity)
    )

    unresolved_texts = candidate_texts.join(
        _find_unresolved_nodes(non_leaders, clusters), "node"
    )
    candidate_pairs = _find_prefix_candidate_pairs(
        unresolved_texts, hasher, min_similarity
    )
    new_edges = checkpointed(
        _verify_pairs(candidate_pairs, candidate_texts, hasher, min_similarity)
    )
    if not new_edges.isEmpty():
        clusters = _build_clusters(new_edges.union(clusters.select("node", "class_id")))

    clusters_by_digest = _with_class_id(nodes.select("digest", "node"), clusters)
    return hashed_docs.join(clusters_by_digest, "digest", "left").select(
        "doc_id", "class_id"
    )


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute each pair's weighted Jaccard similarity: sum(min weights) / sum(max weights)."""
    intersection = np.zeros(len(left))
    for i in range(len(left)):
        left_set = left.part(i, i + 1)
        right_set = right.part(i, i + 1)
        indices = np.searchsorted(right_set.hashes, left_set.hashes) % len(
            right_set.hashes
        )
        in_both = right_set.hashes[indices] == left_set.hashes
        intersection[i] = np.minimum(left_set.weights, right_set.weights[indices])[
            in_both
        ].sum()
    return intersection / (left.totals() + right.totals() - intersection)


def _compute_band_buckets(hasher: Hasher, texts: pa.Array) -> pa.Array:
    bands = hasher.signatures(hasher.sets(texts)).reshape(
        len(texts), -1, hasher.band_rows
    )
    buckets = np.arange(bands.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(hasher.band_rows):
        buckets = mix64(buckets + bands[:, :, row])
    return as_lists(buckets.view(np.int64))


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for each member of a multi-member bucket."""
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = broadcast_if_small(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    collision_score = F.sum("count").over(Window.partitionBy("node"))
    members = checkpointed(
        node_buckets.join(shared_buckets, "bucket").withColumn(
            "company", collision_score
        )
    )
    leader = max_by("node", struct("company", "node")).alias("leader")
    members_with_leader = members.join(
        broadcast_if_small(members.groupBy("bucket").agg(leader)), "bucket"
    )
    return stored(members_with_leader.select("bucket", "node", "leader"), "buckets")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, hasher: Hasher, min_similarity: float
) -> DataFrame:
    """Return the pairs (``a``, ``b``) whose exact similarity is at least ``min_similarity``."""

    def verify_batch(batch: pa.RecordBatch) -> Columns:
        is_similar = (
            weighted_jaccard(hasher.sets(batch["text_a"]), hasher.sets(batch["text_b"]))
            >= min_similarity
        )
        return {side: batch[side].filter(is_similar) for side in "ab"}

    # Join the side that may have hot keys last, when rows carry text and their size exposes the skew.
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(
            texts.withColumnsRenamed({"node": side, "text": f"text_{side}"}), side
        )
    return map_slices(pairs, verify_batch, "a bigint, b bigint")


def _build_clusters(edges: DataFrame) -> DataFrame:
    components = checkpointed(connected_components(edges))
    cluster_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    labelled_nodes = components.join(broadcast_if_small(cluster_ids), "component")
    return stored(labelled_nodes.select("node", "class_id"), "classes")


def _with_class_id(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    joined_df = nodes.join(clusters, "node", "left")
    return joined_df.withColumn("class_id", coalesce("class_id", "node"))


def _find_unresolved_nodes(non_leaders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``node`` and ``class_id`` for non-leaders that share a bucket but not a cluster."""
    labelled_nodes = _with_class_id(non_leaders, clusters)
    is_mixed = (F.min("class_id") < F.max("class_id")).alias("is_mixed")
    mixed_buckets = labelled_nodes.groupBy("bucket").agg(is_mixed).filter("is_mixed")
    return (
        labelled_nodes.join(broadcast_if_small(mixed_buckets), "bucket")
        .select("node", "class_id")
        .distinct()
    )


def _find_prefix_candidate_pairs(
    texts: DataFrame, hasher: Hasher, min_similarity: float
) -> DataFrame:
    """Generate candidate pairs (``a``, ``b``) that include every similar cross-cluster pair.

    With shingles ordered by ascending frequency, the overlap of two texts is bounded by the suffix
    weight (``rest``) starting at their first shared shingle. The overlap must be at least
    ``min_similarity / (1 + min_similarity)`` of their combined weight, so that shingle must fall in
    a short prefix of each text. The prefix is shorter still for the text with the lower weight.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        sets = hasher.sets(batch["text"])
        row_indices = parent_indices(sets.bounds)
        return {
            "node": batch["node"].take(row_indices),
            "class_id": batch["class_id"].take(row_indices),
            "total": sets.totals()[row_indices],
            "shingle": sets.hashes.view(np.int64),
            "weight": sets.weights,
        }

    schema = "node bigint, class_id bigint, total double, shingle bigint, weight double"
    shingles = stored(map_slices(texts, explode_shingles, schema), "shingles")
    frequencies = shingles.groupBy("shingle").agg(
        count_distinct("class_id").alias("classes")
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("classes"), "shingle")
    prefixes = stored(
        shingles.join(
            broadcast_if_small(frequencies.filter(col("classes") > 1)), "shingle"
        )
        .withColumn("rest", F.sum("weight").over(suffix_window))
        .filter(col("rest") >= min_similarity * col("total"))
        .select("shingle", "class_id", "node", "total", "rest"),
        "prefixes",
    )

    return _join_overlapping_prefixes(prefixes, min_similarity / (1 + min_similarity))


def _join_overlapping_prefixes(
    prefixes: DataFrame, min_overlap_ratio: float
) -> DataFrame:
    """Return the pairs that share a prefix shingle and satisfy the overlap bound.

    Each text's suffix weight (``rest``) must be at least ``min_overlap_ratio`` of the pair's
    combined weight. Clusters are joined first, using bounds aggregated over their members, so a
    large cluster counts once and is expanded only against documents that a member could match.
    """
    # ``reach`` is the maximum total weight of a matching text, given this text's suffix weight.
    members = prefixes.select(
        "shingle",
        "class_id",
        "node",
        col("total").alias("lightest"),
        col("total").alias("heaviest"),
        (col("rest") / min_overlap_ratio - col("total")).alias("reach"),
    )
    short_prefixes = members.filter(col("reach") >= col("lightest"))

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(struct("*").alias(alias))

    def aggregate_bounds(df: DataFrame) -> DataFrame:
        agg_funcs = {"lightest": F.min, "heaviest": F.max, "reach": F.max}
        bounds = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        return df.groupBy("shingle", "class_id").agg(*bounds)

    a, b = col("a"), col("b")
    within_bounds = (a.lightest <= least(b.heaviest, b.reach)) & (b.lightest <= a.reach)
    join_condition = (a.shingle == b.shingle) & (a.class_id != b.class_id)
    pairs = to_struct(aggregate_bounds(short_prefixes), "a").join(
        to_struct(aggregate_bounds(members), "b"), join_condition & within_bounds
    )
    for side, side_df in (("b", members), ("a", short_prefixes)):
        cluster, member = col(side), col("member")
        is_member = (member.shingle == cluster.shingle) & (
            member.class_id == cluster.class_id
        )
        pairs = pairs.join(to_struct(side_df, "member"), is_member).withColumn(
            side, member
        )
        pairs = pairs.drop("member").filter(within_bounds)
    return pairs.select(a.node.alias("a"), b.node.alias("b"))
