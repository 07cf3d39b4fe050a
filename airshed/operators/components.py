"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative: whichever of the node and its neighbours has
the lowest hash. This shrinks the graph by a constant fraction, so even a long chain takes only a
logarithmic number of iterations. Neither a component nor a node's edges have to fit in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from airshed.operators.frames import checkpoint_and_check_size
from airshed.workspace import checkpoint_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` that has an edge to another node.

    ``edges`` has the columns ``a`` and ``b``. Edges are undirected and may contain duplicates.
    """
    contractions = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count or not contractions:
        # Use each hash seed for two iterations, enough to contract a star graph of any size.
        leaders, is_small = checkpoint_and_check_size(
            _elect_leaders(edges, seed=len(contractions) // 2)
        )
        contractions.append(leaders)
        lookup = broadcast(leaders) if is_small else leaders
        for endpoint, other_endpoint in ("ab", "ba"):
            joined = edges.join(lookup.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.select(col("leader").alias(endpoint), other_endpoint)
        edges, edge_count = _deduplicate_edges(edges)

    labels = contractions.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(contractions):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    distinct_edges = canonical_edges.filter(col("a") != col("b")).distinct()
    distinct_edges, metrics = checkpoint_with_metrics(distinct_edges, links=count("*"))
    return distinct_edges, metrics["links"]


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    nodes = array("a", "b")
    candidates = edges.withColumn("node", explode(nodes)).withColumn(
        "bidder", explode(nodes)
    )
    min_hash_node = min_by("bidder", xxhash64(lit(seed), "bidder"))
    return candidates.groupBy("node").agg(min_hash_node.alias("leader"))
