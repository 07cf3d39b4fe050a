"""Cluster sensors by their daily NO2 profile, such as sites with rush-hour or night-time peaks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    floor,
    forall,
    hour,
    lit,
    sqrt,
    transform,
    when,
)

from airshed.functions.numbers import is_finite
from airshed.operators.events import timed_events
from airshed.workspace import checkpointed

_BLOCK_HOURS = 4
_BLOCKS = range(24 // _BLOCK_HOURS)


def compute_daily_profiles(events: DataFrame) -> DataFrame:
    """Compute each sensor's mean NO2 per four-hour block as ``shape``, normalised to a mean of 1.

    Sensors are dropped if any block is empty or has a non-positive mean.
    """
    block = floor(hour("event_ts") / _BLOCK_HOURS)
    block_means = array(*[avg(when(block == i, col("no2"))) for i in _BLOCKS])
    overall_mean = sum(col("means")[i] for i in _BLOCKS) / len(_BLOCKS)
    return (
        timed_events(events.filter(is_finite(col("no2"))))
        .groupBy("sensor_id")
        .agg(count("*").alias("reading_count"), block_means.alias("means"))
        .filter(forall("means", lambda mean: mean > 0))
        .withColumn("shape", transform("means", lambda mean: mean / overall_mean))
        .drop("means")
    )


def cluster_profiles(
    events: DataFrame, num_clusters: int = 4, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Assign each sensor a ``cluster_no`` and compute its distance from the cluster centroid.

    k-means can converge to a poor local optimum, so the best of ``restarts`` runs is used.
    """
    profiles = checkpointed(compute_daily_profiles(events))
    clustered = profiles.withColumn("cluster_no", lit(0))
    if profiles.agg(F.min("shape") < F.max("shape")).first()[0]:
        points = profiles.withColumn("features", array_to_vector("shape"))
        k_means = KMeans(k=num_clusters, predictionCol="cluster_no")
        models = [
            k_means.setSeed(seed + attempt).fit(points) for attempt in range(restarts)
        ]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    profile = col("shape")
    centroid = col("centre")
    centroids = clustered.groupBy("cluster_no").agg(
        array(*[avg(profile[i]) for i in _BLOCKS]).alias("centre")
    )
    distance = sqrt(sum(F.pow(profile[i] - centroid[i], 2) for i in _BLOCKS))
    # Safe to broadcast: there are at most ``num_clusters`` centroids.
    return clustered.join(broadcast(centroids), "cluster_no").select(
        "sensor_id", "reading_count", "cluster_no", distance.alias("centre_distance")
    )
