"""Reproducible random sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from airshed.operators.frames import broadcast_if_small

# Hashes are grouped into about 1000 logarithmic bins, each about 4 percent wider than the last.
_BINS_PER_DOUBLING = 16


def exact_sample(
    df: DataFrame,
    id_col: str,
    size: int,
    seed: int,
    strata: Sequence[str] = (),
    population_col: str | None = None,
) -> DataFrame:
    """Sample ``size`` rows without replacement from each stratum, or all rows if it has fewer.

    Selects the rows with the lowest hashes of the seed and the unique ``id_col``, so the sample
    is independent of input partitioning. A histogram of the hashes determines each bin's quota.
    Only bins with a quota are shuffled, and each holds a small part of the sample regardless of
    input size. ``population_col`` names an optional output column for the stratum's row count.
    """
    if size <= 0:
        raise ValueError(f"The sample size must be positive, not {size}.")
    row_hash = shiftrightunsigned(xxhash64(lit(seed), id_col), 1)
    binned = df.withColumn("_band", floor(log2(row_hash + 1.0) * _BINS_PER_DOUBLING))

    stratum_window = Window.partitionBy(*strata)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - col(
        "count"
    )
    quotas = (
        binned.groupBy(*strata, "_band")
        .count()
        .select(
            *strata,
            "_band",
            (size - preceding_count).alias("_quota"),
            F.sum("count").over(stratum_window).alias(population_col or "_population"),
        )
        .filter(col("_quota") > 0)
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*strata, "_band").orderBy(row_hash, id_col)
    )
    return (
        binned.join(broadcast_if_small(quotas), [*strata, "_band"])
        .withColumn("_place", rank_in_bin)
        .filter(col("_place") <= col("_quota"))
        .drop("_band", "_quota", "_place", "_population")
    )
