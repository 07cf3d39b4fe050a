"""Geospatial analytics: grid aggregates, neighbours, spatial interpolation and hotspot regions."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    radians,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from airshed.functions.geo import EARTH_RADIUS_KM, distance_km, site
from airshed.functions.numbers import round_for_comparison, finite_or_null
from airshed.operators.components import connected_components
from airshed.operators.events import (
    first_site,
    hourly_pm25,
    pm25_readings,
    filter_valid_positions,
    get_sensor_sites,
    timed_events,
)
from airshed.operators.frames import broadcast_if_small
from airshed.operators.proximity import (
    enclosing_patch,
    nearest_neighbours,
    build_neighbourhoods,
)
from airshed.operators.reports import exceedance_count, mean_pollutants
from airshed.schema import PM25_LIMIT
from airshed.workspace import checkpointed

CELLS_PER_DEGREE = 100
NEIGHBOUR_RADIUS_KM = 2.0

_CELLS_TO_POLE = 90 * CELLS_PER_DEGREE
_CELLS_TO_DATE_LINE = 180 * CELLS_PER_DEGREE


def aggregate_daily_grid(events: DataFrame, limit: float = PM25_LIMIT) -> DataFrame:
    """Aggregate event counts, sensor counts and pollutant metrics by day and grid cell."""

    def cell_index(coordinate: str) -> Column:
        return floor(col(coordinate) * CELLS_PER_DEGREE).cast("int")

    return (
        timed_events(filter_valid_positions(events))
        .withColumns(
            {"cell_lat": cell_index("latitude"), "cell_lon": cell_index("longitude")}
        )
        .groupBy("event_date", "cell_lat", "cell_lon")
        .agg(
            count("*").alias("event_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            *mean_pollutants(),
            exceedance_count(limit),
        )
    )


def find_nearest_sensors(
    events: DataFrame, neighbours: int = 5, radius_km: float = 10.0
) -> DataFrame:
    """Find each sensor's nearest neighbours, which can serve as fallbacks during an outage."""
    return nearest_neighbours(
        checkpointed(get_sensor_sites(events)), neighbours, radius_km
    )


def with_neighbour_mean(
    df: DataFrame, value_col: str, period_col: str, sensors: DataFrame, radius_km: float
) -> DataFrame:
    """Add ``neighbour_mean``, the mean ``value_col`` of other nearby sensors in the same period.

    ``df`` has one row per sensor and period, and ``sensors`` maps each sensor to its site. Rows
    with no neighbour in their period are dropped.
    """
    site_patches, members = _index_neighbourhoods(sensors, radius_km)
    patch_values = checkpointed(df.join(broadcast_if_small(members), "sensor_id"))
    with_totals = _with_patch_totals(patch_values, value_col, period_col)

    patch_totals = with_totals.filter("is_peak").select(
        "patch_no", period_col, (col("rest") + col("peak")).alias("sum"), "count"
    )
    outer_totals = (
        patch_totals.join(site_patches.filter(~col("at_home")), "patch_no")
        .groupBy("site_no", period_col)
        .agg(F.sum("sum").alias("outer_sum"), F.sum("count").alias("outer_count"))
    )
    # Each sensor's row already has the totals of its enclosing patch; subtract its own value.
    sensor_rows = with_totals.filter("at_home").withColumn(
        "home_sum", (col("peak") - col(value_col)) + col("rest")
    )
    neighbour_count = col("count") - 1 + zeroifnull("outer_count")
    neighbour_sum = col("home_sum") + zeroifnull("outer_sum")
    return (
        sensor_rows.join(outer_totals, ["site_no", period_col], "left")
        .filter(neighbour_count > 0)
        .select(*df.columns, (neighbour_sum / neighbour_count).alias("neighbour_mean"))
    )


def _index_neighbourhoods(
    sensors: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the patches in range of each site and the patches each sensor belongs to.

    ``site_no`` and ``patch_no`` are surrogate keys, which are cheaper to shuffle than coordinates.
    ``at_home`` flags a site's enclosing patch, and ``is_alone`` flags single-sensor patches.
    """
    site_patches, members = build_neighbourhoods(sensors, radius_km)
    members = sensors.join(members, "site")
    surrogate_key = monotonically_increasing_id()
    sites = checkpointed(
        sensors.select("site").distinct().withColumn("site_no", surrogate_key)
    )
    patches = members.groupBy("patch").agg((count("*") == 1).alias("is_alone"))
    patches = checkpointed(patches.withColumn("patch_no", surrogate_key))

    def with_surrogate_keys(pairs: DataFrame) -> DataFrame:
        is_enclosing_patch = col("patch") == enclosing_patch(col("site"), radius_km)
        joined = pairs.join(sites, "site").join(patches, "patch")
        return joined.withColumn("at_home", is_enclosing_patch).drop("site", "patch")

    return with_surrogate_keys(site_patches), with_surrogate_keys(members)


def _with_patch_totals(df: DataFrame, value_col: str, period_col: str) -> DataFrame:
    """Add ``count``, ``peak`` and ``rest`` (the sum of non-peak values) per patch and period.

    The peak is the value of greatest magnitude, and ``is_peak`` flags its row. It is stored
    separately so that subtracting an extreme outlier loses no precision in the remaining sum.
    Single-sensor patches need no shuffle, and a window partition has at most one row per sensor,
    regardless of history length.
    """
    single_sensor = df.filter("is_alone").withColumns(
        {
            "is_peak": lit(True),
            "peak": col(value_col),
            "rest": lit(0.0),
            "count": lit(1),
        }
    )
    patch_window = Window.partitionBy("patch_no", period_col)
    rank_window = patch_window.orderBy(F.abs(value_col).desc(), desc("sensor_id"))
    full_frame = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_peak_value = when(~col("is_peak"), col(value_col)).otherwise(0.0)
    aggregates = {
        "peak": first(value_col),
        "rest": F.sum(non_peak_value),
        "count": count("*"),
    }
    multi_sensor = (
        df.filter(~col("is_alone"))
        .withColumn("is_peak", row_number().over(rank_window) == 1)
        .withColumns({name: agg.over(full_frame) for name, agg in aggregates.items()})
    )
    return single_sensor.unionByName(checkpointed(multi_sensor))


def compute_neighbour_agreement(
    events: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compare each sensor's hourly PM2.5 with the mean of its neighbours."""
    sensors = checkpointed(get_sensor_sites(events))
    shared_hours = with_neighbour_mean(
        hourly_pm25(events), "pm25", "hour_no", sensors, radius_km
    )
    return shared_hours.groupBy("sensor_id").agg(
        count("*").alias("shared_hours"),
        avg("pm25").alias("own_avg_pm25"),
        avg("neighbour_mean").alias("neighbour_avg_pm25"),
        avg(F.abs(col("pm25") - col("neighbour_mean"))).alias("mean_abs_gap"),
    )


def interpolate_surface(
    events: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_distance_km: float = 0.05,
) -> DataFrame:
    """Interpolate mean PM2.5 at the centre of each grid cell near a sensor.

    Uses inverse distance weighting (IDW) with a power of 2.
    """
    sites = (
        events.groupBy("sensor_id")
        .agg(first_site(), avg(finite_or_null(col("pm25"))).alias("level"))
        .dropna(subset=["site", "level"])
        .groupBy("site")
        .agg(F.sum("level").alias("level_sum"), count("*").alias("sensors"))
    )
    centre = site(
        *[(col(name) + 0.5) / CELLS_PER_DEGREE for name in ("cell_lat", "cell_lon")]
    )
    weight = F.pow(greatest("distance_km", lit(min_distance_km)), -2)
    estimate = F.sum(weight * col("level_sum")) / F.sum(weight * col("sensors"))
    return (
        _explode_bounding_box_cells(sites, radius_km)
        .withColumn("distance_km", distance_km(col("site"), centre))
        .filter(col("distance_km") <= radius_km)
        .groupBy("cell_lat", "cell_lon")
        .agg(F.sum("sensors").alias("sensor_count"), estimate.alias("estimated_pm25"))
    )


def _explode_bounding_box_cells(sites: DataFrame, radius_km: float) -> DataFrame:
    """Explode each site into the grid cells of its bounding box, wrapping at the antimeridian."""
    radius_rad = radius_km / EARTH_RADIUS_KM
    latitude = col("site.latitude")
    longitude = col("site.longitude")

    def cell_index(degrees: Column) -> Column:
        return floor(degrees * CELLS_PER_DEGREE).cast("int")

    lat_cells = sequence(
        greatest(cell_index(latitude - math.degrees(radius_rad)), lit(-_CELLS_TO_POLE)),
        least(cell_index(latitude + math.degrees(radius_rad)), lit(_CELLS_TO_POLE - 1)),
    )
    cos_lat = cos(radians(latitude))
    half_width = when(
        cos_lat > math.sin(radius_rad), F.degrees(asin(math.sin(radius_rad) / cos_lat))
    ).otherwise(180.0)
    west = cell_index(longitude - half_width)
    n_lon = 2 * _CELLS_TO_DATE_LINE
    lon_cells = sequence(
        west, least(cell_index(longitude + half_width), west + n_lon - 1)
    )
    wrapped = (
        pmod(col("cell_lon") + _CELLS_TO_DATE_LINE, lit(n_lon)) - _CELLS_TO_DATE_LINE
    )
    return (
        sites.withColumn("cell_lat", explode(lat_cells))
        .withColumn("cell_lon", explode(lon_cells))
        .withColumn("cell_lon", wrapped)
    )


def find_hotspot_regions(
    events: DataFrame, limit: float = PM25_LIMIT, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster neighbouring sensors whose daily mean exceeds ``limit`` into connected components.

    Sensors with the same enclosing patch are all neighbours, so the graph has one node per day
    and enclosing patch, regardless of sensor density.
    """
    exceedances = (
        pm25_readings(events)
        .groupBy("sensor_id", "event_date")
        .agg(avg("pm25").alias("pm25"))
        .filter(round_for_comparison(col("pm25")) > limit)
    )
    node = enclosing_patch(col("site"), radius_km).withField(
        "event_date", col("event_date")
    )
    hotspots = checkpointed(
        exceedances.join(get_sensor_sites(events), "sensor_id").withColumn("node", node)
    )

    site_patches, members = build_neighbourhoods(hotspots, radius_km)
    hotspot_sites = hotspots.select("event_date", "site", "node").distinct()

    def get_nodes(patches: DataFrame, endpoint: str) -> DataFrame:
        joined = hotspot_sites.join(patches, "site")
        return joined.select(
            "event_date", "patch", col("node").alias(endpoint)
        ).distinct()

    edges = get_nodes(site_patches, "a").join(
        get_nodes(members, "b"), ["event_date", "patch"]
    )
    labelled = hotspots.join(connected_components(edges), "node", "left").select(
        "event_date", "sensor_id", coalesce("component", "node").alias("region")
    )
    labelled = checkpointed(labelled)
    regions = labelled.groupBy("region").agg(
        F.min("sensor_id").alias("region_id"), count("*").alias("region_size")
    )
    return labelled.join(regions, "region").drop("region")
