"""Spatial proximity searches implemented as equi-joins on 3D grid cells.

Co-located sensors share one site. Both searches avoid all-pairs comparisons in dense areas:
the nearest-neighbour search reduces its radius, and the fixed-radius search matches whole
patches (grid cells of sites) at a time.
"""

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    floor,
    getbit,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from airshed.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, distance_km
from airshed.functions.numbers import round_for_comparison
from airshed.operators.frames import union_all
from airshed.operators.ranking import top_n_per_group
from airshed.workspace import checkpointed, checkpoint_with_metrics

_AXES = ("x", "y", "z")
_MIN_SEARCH_RADIUS_KM = 0.001
_PATCH_SUBDIVISION = 16


def nearest_neighbours(sensors: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Find each sensor's ``k`` nearest neighbours within the radius, inclusive.

    Expects ``sensor_id`` and ``site``. Returns ``sensor_id``, ``rank_no``, ``neighbour_id`` and
    ``distance_km``. Ties are broken by the smaller id.
    """
    # Sensors at a site share one candidate list, so keep an extra entry for the self-match.
    num_candidates = k + 1
    candidates = checkpointed(
        top_n_per_group(
            sensors, ["site"], ["sensor_id"], num_candidates, "on_site"
        ).select(
            "sensor_id", "site", "on_site", to_cartesian_km(col("site")).alias("point")
        )
    )
    max_level = max(0, math.floor(math.log2(radius_km / _MIN_SEARCH_RADIUS_KM)))
    by_level = candidates.withColumn("level", explode(sequence(lit(0), lit(max_level))))
    point = col("point")
    search_radius = radius_km / F.pow(2.0, "level")

    # A cell half as wide as the search radius lies entirely within that radius, so the radius
    # is sufficient if the cell contains enough candidates.
    with_cells = by_level.withColumn("cube", _grid_cell(point, search_radius / 2))
    cell_counts = with_cells.groupBy("level", "cube").count()
    search_blocks = (
        with_cells.filter(col("on_site") == 1)
        .join(
            cell_counts.filter((col("count") >= num_candidates) | (col("level") == 0)),
            ["level", "cube"],
        )
        .groupBy("site", "point")
        .agg(F.max("level").alias("level"))
        .select(
            "site",
            "level",
            explode(_neighbouring_blocks(point, search_radius)).alias("block"),
        )
    )
    targets = by_level.select(
        col("sensor_id").alias("neighbour_id"),
        col("site").alias("neighbour_site"),
        "level",
        _grid_cell(point, 2 * search_radius).alias("block"),
    )
    within_radius = (
        search_blocks.join(targets, ["level", "block"])
        .withColumn("distance_km", distance_km(col("site"), col("neighbour_site")))
        .filter(col("distance_km") <= search_radius)
        .select("site", "neighbour_id", "distance_km")
    )
    order_by = [round_for_comparison(col("distance_km")), "neighbour_id"]
    site_neighbours = top_n_per_group(
        within_radius, ["site"], order_by, num_candidates, "place"
    )
    pairs = sensors.join(site_neighbours, "site").filter(
        col("sensor_id") != col("neighbour_id")
    )
    ranked = top_n_per_group(pairs, ["sensor_id"], order_by, k, "rank_no")
    return ranked.select("sensor_id", "rank_no", "neighbour_id", "distance_km")


class Neighbourhoods(NamedTuple):
    """Fixed-radius neighbourhoods, represented as patches of sites.

    Both DataFrames have ``site`` and ``patch``. A site's patches in ``reach`` are disjoint, and
    their ``members`` are exactly the sites within the radius, including the site itself.
    """

    reach: DataFrame
    members: DataFrame


def enclosing_patch(position: Column, radius_km: float) -> Column:
    """Return a site's top-level patch, whose members are all within the radius of each other."""
    return _patch_key(to_cartesian_km(position), radius_km, level=0)


def block_key(position: Column, radius_km: float) -> Column:
    """Return a site's block key, for joining against :func:`candidate_block_keys`."""
    return _grid_cell(to_cartesian_km(position), lit(2 * radius_km))


def candidate_block_keys(position: Column, radius_km: float) -> Column:
    """Return the keys of the eight blocks covering all sites within the radius of ``position``."""
    return _neighbouring_blocks(to_cartesian_km(position), lit(radius_km))


def build_neighbourhoods(sensors: DataFrame, radius_km: float) -> Neighbourhoods:
    """Find the patches that cover the radius around each distinct ``site`` in ``sensors``.

    Patches entirely inside the radius are kept, those entirely outside are pruned, and those
    crossing the boundary are subdivided and checked in the next iteration.
    """
    point = col("point")
    sites = (
        sensors.select("site")
        .distinct()
        .withColumn("point", to_cartesian_km(col("site")))
    )
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    corners = [
        _bounding_box_corner(F.min, point).alias("low"),
        _bounding_box_corner(F.max, point).alias("high"),
    ]
    min_distance, max_distance = _distances_to_box(point, col("low"), col("high"))

    matches_by_level = []
    pending = sites.withColumn(
        "parent", explode(_neighbouring_blocks(point, lit(radius_km)))
    )
    parent = _grid_cell(point, lit(2 * radius_km))
    for level in count():
        patch = _patch_key(point, radius_km, level)
        bounding_boxes = sites.groupBy(
            parent.alias("parent"), patch.alias("patch")
        ).agg(*corners)
        intersecting, metrics = checkpoint_with_metrics(
            pending.join(bounding_boxes, "parent")
            .filter(min_distance <= chord_km)
            .select(
                "site", "point", "patch", (max_distance <= chord_km).alias("inside")
            ),
            on_rim=count_if(~col("inside")),
        )
        matches_by_level.append(intersecting.filter("inside").select("site", "patch"))
        if not metrics["on_rim"]:
            break
        pending = intersecting.filter("not inside").selectExpr(
            "site", "point", "patch AS parent"
        )
        parent = patch

    reach = union_all(matches_by_level)
    site_patches = array(
        *[_patch_key(point, radius_km, depth) for depth in range(len(matches_by_level))]
    )
    members = sites.select("site", explode(site_patches).alias("patch"))
    return Neighbourhoods(
        reach, members.join(reach.select("patch").distinct(), "patch")
    )


def _patch_key(point: Column, radius_km: float, level: int) -> Column:
    width = radius_km / 2 / _PATCH_SUBDIVISION**level
    return _grid_cell(point, lit(width)).withField("level", lit(level))


def _grid_cell(point: Column, width: Column) -> Column:
    return struct(*[floor(point[axis] / width).alias(axis) for axis in _AXES])


def _neighbouring_blocks(point: Column, radius: Column) -> Column:
    """Return the eight grid cells of width ``2 * radius`` that cover the radius around a point."""
    min_index = {axis: floor((point[axis] - radius) / (2 * radius)) for axis in _AXES}

    def block_at_corner(corner: Column) -> Column:
        offsets = {axis: getbit(corner, lit(bit)) for bit, axis in enumerate(_AXES)}
        return struct(
            *[(min_index[axis] + offsets[axis]).alias(axis) for axis in _AXES]
        )

    return transform(sequence(lit(0), lit(7)), block_at_corner)


def _bounding_box_corner(agg_func: Callable[[Column], Column], point: Column) -> Column:
    return struct(*[agg_func(point[axis]).alias(axis) for axis in _AXES])


def _distances_to_box(
    point: Column, low: Column, high: Column
) -> tuple[Column, Column]:
    """Return the minimum and maximum Euclidean distances from a point to a bounding box."""

    def norm(components: list[Column]) -> Column:
        return sqrt(sum(component * component for component in components))

    min_deltas = [
        greatest(low[a] - point[a], point[a] - high[a], lit(0.0)) for a in _AXES
    ]
    max_deltas = [greatest(point[a] - low[a], high[a] - point[a]) for a in _AXES]
    return norm(min_deltas), norm(max_deltas)
