"""Spherical Earth geometry. A *site* is a struct of ``latitude`` and ``longitude``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0


def site(latitude: Column, longitude: Column) -> Column:
    """Combine coordinates in degrees into a struct for use as a grouping or join key."""
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which indicates no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def distance_km(origin: Column, destination: Column) -> Column:
    """Compute the great-circle distance between two sites using the haversine formula."""

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(destination[coordinate] - origin[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_central_angle, lit(1.0))))


def to_cartesian_km(position: Column) -> Column:
    """Convert a site to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``.

    A grid over these has no discontinuity at the antimeridian and no distortion at the poles,
    and the Euclidean distance between two points never exceeds their great-circle distance.
    """
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return struct(
        (EARTH_RADIUS_KM * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_KM * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * sin(latitude)).alias("z"),
    )
