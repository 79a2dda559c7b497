"""Geospatial functions using a spherical Earth model.

Points are structs of Cartesian ``x``, ``y`` and ``z`` in metres. Euclidean distance is monotonic in
great-circle distance and needs no special handling at the poles or the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not ``0, 0``, which geocoders return on failure."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_M
    return struct(
        (xy_radius * cos(lon_rad)).alias("x"),
        (xy_radius * sin(lon_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def distance_to_box(point: Column, box_min: Column, box_max: Column) -> Column:
    """Return a lower bound on the great-circle distance in metres from a point to a bounding box.

    When ``box_min`` equals ``box_max``, this is the distance between two points.
    """
    deltas = [
        greatest(box_min[a] - point[a], point[a] - box_max[a], lit(0.0)) for a in AXES
    ]
    chord = sqrt(deltas[0] * deltas[0] + deltas[1] * deltas[1] + deltas[2] * deltas[2])
    diameter = 2 * EARTH_RADIUS_M
    return asin(least(chord / diameter, lit(1.0))) * diameter
