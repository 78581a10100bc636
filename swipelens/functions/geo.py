"""Distances and grid cells for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    concat,
    cos,
    format_string,
    greatest,
    hypot,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = 111.0


def haversine_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Return the great-circle distance, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlong = sin(radians(long2 - long1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlong, 2)
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    has_coordinates = (lat1 + long1 + lat2 + long2).isNotNull()
    return when(has_coordinates, 2 * EARTH_RADIUS_KM * asin(sqrt(clamped)))


def planar_km(lat1: Column, long1: Column, lat2: Column, long2: Column) -> Column:
    """Return an approximate Euclidean distance, treating degrees as planar coordinates."""
    return KM_PER_DEGREE * hypot(lat2 - lat1, long2 - long1)


def grid_cell(lat: Column, long: Column) -> Column:
    """Return the 0.1-degree grid cell, e.g. ``41.0_-87.6``, or null if either coordinate is null."""

    def format_coordinate(degrees: Column) -> Column:
        rounded = rint(degrees * 10) / 10 + 0.0
        # Casting to string switches to scientific notation at 1e7 and above.
        return when(F.abs(rounded) >= 1e7, format_string("%.1f", rounded)).otherwise(
            rounded.cast("string")
        )

    return concat(format_coordinate(lat), lit("_"), format_coordinate(long))
