"""Geospatial expressions for coordinates, distances and grids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asin,
    col,
    cos,
    floor,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that coordinates are in range. Faulty trackers send nulls and values such as 9999."""
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def haversine_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = sin(radians(col(to_lat) - col(from_lat)) / 2)
    sin_half_dlon = sin(radians(col(to_lon) - col(from_lon)) / 2)
    cos_product = cos(radians(from_lat)) * cos(radians(to_lat))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return asin(when(half_chord > 1, 1.0).otherwise(half_chord)) * (2 * EARTH_RADIUS_KM)


def grid_cell(coordinate_col: str, cells_per_degree: int) -> Column:
    """Return the row or column index of a coordinate in a regular grid."""
    return floor(col(coordinate_col) * cells_per_degree).try_cast("int")


def nearest(centres: Column, x: Column, y: Column, tolerance: float = 0.0) -> Column:
    """Return the index of the nearest `(x, y)` struct in `centres` by Euclidean distance.

    Distances within `tolerance` of the minimum are treated as ties and resolve to the lowest index.
    """
    distances = transform(centres, lambda centre: hypot(x - centre.x, y - centre.y))

    def find_first_match(min_dist: Column) -> Column:
        return array_position(
            transform(distances, lambda d: d <= min_dist + tolerance), True
        )

    position = aggregate(
        distances, lit(float("inf")), lambda acc, d: least(acc, d), find_first_match
    )
    return (position - 1).cast("int")
