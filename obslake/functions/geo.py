"""Great-circle distances and spatial grid cells on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, expr, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

# A cell ID packs three signed grid indexes. These are the ID offsets between adjacent cells along x, y and z.
CELL_STRIDES = (1 << 42, 1 << 21, 1)
MIN_CELL_SIZE_KM = EARTH_RADIUS_KM / ((1 << 20) - 2)


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are within their valid ranges. Never null."""
    return expr(
        "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) IS TRUE"
    )


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points, given the names of their coordinate columns."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cell(
    latitude: str, longitude: str, cell_size_km: float, shift_km: float = 0.0
) -> Column:
    """Return the ID of the 3D grid cell containing the point after shifting it by ``shift_km`` along each axis.

    Unlike a latitude/longitude grid, cubic cells have no discontinuity at the antimeridian and do not shrink near
    the poles.
    """
    if cell_size_km < MIN_CELL_SIZE_KM:
        raise ValueError(f"cells must be at least {MIN_CELL_SIZE_KM:.4f} km wide")
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    x, y, z = (
        floor(component * (EARTH_RADIUS_KM / cell_size_km) + shift_km / cell_size_km)
        * stride
        for component, stride in zip(unit_vector, CELL_STRIDES)
    )
    return x + y + z


def cell_size_for_distance(max_distance_km: float) -> float:
    """Return a cell size such that any two surface points in one cell are less than ``max_distance_km`` apart."""
    chord = 2 * EARTH_RADIUS_KM * math.sin(max_distance_km / (2 * EARTH_RADIUS_KM))
    return 0.999 * chord / math.sqrt(3)
