"""Distance and grid functions for a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, rint, sin, sqrt

from brimline.functions.numbers import clip

EARTH_RADIUS_KM = 6371.0
GRID_CELLS_PER_DEGREE = 20


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points."""
    hav_lat = sin(radians(lat_b - lat_a) / 2) ** 2
    hav_lon = sin(radians(lon_b - lon_a) / 2) ** 2
    half_chord = sqrt(hav_lat + cos(radians(lat_a)) * cos(radians(lat_b)) * hav_lon)
    return chord_to_arc_km(2 * EARTH_RADIUS_KM * half_chord)


def to_cartesian_km(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates (x, y, z).

    Euclidean distance between these points is monotonic in great-circle distance, needs no
    trigonometry per pair, and has no special cases at the poles or the antimeridian.
    """
    lat, lon = radians(lat), radians(lon)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)


def arc_to_chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance."""
    return 2 * EARTH_RADIUS_KM * asin(clip(chord / (2 * EARTH_RADIUS_KM), 0.0, 1.0))


def to_grid_cell(lat: Column, lon: Column) -> dict[str, Column]:
    """Snap coordinates to a 0.05-degree grid, rounding half to even, and return the indices."""
    return {
        "cell_lat": rint(lat * GRID_CELLS_PER_DEGREE).try_cast("long"),
        "cell_lon": rint(lon * GRID_CELLS_PER_DEGREE).try_cast("long"),
    }
