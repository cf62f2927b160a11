"""Outlet density features, used as a population proxy and a measure of competition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brimline.functions.numbers import round_half_even
from brimline.operators.chaining import cluster_by_single_linkage
from brimline.operators.proximity import (
    find_pairs_within_radius,
    count_neighbors,
    distance_to_nearest_neighbor,
)

DENSITY_RADII_KM = {
    "pop_outlets_500m": 0.5,
    "pop_outlets_1km": 1.0,
    "pop_outlets_2km": 2.0,
}
NEAREST_DISTANCE_COLUMN = "pop_nearest_outlet_km"
# Outlets within walking distance of each other compete for the same customers.
COMPETITION_RADIUS_KM = 0.5


def compute_outlet_density(outlets: DataFrame) -> DataFrame:
    """Count the other outlets within each radius, including those at identical coordinates."""
    return count_neighbors(outlets, "outlet_id", DENSITY_RADII_KM)


def compute_nearest_competitor_distance(outlets: DataFrame) -> DataFrame:
    """Return the nearest-neighbour distance in km, rounded to the metre, with no radius limit."""
    distance = round_half_even(col("distance_km"), 3).alias(NEAREST_DISTANCE_COLUMN)
    return distance_to_nearest_neighbor(outlets, "outlet_id").select(
        "outlet_id", distance
    )


def find_competing_pairs(
    outlets: DataFrame, radius_km: float = COMPETITION_RADIUS_KM
) -> DataFrame:
    """Return each unique pair of outlets within ``radius_km``, with its distance."""
    pairs = find_pairs_within_radius(outlets, "outlet_id", radius_km)
    return pairs.withColumnsRenamed({"key_a": "outlet_a", "key_b": "outlet_b"})


def find_commercial_areas(
    outlets: DataFrame, link_km: float = COMPETITION_RADIUS_KM
) -> DataFrame:
    """Cluster outlets into areas by single linkage, using each area's first outlet as its ID."""
    areas = cluster_by_single_linkage(outlets, "outlet_id", link_km)
    return areas.withColumnsRenamed(
        {"group_id": "area_id", "group_size": "area_outlets"}
    )
