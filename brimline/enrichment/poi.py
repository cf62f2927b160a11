"""Point-of-interest (POI) features, used as a proxy for footfall around an outlet."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    size,
    when,
)

from brimline.functions.geo import to_grid_cell
from brimline.functions.numbers import total
from brimline.operators.proximity import (
    flag_within_radius,
    distance_to_nearest_by_kind,
    sum_within,
)
from brimline.sources.responses import CELL_KEY, ELEMENT_KEY

RADIUS_KM = 1.0
# Maps each POI category to a tag and a regex to search for in that tag's value.
# The empty pattern matches any non-null value.
CATEGORIES = {
    "schools": ("amenity", r"\Aschool\z"),
    "hospitals": ("amenity", "hospital|clinic|doctors"),
    "bus_stops": ("highway", r"\Abus_stop\z"),
    "banks": ("amenity", "bank|atm"),
    "shops": ("shop", ""),
    "worship": ("amenity", r"\Aplace_of_worship\z"),
    "restaurants": ("amenity", "restaurant|cafe|fast_food"),
    "tourism": ("tourism", ""),
    "fuel": ("amenity", r"\Afuel\z"),
    "markets": ("amenity", "marketplace"),
}
CATEGORY_COLUMNS = [f"poi_{category}" for category in CATEGORIES]
POI_COLUMNS = [*CATEGORY_COLUMNS, "poi_total"]


def categorize(elements: DataFrame) -> DataFrame:
    """Return one row per map element and matching category."""
    return elements.select(
        *ELEMENT_KEY,
        explode(_get_matching_categories()).alias("category"),
        "lat",
        "lon",
    )


def filter_to_bounding_box(
    elements: DataFrame, outlets: DataFrame, padding: float = 0.02
) -> DataFrame:
    """Filter elements to the outlets' bounding box, extended by ``padding`` degrees on each side."""
    south, north, west, east = outlets.agg(
        coalesce(F.min("latitude") - padding, lit(math.inf)),
        coalesce(F.max("latitude") + padding, lit(-math.inf)),
        coalesce(F.min("longitude") - padding, lit(math.inf)),
        coalesce(F.max("longitude") + padding, lit(-math.inf)),
    ).first()
    return elements.where(
        col("lat").between(south, north) & col("lon").between(west, east)
    )


def count_nearby(
    outlets: DataFrame,
    elements: DataFrame,
    radius_km: float = RADIUS_KM,
    weight: Column | None = None,
) -> DataFrame:
    """Count the POIs per category within ``radius_km`` of each outlet with coordinates.

    ``poi_total`` sums the category counts, so an element in two categories is counted twice.
    A ``weight`` of -1 retracts an element, which turns the counts into deltas.
    """
    weight = lit(1) if weight is None else weight
    sum_specs = {
        column: (when(_matches_category(category), weight).otherwise(0), radius_km)
        for column, category in zip(CATEGORY_COLUMNS, CATEGORIES)
    }
    counts = sum_within(
        outlets, "outlet_id", _filter_footfall_sites(elements), sum_specs
    )
    return counts.withColumn("poi_total", total(map(col, CATEGORY_COLUMNS)))


def find_nearest_by_category(outlets: DataFrame, elements: DataFrame) -> DataFrame:
    """Return the distance to the nearest POI per category, to differentiate remote outlets."""
    targets = _rename_coordinate_columns(categorize(elements))
    return distance_to_nearest_by_kind(
        outlets, "outlet_id", targets, "category", list(CATEGORIES)
    )


def find_unserved_cells(
    outlets: DataFrame, elements: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Find grid cells with POIs that have no outlet in range, as candidates for new outlets."""
    pois = _filter_footfall_sites(elements).select(
        *ELEMENT_KEY, "latitude", "longitude"
    )
    return (
        flag_within_radius(pois, outlets, radius_km, "served", ELEMENT_KEY)
        .withColumns(to_grid_cell(col("latitude"), col("longitude")))
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("pois"), count_if(~col("served")).alias("unserved_pois"))
        .where("unserved_pois > 0")
    )


def _matches_category(category: str) -> Column:
    tag, pattern = CATEGORIES[category]
    return col(tag).rlike(pattern)


def _get_matching_categories() -> Column:
    return array_compact(
        array(*[when(_matches_category(name), name) for name in CATEGORIES])
    )


def _filter_footfall_sites(elements: DataFrame) -> DataFrame:
    return _rename_coordinate_columns(
        elements.where(size(_get_matching_categories()) > 0)
    )


def _rename_coordinate_columns(elements: DataFrame) -> DataFrame:
    return elements.withColumnsRenamed({"lat": "latitude", "lon": "longitude"})
