"""Combine the external outlet features (POI, weather and density) into one table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from brimline.enrichment.density import (
    compute_nearest_competitor_distance,
    compute_outlet_density,
)
from brimline.enrichment.poi import CATEGORY_COLUMNS
from brimline.enrichment.weather import join_weather_to_outlets
from brimline.operators.frames import explode_records, materialize, union_all
from brimline.session import run_concurrently

EXTERNAL_PREFIXES = ("poi_", "weather_", "pop_")
_MONITORED_COLUMNS = [
    *CATEGORY_COLUMNS,
    "weather_temp_jan_avg",
    "weather_precip_jan_total",
    "pop_outlets_2km",
]


def build_weather_and_density_features(
    outlets: DataFrame, weather_cells: DataFrame
) -> list[DataFrame]:
    """Build the weather, density and nearest-competitor tables for outlets with coordinates."""
    return run_concurrently(
        outlets.sparkSession,
        lambda: join_weather_to_outlets(outlets, weather_cells),
        lambda: materialize(compute_outlet_density(outlets)),
        lambda: materialize(compute_nearest_competitor_distance(outlets)),
    )


def join_external_features(
    roster: DataFrame, sources: Iterable[DataFrame]
) -> DataFrame:
    """Left join the external columns of ``sources`` to every outlet, filling nulls with 0."""
    feature_dfs = [
        source.select("outlet_id", *get_external_columns(source)) for source in sources
    ]
    joined_df = reduce(
        lambda acc, df: acc.join(df, "outlet_id", "left"),
        feature_dfs,
        roster.select("outlet_id"),
    )
    return joined_df.fillna(0)


def get_external_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(EXTERNAL_PREFIXES)]


def compute_feature_means(sources: Iterable[DataFrame]) -> DataFrame:
    """Compute the mean of each monitored feature before zero filling, to detect empty sources."""
    return union_all(
        source.select(
            explode_records(
                {"feature": name, "outlets": count(name), "mean_value": avg(name)}
                for name in source.columns
                if name in _MONITORED_COLUMNS
            )
        )
        for source in sources
        if set(source.columns) & set(_MONITORED_COLUMNS)
    )
