"""External stage: enrich the clean outlets from stored map and weather responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from brimline.cleaning.recipes import located
from brimline.enrichment.external import (
    join_external_features,
    compute_feature_means,
    build_weather_and_density_features,
)
from brimline.enrichment.poi import POI_COLUMNS, count_nearby
from brimline.enrichment.weather import aggregate_weather_by_cell
from brimline.plans.silver import read_silver
from brimline.session import run_concurrently
from brimline.sources.datasets import COORDINATES, OUTLETS
from brimline.sources.inputs import Inputs
from brimline.sources.lake import (
    EXTERNAL_FEATURES,
    MAP_ELEMENTS,
    POI_COUNTS,
    WEATHER_CELLS,
    Lake,
)
from brimline.sources.responses import extract_map_elements

log = logging.getLogger(__name__)


def build_external(inputs: Inputs, lake: Lake) -> DataFrame:
    """Overwrite the external features of every clean outlet and return the written table.

    Responses are parsed once into tables that incremental updates reuse. Point of interest (POI)
    counts are written next, so the gold stage has a fallback if this stage is interrupted.
    """
    weather_responses = inputs.read_optional("weather_responses")
    map_elements, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(
            MAP_ELEMENTS, extract_map_elements(inputs.read_optional("poi_responses"))
        ),
        lambda: lake.write(WEATHER_CELLS, aggregate_weather_by_cell(weather_responses)),
    )
    return complete_external(
        lake, count_nearby(located(read_silver(lake, COORDINATES)), map_elements)
    )


def complete_external(lake: Lake, poi_counts: DataFrame) -> DataFrame:
    """Write the POI counts, then join the weather and density features.

    Both ``EXTERNAL_FEATURES`` and ``POI_COUNTS`` end up with the full feature set.
    """
    located_outlets = located(read_silver(lake, COORDINATES))
    outlets = read_silver(lake, OUTLETS)
    stored_counts, weather_and_density = run_concurrently(
        lake.spark,
        lambda: lake.write(POI_COUNTS, poi_counts),
        lambda: build_weather_and_density_features(
            located_outlets, lake.read(WEATHER_CELLS)
        ),
    )
    feature_dfs = [stored_counts, *weather_and_density]
    features, _ = run_concurrently(
        lake.spark,
        lambda: lake.write(
            EXTERNAL_FEATURES, join_external_features(outlets, feature_dfs)
        ),
        lambda: lake.report(
            "external_feature_means", compute_feature_means(feature_dfs)
        ),
    )
    lake.write(POI_COUNTS, features)
    return features


def load_external(lake: Lake, outlets: DataFrame) -> DataFrame:
    """Load the external features, falling back to POI counts only, then to zero counts."""
    for table in (EXTERNAL_FEATURES, POI_COUNTS):
        if lake.has(table):
            features = lake.read(table)
            if table == POI_COUNTS:
                features = features.select(features.colRegex("`outlet_id|poi_.*`"))
            return join_external_features(outlets, [features])
    log.warning(
        "No external data under %s; using zero counts of points of interest", lake.root
    )
    return outlets.select(
        "outlet_id", *[lit(0).cast("long").alias(name) for name in POI_COLUMNS]
    )
