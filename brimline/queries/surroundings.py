"""Geospatial queries for outlets: points of interest (POIs), weather and competitors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brimline.enrichment import density, poi, weather
from brimline.enrichment.external import (
    join_external_features,
    get_external_columns,
    compute_feature_means,
)
from brimline.operators.frames import union_all
from brimline.operators.proximity import approximate_neighbors, count_neighbors
from brimline.plans.external import build_external, load_external
from brimline.plans.silver import build_silver
from brimline.queries.network import OutletNetwork
from brimline.session import run_concurrently
from brimline.sources.datasets import COORDINATES, OUTLETS
from brimline.sources.lake import EXTERNAL_FEATURES, POI_COUNTS
from brimline.sources.responses import ELEMENT_KEY


def external_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the external stage and return its 18 location features for each clean outlet."""
    network = OutletNetwork(spark, data_dir)
    lake = network.scratch_lake()
    build_silver(network.raw, lake, [OUTLETS, COORDINATES])
    return build_external(network.inputs, lake)


def external_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features the gold stage loads after complete, partial and skipped enrichment."""
    network = OutletNetwork(spark, data_dir)
    outlet_ids = network.raw.outlet_ids.table
    feature_dfs = network.surroundings()
    scenarios = {
        "complete": {
            POI_COUNTS: feature_dfs[0],
            EXTERNAL_FEATURES: join_external_features(outlet_ids, feature_dfs),
        },
        "poi_only": {POI_COUNTS: feature_dfs[0]},
        "absent": {},
    }
    output_schema = {
        "poi_total": "long",
        "weather_temp_jan_avg": "double",
        "pop_outlets_2km": "long",
    }

    def run_scenario(scenario: str) -> DataFrame:
        lake = network.scratch_lake()
        for table, df in scenarios[scenario].items():
            lake.write(table, df)
        external_df = load_external(lake, outlet_ids)
        features = get_external_columns(external_df)
        missing_columns = {
            name: lit(None).cast(output_schema[name])
            for name in output_schema
            if name not in features
        }
        return external_df.withColumns(missing_columns).select(
            lit(scenario).alias("scenario"),
            "outlet_id",
            lit(len(features)).alias("feature_count"),
            *output_schema,
        )

    return union_all(
        run_concurrently(
            spark, *[partial(run_scenario, scenario) for scenario in scenarios]
        )
    )


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the main external features over the geolocated outlets."""
    network = OutletNetwork(spark, data_dir)
    outlets = network.located()
    feature_dfs = run_concurrently(
        spark,
        lambda: poi.count_nearby(outlets, network.elements()),
        lambda: weather.join_weather_to_outlets(outlets, network.weather_cells()),
        lambda: count_neighbors(outlets, "outlet_id", {"pop_outlets_2km": 2.0}),
    )
    return compute_feature_means(feature_dfs)


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter map elements to the padded bounding box of the outlet network."""
    network = OutletNetwork(spark, data_dir)
    elements_in_bbox = poi.filter_to_bounding_box(network.elements(), network.located())
    return elements_in_bbox.select(*ELEMENT_KEY, "lat", "lon")


def poi_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each map element to every footfall category that its tags match."""
    return poi.categorize(OutletNetwork(spark, data_dir).elements())


def poi_radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs by category within 1 km of each geolocated outlet."""
    network = OutletNetwork(spark, data_dir)
    return poi.count_nearby(network.located(), network.elements())


def nearest_poi_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each geolocated outlet to the nearest POI in each category."""
    network = OutletNetwork(spark, data_dir)
    return poi.find_nearest_by_category(network.located(), network.elements())


def unserved_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells containing footfall POIs that have no outlet within 1 km."""
    network = OutletNetwork(spark, data_dir)
    return poi.find_unserved_cells(network.located(), network.elements())


def grid_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather grid cells that contain outlets, and whether each has a response yet."""
    network = OutletNetwork(spark, data_dir)
    return weather.get_cell_request_status(
        network.located(), network.weather_responses()
    )


def weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate January temperature and rainfall per grid cell."""
    return weather.aggregate_weather_by_cell(
        OutletNetwork(spark, data_dir).weather_responses()
    )


def weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join January weather to each geolocated outlet, imputing missing values with the median."""
    network = OutletNetwork(spark, data_dir)
    return weather.join_weather_to_outlets(network.located(), network.weather_cells())


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other outlets within 500 m, 1 km and 2 km of each geolocated outlet."""
    return density.compute_outlet_density(OutletNetwork(spark, data_dir).located())


def approx_outlet_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of other outlets within 2 km, with a distance tolerance of 200 m."""
    outlets = OutletNetwork(spark, data_dir).located()
    return approximate_neighbors(
        outlets, "outlet_id", "approx_outlets_2km", 2.0, tolerance_km=0.2
    )


def nearest_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each geolocated outlet to its nearest competitor."""
    return density.compute_nearest_competitor_distance(
        OutletNetwork(spark, data_dir).located()
    )


def pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of outlets within 500 m of each other."""
    return density.find_competing_pairs(OutletNetwork(spark, data_dir).located())


def trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geolocated outlet to a contiguous commercial area."""
    return density.find_commercial_areas(OutletNetwork(spark, data_dir).located())
