"""Queries for each group of outlet features and for the full feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brimline.features import calendar, history, matrix
from brimline.plans.external import build_external
from brimline.plans.gold import build_gold
from brimline.plans.silver import build_silver
from brimline.queries.network import OutletNetwork
from brimline.session import run_concurrently
from brimline.sources.datasets import (
    COORDINATES,
    HOLIDAYS,
    OUTLETS,
    SEASONALITY,
    TRANSACTIONS,
)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver, external and gold stages, and return the stored model-ready table."""
    network = OutletNetwork(spark, data_dir)
    lake = network.scratch_lake()

    def build_location_tables() -> None:
        build_silver(network.raw, lake, [OUTLETS, COORDINATES])
        build_external(network.inputs, lake)

    def build_sales_tables() -> None:
        build_silver(network.raw, lake, [TRANSACTIONS, SEASONALITY, HOLIDAYS])

    run_concurrently(spark, build_location_tables, build_sales_tables)
    return build_gold(network.raw.distributors, lake)


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid purchases to volume, billed amount and product count per outlet and month."""
    network = OutletNetwork(spark, data_dir)
    return network.on_roster(history.build_monthly_history(network.purchases()))


def history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly level, dispersion and upper percentiles for each outlet with purchases."""
    return _compute_history_features(spark, data_dir).select(
        "outlet_id", *history.LEVEL_COLUMNS
    )


def trend_and_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume trend and growth (last vs. first six months) for each outlet with purchases."""
    return _compute_history_features(spark, data_dir).select(
        "outlet_id", *history.MOMENTUM_COLUMNS
    )


def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 17 history features and the primary distributor for each outlet with purchases."""
    network = OutletNetwork(spark, data_dir)
    features = network.on_roster(history.purchase_features(network.features.totals))
    return features.select("outlet_id", "distributor_id", *history.HISTORY_COLUMNS)


def dominant_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid outlet's most frequent distributor, imputing the overall mode if absent."""
    network = OutletNetwork(spark, data_dir)
    outlet_distributors = network.features.served(network.raw.outlet_ids.table)
    return outlet_distributors.select(
        "outlet_id", "distributor_id", "txn_rows", "imputed"
    )


def outlet_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid outlet's cooler count, ordinal-encoded size and one-hot-encoded type."""
    outlets = matrix.encode_attributes(OutletNetwork(spark, data_dir).clean(OUTLETS))
    return outlets.select("outlet_id", *matrix.ATTRIBUTE_COLUMNS)


def geo_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid outlet's coordinates and planar density, imputing nulls with medians."""
    network = OutletNetwork(spark, data_dir)
    return matrix.build_geo_features(
        network.raw.outlet_ids.table, network.clean(COORDINATES)
    )


def seasonality_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the January seasonality factor and province of each valid outlet's distributor."""
    return (
        OutletNetwork(spark, data_dir)
        .territories()
        .select(
            "outlet_id",
            "distributor_id",
            "jan_label",
            calendar.JANUARY_FACTOR_COLUMN,
            *matrix.PROVINCE_FLAGS,
        )
    )


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical number of holidays and Poya days in January."""
    return calendar.summarize_january_holidays(
        OutletNetwork(spark, data_dir).clean(HOLIDAYS)
    )


def _compute_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    network = OutletNetwork(spark, data_dir)
    return network.on_roster(
        history.compute_history_features(
            history.build_monthly_history(network.purchases())
        )
    )
