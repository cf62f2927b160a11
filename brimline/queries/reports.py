"""Diagnostics and planning reports over the rule-based predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brimline.estimation.ensemble import PREDICTION_COLUMN, RuleBased
from brimline.estimation.rules import with_rule_estimates
from brimline.features.history import (
    build_monthly_history,
    build_monthly_history_with_distributor,
)
from brimline.queries.network import OutletNetwork
from brimline.reports import diagnostics, planning, validation
from brimline.sources.datasets import OUTLETS, SEASONALITY, TRANSACTIONS


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the predictions and the share that reach the historical mean and maximum."""
    return diagnostics.summarize_predictions(OutletNetwork(spark, data_dir).potential())


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten predictions by outlet id, for a spot check."""
    return diagnostics.preview(
        OutletNetwork(spark, data_dir)
        .potential()
        .select("outlet_id", PREDICTION_COLUMN)
    )


def potential_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the mean prediction increases with outlet size."""
    return diagnostics.mean_by_size(OutletNetwork(spark, data_dir).potential())


def prediction_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight exact percentiles of the predictions."""
    return diagnostics.percentiles(OutletNetwork(spark, data_dir).potential())


def approx_prediction_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate prediction percentiles for the network and for each distributor."""
    return diagnostics.percentiles_by_territory(
        OutletNetwork(spark, data_dir).potential()
    )


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram and kernel density estimate for the distribution chart."""
    return diagnostics.histogram(OutletNetwork(spark, data_dir).potential())


def method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of each of the four ceiling estimates."""
    return diagnostics.compare_methods(
        RuleBased().methods(OutletNetwork(spark, data_dir).features.sales)
    )


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of constrained outlets, their mean uplift and the training set size."""
    estimates = with_rule_estimates(OutletNetwork(spark, data_dir).features.sales)
    return diagnostics.summarize_constraints(estimates)


def factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outlets by January seasonality factor."""
    return diagnostics.count_outlets_by_factor(
        OutletNetwork(spark, data_dir).territories()
    )


def constraint_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constrained outlets and their volume for nine pairs of detection thresholds."""
    return validation.sweep_thresholds(OutletNetwork(spark, data_dir).features.sales)


def constraint_signal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each constraint signal coincides with a plateau in the history."""
    network = OutletNetwork(spark, data_dir)
    monthly_df = network.on_roster(build_monthly_history(network.purchases()))
    return validation.check_constraint_signals(monthly_df)


def ceiling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ceiling estimates from the first two years against the months of the third."""
    network = OutletNetwork(spark, data_dir)
    monthly_df = build_monthly_history(network.purchases())
    return validation.backtest_ceilings(monthly_df, network.clean(OUTLETS))


def seasonality_label_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the assumed and observed factors for each seasonality rating."""
    network = OutletNetwork(spark, data_dir)
    monthly_df = network.on_roster(
        build_monthly_history_with_distributor(network.features.totals)
    )
    return validation.check_seasonal_factors(monthly_df, network.clean(SEASONALITY))


def training_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure covariate shift per feature between constrained outlets and the training set."""
    return validation.measure_training_shift(OutletNetwork(spark, data_dir).matrix())


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each outlet's periods without purchases and estimate the missed volume in litres."""
    network = OutletNetwork(spark, data_dir)
    return planning.find_purchase_gaps(
        network.on_roster(
            build_monthly_history_with_distributor(network.features.totals)
        )
    )


def headroom_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distributor's top 20 outlets by untapped volume."""
    return planning.rank_headroom(OutletNetwork(spark, data_dir).potential())


def territory_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up potential and recent volume to distributor, province and network level."""
    return planning.territory_totals(OutletNetwork(spark, data_dir).potential())


def potential_by_target_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each clean outlet's potential for all twelve months."""
    network = OutletNetwork(spark, data_dir)
    return planning.project_monthly_potential(
        network.potential(), network.clean(SEASONALITY)
    )


def approx_active_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each distributor's distinct active outlets per month, per year and overall."""
    return planning.estimate_active_outlets(
        OutletNetwork(spark, data_dir).clean(TRANSACTIONS)
    )
