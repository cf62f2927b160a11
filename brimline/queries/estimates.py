"""Queries that compute, ensemble, export and audit the rule-based ceiling estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brimline.estimation.ensemble import PREDICTION_COLUMN
from brimline.estimation.peers import with_peer_frontier
from brimline.estimation.rules import (
    AVG_VOLUME_COLUMN,
    P95_VOLUME_COLUMN,
    compute_p95_to_max_ratio,
    with_rule_estimates,
)
from brimline.operators.frames import materialize
from brimline.plans import model
from brimline.queries.network import OutletNetwork
from brimline.sources.datasets import OUTLETS


def quantile_uncap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid outlet's ceiling from its highest-volume months, adjusted for growth."""
    return _compute_rule_estimates(spark, data_dir).select("outlet_id", "m1_quantile")


def constraint_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlets that appear constrained, and return the three metrics behind the flag."""
    return _compute_rule_estimates(spark, data_dir).select(
        "outlet_id",
        col("txn_months_active").alias("months_active"),
        col("txn_cv_monthly_volume").alias("cv"),
        compute_p95_to_max_ratio().alias("top_ratio"),
        "is_constrained",
    )


def capacity_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid outlet's ceiling, with an uplift for size and coolers if constrained."""
    estimates = _compute_rule_estimates(spark, data_dir)
    return estimates.select("outlet_id", "is_constrained", "uplift", "m3_uplift")


def peer_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid outlet's ceiling by benchmarking it against outlets of the same type."""
    return _compute_frontier_by_type(spark, data_dir, exact=True)


def approx_peer_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``peer_frontier`` with approximate quantiles, in one pass for any group size."""
    return _compute_frontier_by_type(spark, data_dir, exact=False)


def rule_based_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ensemble's analysis table, using only rule-based methods."""
    network = OutletNetwork(spark, data_dir)
    return model.write_analysis(network.scratch_lake(), network.potential())


def complete_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a rule-based prediction for every listed outlet; quarantined ones get the median."""
    network = OutletNetwork(spark, data_dir)
    potential = materialize(network.potential().select("outlet_id", PREDICTION_COLUMN))
    return model.export_predictions(
        network.scratch_lake(), potential, network.raw.read(OUTLETS)
    )


def output_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rule-based predictions, read the file back and audit it."""
    network = OutletNetwork(spark, data_dir)
    lake = network.scratch_lake()
    roster = network.raw.read(OUTLETS)
    potential = materialize(
        network.potential().select("outlet_id", PREDICTION_COLUMN, AVG_VOLUME_COLUMN)
    )
    model.export_predictions(lake, potential, roster)
    return model.audit_export(lake, roster, history=potential).drop("check_no")


def _compute_rule_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_rule_estimates(OutletNetwork(spark, data_dir).features.sales)


def _compute_frontier_by_type(
    spark: SparkSession, data_dir: str, *, exact: bool
) -> DataFrame:
    estimates = with_peer_frontier(
        OutletNetwork(spark, data_dir).features.sales, "outlet_type", exact=exact
    )
    return estimates.select(
        "outlet_id",
        "outlet_type",
        col(P95_VOLUME_COLUMN).alias("p95"),
        "peer_p75",
        "peer_p90",
        "m2_peer",
    )
