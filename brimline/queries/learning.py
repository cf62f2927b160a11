"""Queries that fit a model: peer groups, boosted ceilings, censored demand and the ensemble.

Queries that write reports accept an optional ``lake`` and default to a scratch folder.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from brimline.estimation import attribution, boosting, peers, recovery
from brimline.estimation.boosting import BoostingSettings
from brimline.estimation.censored import DemandModel, build_demand_histories
from brimline.estimation.ensemble import (
    ESTIMATE_COLUMNS,
    METHOD_WEIGHTS,
    Learned,
    estimate,
)
from brimline.estimation.rules import P95_VOLUME_COLUMN, with_rule_estimates
from brimline.features.calendar import JANUARY_FACTOR_COLUMN
from brimline.features.history import finalize_monthly_totals, merge_totals
from brimline.operators.frames import materialize
from brimline.plans import model
from brimline.queries.network import OutletNetwork
from brimline.sources.datasets import OUTLETS, SEASONALITY
from brimline.sources.lake import MODEL_READY, Lake, bronze_path

NEWLY_LISTED_SINCE = datetime(2025, 1, 1, tzinfo=UTC)
_SWEEP_COLUMNS = ("k", "outlet_id", "peer_cluster", "distance_sq")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores for the twelve features used in peer clustering."""
    standardized_df = peers.with_peer_scores(
        OutletNetwork(spark, data_dir).peer_features()
    )
    return standardized_df.select("outlet_id", *peers.PEER_SCORES)


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets into 20 peer groups with k-means, keeping the best of 10 initializations."""
    clusters_df = peers.fit_peer_groups(OutletNetwork(spark, data_dir).peer_features())
    return clusters_df.select("outlet_id", "peer_cluster", "distance_sq")


def stable_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster outlets deterministically, so peer groups are identical across runs."""
    clusters_df = peers.fit_deterministic_peer_groups(
        OutletNetwork(spark, data_dir).peer_features()
    )
    return clusters_df.select("outlet_id", "peer_cluster", "distance_sq")


def peer_count_sweep(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Cluster outlets with k = 5, 10, 20 and 40, and report fit metrics to help choose k."""
    network = OutletNetwork(spark, data_dir)
    sweep_df = materialize(
        peers.sweep_group_counts(network.peer_features()).select(*_SWEEP_COLUMNS)
    )
    (lake or network.scratch_lake()).report(
        "fit_per_group_count", peers.summarize_sweep(sweep_df)
    )
    return sweep_df


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clean outlet's ceiling from the upper percentiles of its peer cluster."""
    clusters_df = peers.fit_peer_groups(OutletNetwork(spark, data_dir).peer_features())
    benchmark_df = _rename_p95(peers.with_peer_frontier(clusters_df, "peer_cluster"))
    return benchmark_df.select(
        "outlet_id", "peer_cluster", "p95", "peer_p75", "peer_p90", "m2_peer"
    )


def lookalike_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest unconstrained neighbours of each constrained outlet in feature space."""
    return peers.find_lookalikes(OutletNetwork(spark, data_dir).peer_features())


def ml_ceiling(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees on unconstrained outlets and predict a ceiling for every outlet."""
    features_df = OutletNetwork(spark, data_dir).matrix()
    ceiling_model = boosting.CeilingModel.fit(
        features_df, boosting.is_unconstrained(), settings=settings
    )
    scored_df = _rename_p95(with_rule_estimates(ceiling_model.ceilings(features_df)))
    return scored_df.select(
        "outlet_id", "is_constrained", "p95", "ml_prediction", "m4_ml_ceiling"
    )


def top_features(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return the ceiling model's top five features by importance."""
    features_df = OutletNetwork(spark, data_dir).matrix()
    ceiling_model = boosting.CeilingModel.fit(
        features_df, boosting.is_unconstrained(), settings=settings
    )
    return ceiling_model.top_inputs(spark)


def ceiling_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return each feature's signed contribution, in litres, to each outlet's predicted ceiling."""
    features_df = OutletNetwork(spark, data_dir).matrix()
    ceiling_model = boosting.CeilingModel.fit(
        features_df, boosting.is_unconstrained(), settings=settings
    )
    return attribution.explain(ceiling_model, features_df, boosting.is_unconstrained())


def ml_ceiling_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
    lake: Lake | None = None,
) -> DataFrame:
    """Evaluate the ceiling model against a baseline, holding out outlet IDs ending in 0 or 5."""
    network = OutletNetwork(spark, data_dir)
    scored_df = materialize(
        boosting.predict_held_out(network.matrix(), _in_one_fifth_sample(), settings)
    )
    (lake or network.scratch_lake()).report(
        "held_out_errors", boosting.held_out_errors(scored_df)
    )
    return _rename_p95(scored_df).select(
        "outlet_id", "held_out", "p95", "baseline", "ml_prediction"
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Save a model trained on established outlets, then load it to score those and new outlets."""
    network = OutletNetwork(spark, data_dir)
    lake = network.scratch_lake()
    features_df = network.matrix()
    model_path = lake.folder("model").path
    is_new = col("received_at") >= NEWLY_LISTED_SINCE
    outlet_status_df = network.features.outlets.select(
        "outlet_id", is_new.alias("is_new")
    )

    established_df = features_df.join(
        outlet_status_df.where("NOT is_new"), "outlet_id", "semi"
    )
    model.train_model(established_df, model_path, settings)
    scored_df = _rename_p95(model.score_outlets(features_df, model_path, lake)).join(
        outlet_status_df, "outlet_id"
    )
    return scored_df.select(
        "outlet_id", "is_new", "p95", "ml_prediction", "m4_ml_ceiling"
    )


def cold_start_ceiling(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Predict ceilings for outlets with little or no history from attribute and location features only."""
    scored_df = boosting.predict_cold_start(
        OutletNetwork(spark, data_dir).matrix(), settings
    )
    return _rename_p95(scored_df).select("outlet_id", "cohort", "p95", "cold_ceiling")


def censored_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clean outlet's uncensored monthly demand and the litres lost to its cap."""
    network = OutletNetwork(spark, data_dir, store_totals=True)
    january_factors_df = network.features.seasonal.select(
        "outlet_id", "distributor_id", JANUARY_FACTOR_COLUMN
    )
    features_df = (
        network.peer_features()
        .drop("distributor_id")
        .join(january_factors_df, "outlet_id")
    )
    monthly_totals_df = finalize_monthly_totals(merge_totals(network.features.totals))
    histories_df = build_demand_histories(
        features_df, monthly_totals_df, network.clean(SEASONALITY)
    )
    return DemandModel.fit(histories_df).demand(histories_df)


def estimate_potential(
    spark: SparkSession,
    data_dir: str,
    *,
    ensemble: Learned = Learned(),
    lake: Lake | None = None,
) -> DataFrame:
    """Run the model stage with the full ensemble to estimate every listed outlet's January ceiling."""
    network = OutletNetwork(spark, data_dir)
    lake = lake or network.scratch_lake()
    lake.write(bronze_path(OUTLETS), network.raw.read(OUTLETS))
    lake.write(MODEL_READY, network.matrix())
    return model.build_predictions(lake, ensemble).select(
        "outlet_id", "reinjected", "is_constrained", "peer_cluster", *ESTIMATE_COLUMNS
    )


def ceiling_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    ensemble: Learned = Learned(),
    lake: Lake | None = None,
) -> DataFrame:
    """Simulate caps on a fifth of unconstrained outlets and evaluate the ensemble against ground truth."""
    network = OutletNetwork(spark, data_dir, store_totals=True)
    monthly_totals_df = finalize_monthly_totals(merge_totals(network.features.totals))
    capped_df = materialize(
        recovery.simulate_caps(
            network.matrix(), monthly_totals_df, _in_one_fifth_sample()
        )
    )
    estimates_df = materialize(
        _rename_p95(estimate(capped_df, ensemble)).select(
            *[
                "outlet_id",
                "tested",
                "true_p95",
                "p95",
                "is_constrained",
                "peer_cluster",
            ],
            *["ml_prediction", *METHOD_WEIGHTS, "raw_potential"],
        )
    )
    (lake or network.scratch_lake()).report(
        "recovery_errors", recovery.recovery_errors(estimates_df)
    )
    return estimates_df


def _in_one_fifth_sample() -> Column:
    return substring("outlet_id", -1, 1).isin("0", "5")


def _rename_p95(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed(P95_VOLUME_COLUMN, "p95")
