"""Weighted ensemble that blends the four ceiling estimates into one prediction per outlet."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from brimline.estimation.boosting import (
    BoostingSettings,
    CeilingModel,
    is_unconstrained,
)
from brimline.estimation.peers import PeerGroupModel, PeerSettings, with_peer_frontier
from brimline.estimation.rules import (
    AVG_VOLUME_COLUMN,
    P95_VOLUME_COLUMN,
    with_rule_estimates,
)
from brimline.features.calendar import JANUARY_FACTOR_COLUMN
from brimline.functions.numbers import round_half_even, total
from brimline.functions.text import strip
from brimline.operators.quantiles import column_quantiles
from brimline.session import run_concurrently

log = logging.getLogger(__name__)

PREDICTION_COLUMN = "maximum_monthly_liters"
# (unconstrained, constrained) weights per method. A constrained outlet's history is a weaker
# signal of demand, so the capacity and ML ceilings get more weight.
METHOD_WEIGHTS = {
    "m1_quantile": (0.30, 0.15),
    "m2_peer": (0.25, 0.15),
    "m3_uplift": (0.15, 0.30),
    "m4_ml_ceiling": (0.30, 0.40),
}
ESTIMATE_COLUMNS = [*METHOD_WEIGHTS, "raw_potential", PREDICTION_COLUMN]


@dataclass(frozen=True)
class RuleBased:
    """Ensemble without ML models: peers are grouped by outlet type and p95 replaces the ML ceiling."""

    def methods(self, features: DataFrame) -> DataFrame:
        """Add the four ceilings. ``features`` must contain ``outlet_type``."""
        estimates_df = with_peer_frontier(with_rule_estimates(features), "outlet_type")
        return estimates_df.withColumn("m4_ml_ceiling", col(P95_VOLUME_COLUMN))


@dataclass(frozen=True)
class FittedEnsemble:
    """The full ensemble with fitted models. Peer quantiles are recomputed on every call."""

    peers: PeerGroupModel
    ceiling: CeilingModel

    def methods(self, features: DataFrame) -> DataFrame:
        """Add the four ceilings, ``peer_cluster`` and ``ml_prediction``."""
        peer_estimates_df = with_peer_frontier(
            self.peers.assign(features), "peer_cluster"
        )
        return self.ceiling.ceilings(with_rule_estimates(peer_estimates_df))


@dataclass(frozen=True)
class Learned:
    """The full ensemble, with k-means peer groups and boosted trees."""

    peers: PeerSettings = PeerSettings()
    boosting: BoostingSettings = BoostingSettings()

    def fit(self, features: DataFrame) -> FittedEnsemble:
        """Fit the peer group and ceiling models concurrently."""
        peer_model, ceiling_model = run_concurrently(
            features.sparkSession,
            lambda: PeerGroupModel.fit(features, self.peers),
            lambda: CeilingModel.fit(
                features, is_unconstrained(), settings=self.boosting
            ),
        )
        log.info("Most important features: %s", ceiling_model.importances()[:5])
        return FittedEnsemble(peer_model, ceiling_model)

    def methods(self, features: DataFrame) -> DataFrame:
        return self.fit(features).methods(features)


Ensemble = RuleBased | Learned | FittedEnsemble


def estimate(features: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add the four ceilings, their blend and the January prediction to a stored feature table."""
    return blend_estimates(ensemble.methods(features))


def blend_estimates(estimates_df: DataFrame) -> DataFrame:
    """Add ``raw_potential`` and the prediction. The seasonal factor is 1 if its column is missing."""
    raw_potential = total(
        col(method)
        * when(col("is_constrained"), constrained_weight).otherwise(
            unconstrained_weight
        )
        for method, (unconstrained_weight, constrained_weight) in METHOD_WEIGHTS.items()
    )
    seasonal_factor = (
        col(JANUARY_FACTOR_COLUMN)
        if JANUARY_FACTOR_COLUMN in estimates_df.columns
        else lit(1.0)
    )
    blended_df = estimates_df.withColumn("raw_potential", raw_potential)
    return blended_df.withColumn(
        PREDICTION_COLUMN, compute_seasonal_prediction(seasonal_factor)
    )


def compute_seasonal_prediction(seasonal_factor: Column) -> Column:
    """Scale the blend by ``seasonal_factor``, floor at mean monthly volume and round to two decimals."""
    return round_half_even(
        greatest(col("raw_potential") * seasonal_factor, AVG_VOLUME_COLUMN), 2
    )


def get_analysis_columns(potential_df: DataFrame) -> list[str]:
    """Return the columns that explain a prediction."""
    model_columns = [
        name
        for name in ("peer_cluster", "ml_prediction")
        if name in potential_df.columns
    ]
    return ["outlet_id", "is_constrained", *model_columns, *ESTIMATE_COLUMNS]


def get_expected_outlet_ids(raw_outlets_df: DataFrame) -> DataFrame:
    """Return the distinct outlet IDs that require a prediction, including quarantined outlets."""
    return (
        raw_outlets_df.select(strip(col("outlet_id")).alias("outlet_id"))
        .dropna()
        .distinct()
    )


def impute_missing_predictions(
    potential_df: DataFrame, raw_outlets_df: DataFrame
) -> DataFrame:
    """Append missing outlets with the median prediction and flag them as ``reinjected``."""
    (median,) = column_quantiles(potential_df, PREDICTION_COLUMN, [0.5])
    missing_df = get_expected_outlet_ids(raw_outlets_df).join(
        potential_df, "outlet_id", "anti"
    )
    fill_values = {
        PREDICTION_COLUMN: lit(median).cast("double"),
        "reinjected": lit(True),
    }
    existing_df = potential_df.withColumn("reinjected", lit(False))
    return existing_df.unionByName(
        missing_df.withColumns(fill_values), allowMissingColumns=True
    )
