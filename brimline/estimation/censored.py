"""Estimate true monthly demand with a regression that treats capped months as right-censored.

An outlet that repeatedly buys the same peak volume has hit a cap, so those months only give a
lower bound on demand. The model is a two-level hierarchical Tobit regression on log volume:

    log demand = outlet level + month effects + noise with outlet-specific variance
    level      = effects of outlet and location covariates + a random effect

It is fitted by expectation-maximisation (EM). In each iteration, tasks estimate the level and
variance of their outlets and return two small moment matrices, used to solve for the fixed effects.
Outlets with short histories shrink toward similar outlets; those with none use covariates alone.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    when,
)

from brimline.features.calendar import (
    JANUARY_FACTOR_COLUMN,
    get_seasonal_factor,
    with_month_ratings,
)
from brimline.features.history import LAST_MONTH_INDEX
from brimline.features.matrix import TYPE_FLAGS
from brimline.functions.numbers import is_finite, sorted_quantile
from brimline.operators.frames import (
    cached,
    materialize,
    materialize_with_count,
    task_count,
)
from brimline.operators.summation import sum_over_batches

log = logging.getLogger(__name__)

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[cached.__module__])

# A cap is detected as a plateau: a minimum count and fraction of months within a narrow band
# around the 90th percentile. The percentile is robust to occasional bulk orders above the cap.
PLATEAU_QUANTILE, PLATEAU_BAND = 0.9, 0.03
PLATEAU_MONTHS, PLATEAU_SHARE = 4, 0.2

# Prior weight, in months, for shrinking an outlet's variance toward the shared variance.
_PRIOR_MONTHS = 2.0
_MIN_VARIANCE = 1e-6
# NumPy has no error function, so interpolate the normal log survival function on a fine grid.
_Z_SCORE_GRID = np.linspace(-10.0, 10.0, 2001)
_LOG_SURVIVAL_GRID = np.log(
    [math.erfc(z_score / math.sqrt(2)) / 2 for z_score in _Z_SCORE_GRID]
)
_RESULT_SCHEMA = (
    "outlet_id string, months_observed long, capped_months long, cap_liters double, "
    "observed_mean_liters double, demand_mean_liters double, lost_liters double, "
    "next_month_demand_liters double, converged boolean"
)


@dataclass(frozen=True)
class ConvergenceCriteria:
    """EM stops once all shared parameters change by less than ``tolerance``; per-outlet updates use
    ``tolerance / 100``. Results that hit an iteration limit first are marked as not ``converged``.
    """

    tolerance: float = 1e-5
    most_passes: int = 200
    most_steps: int = 50_000


def detect_volume_cap(sorted_volumes: Column) -> Column:
    """Return the volume at which an outlet's sorted monthly volumes plateau, or null if none."""
    candidate_cap = sorted_quantile(sorted_volumes, PLATEAU_QUANTILE)
    plateau_count = size(
        F.filter(
            sorted_volumes,
            lambda volume: F.abs(volume / candidate_cap - 1) <= PLATEAU_BAND,
        )
    )
    return when(
        (plateau_count >= PLATEAU_MONTHS)
        & (plateau_count >= PLATEAU_SHARE * size(sorted_volumes)),
        candidate_cap,
    )


def build_demand_histories(
    features: DataFrame, monthly_df: DataFrame, seasonality_df: DataFrame
) -> DataFrame:
    """Build one row per outlet with its covariates (``traits``), nullable ``cap`` and ``months``."""
    joined_df = monthly_df.join(
        features.select("outlet_id", "distributor_id"), "outlet_id"
    )
    month_covariates = _build_month_covariates(
        col("time_idx"), get_seasonal_factor(col("seasonality_index"))
    )
    month_struct = struct(
        col("monthly_volume").alias("volume"), month_covariates.alias("conditions")
    )
    observed_df = (
        with_month_ratings(joined_df, seasonality_df)
        .where(is_finite(col("monthly_volume")))
        .groupBy("outlet_id")
        .agg(sort_array(collect_list(month_struct)).alias("months"))
    )
    outlet_covariates = [
        lit(1),
        col("outlet_size_encoded"),
        *map(log1p, ["outlet_cooler_count", "poi_total", "geo_outlet_density_2km"]),
        *map(col, TYPE_FLAGS),
    ]
    histories_df, row_count = materialize_with_count(
        features.join(observed_df, "outlet_id", "left").select(
            "outlet_id",
            array(*[covariate.cast("double") for covariate in outlet_covariates]).alias(
                "traits"
            ),
            detect_volume_cap(col("months.volume")).alias("cap"),
            "months",
            _build_month_covariates(
                lit(LAST_MONTH_INDEX + 1), col(JANUARY_FACTOR_COLUMN)
            ).alias("next_conditions"),
        )
    )
    num_partitions = task_count(
        features.sparkSession, row_count, fewest_rows=1_000, most_rows=100_000
    )
    return materialize(histories_df.repartition(num_partitions, "outlet_id"))


@dataclass(frozen=True)
class DemandModel:
    """Fixed effects and variance components shared by all outlets, on the log-litre scale."""

    trait_effects: np.ndarray
    month_effects: np.ndarray
    level_variance: float
    month_variance: float
    convergence: ConvergenceCriteria = ConvergenceCriteria()
    converged: bool = False

    @classmethod
    def fit(
        cls,
        histories_df: DataFrame,
        convergence: ConvergenceCriteria = ConvergenceCriteria(),
    ) -> DemandModel:
        """Run EM on the ``build_demand_histories`` output until convergence or the iteration limit."""
        dimensions = histories_df.select(
            size("traits"), size("next_conditions")
        ).first() or (1, 1)
        num_outlet_covariates, num_month_covariates = dimensions
        # Start with a diffuse prior so the first iteration fits each level from that outlet's data alone.
        model = cls(
            np.zeros(num_outlet_covariates),
            np.zeros(num_month_covariates),
            1e4,
            0.1,
            convergence,
        )
        matrix_size = num_outlet_covariates + num_month_covariates + 4
        with cached(histories_df) as cached_df:
            for _ in range(convergence.most_passes):
                moments = sum_over_batches(
                    cached_df,
                    partial(_compute_moments, model),
                    (matrix_size, matrix_size),
                )
                if not moments[0, 0]:
                    return cls(
                        np.full(num_outlet_covariates, math.nan),
                        model.month_effects,
                        1.0,
                        1.0,
                    )
                previous, model = model, replace(
                    _solve_demand_model(moments, num_outlet_covariates),
                    convergence=convergence,
                )
                if (
                    np.abs(model._as_vector() - previous._as_vector()).max()
                    < convergence.tolerance
                ):
                    return replace(model, converged=True)
        log.warning(
            "The demand model has not converged in %d passes", convergence.most_passes
        )
        return model

    def demand(self, histories_df: DataFrame) -> DataFrame:
        """Estimate each outlet's historical mean demand, volume lost to its cap and next-month demand."""

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_predict_demand(self, batch) for batch in batches)

        return histories_df.mapInArrow(predict_batches, _RESULT_SCHEMA)

    def _as_vector(self) -> np.ndarray:
        variances = self.level_variance, self.month_variance
        return np.hstack([self.trait_effects, self.month_effects, *variances])


def _build_month_covariates(month_index: Column, seasonal_factor: Column) -> Column:
    """Build an array of the offset in years from the end of the history and the log seasonal factor."""
    return array((month_index - LAST_MONTH_INDEX) / 12, F.log(seasonal_factor))


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _normal_log_survival(z_score: np.ndarray) -> np.ndarray:
    """Return ``log P(Z > z_score)`` for a standard normal Z."""
    return np.interp(z_score, _Z_SCORE_GRID, _LOG_SURVIVAL_GRID)


class _OutletBatch:
    """Fitted per-outlet levels and variances for one Arrow batch (the E-step)."""

    def __init__(self, model: DemandModel, batch: pa.RecordBatch) -> None:
        months = batch["months"].flatten()
        self.counts = batch["months"].value_lengths().fill_null(0).to_numpy()
        self.owner = np.repeat(np.arange(len(batch)), self.counts)
        self.traits = _to_matrix(batch["traits"], len(model.trait_effects))
        self.conditions = _to_matrix(
            months.field("conditions"), len(model.month_effects)
        )
        self.volume = months.field("volume").to_numpy()
        cap = batch["cap"].to_numpy(zero_copy_only=False)[self.owner]
        self.capped = np.abs(self.volume / cap - 1) <= PLATEAU_BAND
        # Any demand that reaches the band is observed within it, so censor at its lower edge.
        self.log_bound = np.log(cap * (1 - PLATEAU_BAND))
        self.shift = self.conditions @ model.month_effects

        self.expected_level = self.traits @ model.trait_effects
        self.log_demand, self.doubt = np.log(self.volume), np.zeros(len(self.volume))
        self.level = np.full(len(batch), np.inf)
        self.level_doubt = np.zeros(len(batch))
        self.variance = np.full(len(batch), model.month_variance)

        # Most outlets converge in a few steps; almost fully censored ones take thousands.
        self.moving = np.ones(len(batch), bool)
        outlets = np.arange(len(batch))
        months = np.arange(len(self.volume))
        month_to_outlet = self.owner
        for _ in range(model.convergence.most_steps):
            unconverged = (
                self._step(model, outlets, months, month_to_outlet)
                > model.convergence.tolerance / 100
            )
            if not unconverged.all():
                self.moving[outlets] = unconverged
                month_mask = unconverged[month_to_outlet]
                outlets = outlets[unconverged]
                months = months[month_mask]
                month_to_outlet = (unconverged.cumsum() - 1)[
                    month_to_outlet[month_mask]
                ]
            if not len(outlets):
                break

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, len(self.counts))

    def tails(self, censored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log-demand mean, standard deviation and threshold z-score for censored months."""
        month_to_outlet = self.owner[censored]
        mean = self.level[month_to_outlet] + self.shift[censored]
        std = np.sqrt(self.variance[month_to_outlet])
        return mean, std, np.clip((self.log_bound[censored] - mean) / std, -8.0, 8.0)

    def _step(
        self,
        model: DemandModel,
        outlets: np.ndarray,
        months: np.ndarray,
        month_to_outlet: np.ndarray,
    ) -> np.ndarray:
        """Update ``outlets`` once and return each one's largest change in level or log variance.

        ``month_to_outlet`` maps each entry of ``months`` to a position in ``outlets``.
        """
        counts = self.counts[outlets]
        previous_variance = self.variance[outlets]
        adjusted_log_demand = self.log_demand[months] - self.shift[months]
        weighted_sum = (
            np.bincount(month_to_outlet, adjusted_log_demand, len(outlets))
            / previous_variance
        )
        posterior_variance = 1 / (counts / previous_variance + 1 / model.level_variance)
        level = posterior_variance * (
            weighted_sum + self.expected_level[outlets] / model.level_variance
        )
        squared_errors = (
            adjusted_log_demand - level[month_to_outlet]
        ) ** 2 + self.doubt[months]
        sum_of_squares = (
            np.bincount(month_to_outlet, squared_errors, len(outlets))
            + counts * posterior_variance
        )
        variance = (sum_of_squares + _PRIOR_MONTHS * model.month_variance) / (
            counts + _PRIOR_MONTHS
        )

        delta = np.maximum(
            np.abs(level - self.level[outlets]),
            np.abs(np.log(variance / previous_variance)),
        )
        self.level[outlets], self.level_doubt[outlets] = level, posterior_variance
        self.variance[outlets] = variance

        # Impute censored months with the mean and variance of a normal left-truncated at the threshold.
        censored = months[self.capped[months]]
        mean, std, z_score = self.tails(censored)
        hazard = np.exp(
            -(z_score**2) / 2 - _normal_log_survival(z_score)
        ) / math.sqrt(2 * math.pi)
        self.log_demand[censored] = mean + std * hazard
        self.doubt[censored] = std**2 * np.maximum(
            1 + z_score * hazard - hazard**2, 0.0
        )
        return delta


def _compute_moments(model: DemandModel, batch: pa.RecordBatch) -> np.ndarray:
    """Return a block-diagonal matrix of between- and within-outlet moments and two variance sums."""
    outlets = _OutletBatch(model, batch)
    has_observations = outlets.counts > 0
    between = np.column_stack([outlets.traits, outlets.level])[has_observations]
    within = np.column_stack([outlets.conditions, outlets.log_demand])
    means = np.column_stack(
        [outlets.total(c) / np.maximum(outlets.counts, 1) for c in within.T]
    )
    within = (within - means[outlets.owner]) / np.sqrt(
        outlets.variance[outlets.owner, None]
    )

    split = between.shape[1]
    moments = np.zeros((split + within.shape[1] + 2,) * 2)
    moments[:split, :split] = between.T @ between
    moments[split:-2, split:-2] = within.T @ within
    moments[-2, -2] = outlets.level_doubt[has_observations].sum()
    moments[-1, -1] = np.log(outlets.variance[has_observations]).sum()
    return moments


def _solve_demand_model(moments: np.ndarray, num_outlet_covariates: int) -> DemandModel:
    def solve_least_squares(block: np.ndarray) -> tuple[np.ndarray, float]:
        coefficients = np.linalg.lstsq(block[:-1, :-1], block[:-1, -1], rcond=1e-10)[0]
        return coefficients, block[-1, -1] - coefficients @ block[:-1, -1]

    # The first covariate is the intercept (constant 1), so its sum of squares is the outlet count.
    num_outlets = moments[0, 0]
    split = num_outlet_covariates + 1
    trait_effects, rss = solve_least_squares(moments[:split, :split])
    month_effects, _ = solve_least_squares(moments[split:-2, split:-2])
    variances = [
        (rss + moments[-2, -2]) / num_outlets,
        math.exp(moments[-1, -1] / num_outlets),
    ]
    return DemandModel(
        trait_effects, month_effects, *np.maximum(variances, _MIN_VARIANCE)
    )


def _predict_demand(model: DemandModel, batch: pa.RecordBatch) -> pa.RecordBatch:
    outlets = _OutletBatch(model, batch)
    mean, std, z_score = outlets.tails(outlets.capped)
    imputed_demand = np.exp(
        mean
        + std**2 / 2
        + _normal_log_survival(z_score - std)
        - _normal_log_survival(z_score)
    )
    unmet_demand = np.zeros(len(outlets.volume))
    unmet_demand[outlets.capped] = np.maximum(
        imputed_demand - outlets.volume[outlets.capped], 0.0
    )

    log_mean_demand = outlets.level + (outlets.variance + outlets.level_doubt) / 2
    next_month_effect = (
        _to_matrix(batch["next_conditions"], len(model.month_effects))
        @ model.month_effects
    )
    month_counts = np.where(outlets.counts > 0, outlets.counts, math.nan)
    observed_volume = outlets.total(outlets.volume)
    lost_volume = outlets.total(unmet_demand)
    metrics = {
        "observed_mean_liters": observed_volume / month_counts,
        "demand_mean_liters": np.where(
            np.isnan(month_counts),
            np.exp(log_mean_demand),
            (observed_volume + lost_volume) / month_counts,
        ),
        "lost_liters": lost_volume,
        "next_month_demand_liters": np.exp(log_mean_demand + next_month_effect),
    }
    return pa.record_batch(
        {
            "outlet_id": batch["outlet_id"],
            "months_observed": outlets.counts.astype("int64"),
            "capped_months": outlets.total(outlets.capped).astype("int64"),
            "cap_liters": batch["cap"],
            **{
                name: pa.array(x, pa.float64(), from_pandas=True)
                for name, x in metrics.items()
            },
            "converged": ~outlets.moving & model.converged,
        }
    )
