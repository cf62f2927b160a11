"""Test that the censored demand model recovers known, simulated demand from capped sales."""

import subprocess
import sys
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from brimline.estimation import censored
from brimline.estimation.censored import (
    ConvergenceCriteria,
    DemandModel,
    build_demand_histories,
)
from brimline.features.calendar import JANUARY_FACTOR_COLUMN
from brimline.features.matrix import TYPE_FLAGS
from brimline.queries import sql
from brimline.queries.learning import censored_demand_model
from brimline.sources.datasets import SEASONALITY
from tests.support import collect_by_key, data_dir, run_sql

OUTLETS, NEW_OUTLETS = 640, 40
SIZE_EFFECT, YEARLY_GROWTH, NOISE = 0.6, 0.08, 0.3


@pytest.fixture(scope="module")
def simulated(spark):
    """Return the fitted model and its estimates with ground truth. Every other outlet is capped."""
    rng = np.random.default_rng(5)
    month = np.arange(1, 37)
    size = rng.integers(1, 5, OUTLETS)
    level = 3.5 + SIZE_EFFECT * size + rng.normal(0, 0.2, OUTLETS)
    effects = YEARLY_GROWTH * (month - 36) / 12 + np.log(1.15) * (month % 12 == 1)
    demand = np.exp(level[:, None] + effects + rng.normal(0, NOISE, (OUTLETS, 36)))
    has_cap = np.arange(OUTLETS) % 2 == 0
    cap = np.where(has_cap, np.exp(level - 0.1), np.inf)[:, None]
    observed_sales = np.minimum(demand, cap * rng.uniform(0.99, 1.01, demand.shape))

    outlet_ids = np.array([f"OUT_{i:05d}" for i in range(OUTLETS)])
    constant_cols = [
        "outlet_cooler_count",
        "poi_total",
        "geo_outlet_density_2km",
        *TYPE_FLAGS,
    ]
    features = pd.DataFrame(
        {
            "outlet_id": outlet_ids,
            "distributor_id": "D",
            "outlet_size_encoded": size,
            JANUARY_FACTOR_COLUMN: 1.15,
        }
        | dict.fromkeys(constant_cols, 0)
    )
    monthly_sales = pd.DataFrame(
        {
            "outlet_id": outlet_ids.repeat(36),
            "txn_year": np.tile(2023 + (month - 1) // 12, OUTLETS),
            "txn_month": np.tile((month - 1) % 12 + 1, OUTLETS),
            "time_idx": np.tile(month, OUTLETS),
            "monthly_volume": observed_sales.ravel(),
        }
    )[36 * NEW_OUTLETS :]
    ratings = [("D", year, 1, "Favorable") for year in (2023, 2024, 2025)]
    histories_df = build_demand_histories(
        spark.createDataFrame(features),
        spark.createDataFrame(monthly_sales),
        spark.createDataFrame(ratings, SEASONALITY.clean_schema),
    )
    model = DemandModel.fit(histories_df)
    next_month_demand = np.exp(level + YEARLY_GROWTH / 12 + NOISE**2 / 2) * 1.15
    estimates = model.demand(histories_df).orderBy("outlet_id").toPandas()
    return model, estimates.assign(
        has_cap=has_cap, true_mean=demand.mean(axis=1), true_next=next_month_demand
    )


def test_recovers_shared_effects(simulated):
    model, _ = simulated
    assert model.trait_effects[1] == pytest.approx(SIZE_EFFECT, abs=0.03)
    assert model.month_effects[0] == pytest.approx(YEARLY_GROWTH, abs=0.01)
    assert model.month_effects[1] == pytest.approx(1.0, abs=0.15)
    assert model.month_variance**0.5 == pytest.approx(NOISE, abs=0.03)


def test_detects_capped_outlets(simulated):
    existing_outlets = simulated[1][NEW_OUTLETS:]
    assert (
        existing_outlets.cap_liters.notna() == existing_outlets.has_cap
    ).mean() > 0.99


def test_censored_demand_estimate_is_unbiased_and_more_accurate_than_sales(simulated):
    capped = simulated[1].query("has_cap and months_observed > 0")
    model_error = capped.demand_mean_liters / capped.true_mean - 1
    sales_error = capped.observed_mean_liters / capped.true_mean - 1
    assert abs(model_error.mean()) < 0.03
    assert model_error.abs().mean() < sales_error.abs().mean() / 3


def test_uncapped_outlets_have_no_lost_sales(simulated):
    uncapped = simulated[1].query("cap_liters.isna() and months_observed > 0")
    assert (uncapped.lost_liters == 0).all()
    assert uncapped.demand_mean_liters.tolist() == pytest.approx(
        uncapped.observed_mean_liters.tolist()
    )


def test_forecasts_next_month_with_and_without_history(simulated):
    error = (simulated[1].next_month_demand_liters / simulated[1].true_next - 1).abs()
    assert error[NEW_OUTLETS:].mean() < 0.07
    assert error[:NEW_OUTLETS].mean() < 0.25


def test_model_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['brimline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(DemandModel), check=True
    )


def test_handles_edge_case_tables(spark, odd_dir):
    estimates = collect_by_key(censored_demand_model(spark, odd_dir), "outlet_id")
    assert len(estimates) == 9
    assert all(0 < row.next_month_demand_liters < 1e4 for row in estimates.values())
    assert (
        estimates["OUT_00001"].demand_mean_liters
        > estimates["OUT_00001"].observed_mean_liters
    )
    assert estimates["OUT_00008"].observed_mean_liters is None


def test_default_tolerance_is_sufficient_and_non_convergence_is_logged(
    spark, features, caplog
):
    def run_reference_query(name):
        return spark.createDataFrame(
            run_sql(sql.build_statement(name), data_dir("sf0.01"))
        )

    ratings_df = run_reference_query("clean_seasonality").where(
        "dq_failure_reason IS NULL"
    )
    histories_df = build_demand_histories(
        features, run_reference_query("monthly_rollup"), ratings_df
    )

    def estimate_demand(convergence):
        estimates_df = DemandModel.fit(histories_df, convergence).demand(histories_df)
        return estimates_df.orderBy("outlet_id").toPandas()

    default = estimate_demand(ConvergenceCriteria())
    strict = estimate_demand(ConvergenceCriteria(tolerance=1e-8))
    assert default.converged.all() and (default.lost_liters > 0).sum() > 100
    assert default.lost_liters.tolist() == pytest.approx(
        strict.lost_liters.tolist(), rel=1e-3
    )
    assert not estimate_demand(ConvergenceCriteria(most_passes=1)).converged.any()
    assert "has not converged" in caplog.text


def test_converged_outlets_are_skipped_in_later_iterations():
    def make_outlet(volumes, cap):
        months = [{"volume": volume, "conditions": [0.0]} for volume in volumes]
        return {"traits": [1.0], "cap": cap, "months": months}

    uncapped = make_outlet([90.0, 100.0, 120.0], None)
    capped = make_outlet([80.0] + [100.0] * 11, 100.0)
    model = DemandModel(np.zeros(1), np.zeros(1), 1e4, 0.1)
    original_step = censored._OutletBatch._step
    active_counts = []

    def step_and_count(*args):
        result = original_step(*args)
        active_counts.append(len(result))
        return result

    with patch.object(censored._OutletBatch, "_step", step_and_count):
        mixed_batch = censored._OutletBatch(
            model, pa.RecordBatch.from_pylist([uncapped] * 50 + [capped])
        )
    capped_batch = censored._OutletBatch(model, pa.RecordBatch.from_pylist([capped]))
    assert (
        not mixed_batch.moving.any() and mixed_batch.level[-1] == capped_batch.level[0]
    )
    assert (active_counts[0], active_counts[-1]) == (51, 1)
