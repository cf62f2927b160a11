"""Test history features, rule-based ceilings and their ensemble against hand-computed values."""

import pytest

from brimline.estimation import ensemble, rules
from brimline.estimation.ensemble import PREDICTION_COLUMN
from brimline.estimation.peers import with_peer_frontier
from brimline.features.history import distributor_totals, purchase_features
from brimline.sources.datasets import TRANSACTIONS
from tests.support import collect_by_key

DEFAULT_FEATURES = {
    "txn_months_active": 12,
    "txn_p95_monthly_volume": 100.0,
    "txn_max_monthly_volume": 104.0,
    "txn_cv_monthly_volume": 0.5,
    "txn_recent_6m_avg": 80.0,
    "txn_growth_ratio": 1.0,
    "outlet_size_encoded": 1,
    "outlet_cooler_count": 0,
}


def collect_estimates(spark, column, *overrides):
    df = spark.createDataFrame([DEFAULT_FEATURES | override for override in overrides])
    return [row[column] for row in rules.with_rule_estimates(df).collect()]


def test_purchase_features_with_non_consecutive_months(spark):
    sales = [
        ("A", 2023, 1, "D2", "SKU_00", 10.0, 100.0),
        ("A", 2023, 2, "D2", "SKU_49", 5.0, 50.0),
        ("A", 2023, 2, "D1", "SKU_49", 5.0, 50.0),
        ("A", 2023, 2, "D1", "SKU_99", 10.0, 100.0),
        ("A", 2023, 5, "D3", "SKU_50", 60.0, 600.0),
    ]
    expected = {
        "distributor_id": "D1",
        "txn_rows": 2,
        "txn_avg_monthly_volume": 30,
        "txn_std_monthly_volume": 26.457513,
        "txn_p90_monthly_volume": 52,
        "txn_p95_monthly_volume": 56,
        "txn_avg_sku_diversity": 4 / 3,
        "txn_revenue_per_liter": 10,
        "txn_volume_trend_slope": 12.692308,
        "txn_recent_6m_avg": 30,
        "txn_growth_ratio": 1,
    }
    totals_df = distributor_totals(
        spark.createDataFrame(sales, TRANSACTIONS.clean_schema)
    )
    (actual,) = purchase_features(totals_df).collect()
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_quantile_ceiling(spark):
    actual = collect_estimates(
        spark,
        "m1_quantile",
        {"txn_recent_6m_avg": 120.0, "txn_growth_ratio": 4.0},
        {"txn_growth_ratio": 1.1},
        {"txn_months_active": 5},
    )
    assert actual == pytest.approx([169.705627, 100, 104])


def test_constraint_thresholds_are_exclusive_and_require_history(spark):
    cases = [(0.3, 90.0, 6), (0.1, 100.0, 5), (0.29, 50.0, 6), (0.8, 91.0, 6)]
    columns = ("txn_cv_monthly_volume", rules.P95_VOLUME_COLUMN, "txn_months_active")
    overrides = [
        dict(zip(columns, case)) | {rules.MAX_VOLUME_COLUMN: 100.0} for case in cases
    ]
    assert collect_estimates(spark, "is_constrained", *overrides) == [
        False,
        False,
        True,
        True,
    ]


def test_capacity_uplift_is_bounded(spark):
    cases = [(1, 0), (2, 4), (4, 9)]
    overrides = [{"outlet_size_encoded": s, "outlet_cooler_count": c} for s, c in cases]
    assert collect_estimates(spark, "m3_uplift", *overrides) == pytest.approx(
        [105, 120, 150]
    )


def test_peer_frontier(spark):
    peer_rows = [(None, 10.0 * n) for n in range(1, 10)]
    df = spark.createDataFrame(
        peer_rows, f"peers int, {rules.P95_VOLUME_COLUMN} double"
    )
    estimates = collect_by_key(
        with_peer_frontier(df, "peers"), rules.P95_VOLUME_COLUMN, "m2_peer"
    )
    assert [estimates[p95] for p95 in sorted(estimates)] == pytest.approx(
        [70] * 7 + [82, 90]
    )


def test_blend_without_seasonality(spark):
    estimates = dict(zip(ensemble.METHOD_WEIGHTS, [100.0, 200.0, 300.0, 400.0]))
    cases = [(False, 0.0), (True, 0.0), (False, 250.126)]
    rows = [
        estimates | {"is_constrained": flag, rules.AVG_VOLUME_COLUMN: mean}
        for flag, mean in cases
    ]
    blended = ensemble.blend_estimates(spark.createDataFrame(rows)).collect()
    assert [row[PREDICTION_COLUMN] for row in blended] == [245.0, 295.0, 250.13]


def test_imputes_missing_predictions_with_median(spark):
    predictions_df = spark.createDataFrame(
        [("A", 10.0), ("B", 20.0)], ["outlet_id", PREDICTION_COLUMN]
    )
    outlets_df = spark.createDataFrame(
        [(" A",), ("C",), ("C\n",), (None,)], "outlet_id string"
    )
    actual = ensemble.impute_missing_predictions(predictions_df, outlets_df).collect()
    assert sorted(actual) == [("A", 10.0, False), ("B", 20.0, False), ("C", 15.0, True)]
