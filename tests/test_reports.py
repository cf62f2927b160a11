"""Hand-calculated cases for the purchase gap and training-to-scoring feature shift reports."""

import pytest

from brimline.reports.planning import find_purchase_gaps
from brimline.reports.validation import measure_training_shift
from tests.support import collect_by_key

MONTHLY_SCHEMA = (
    "outlet_id string, time_idx int, monthly_volume double, distributor_id string"
)
FEATURES_SCHEMA = (
    "outlet_cooler_count double, txn_cv_monthly_volume double, txn_months_active long, "
    "txn_p95_monthly_volume double, txn_max_monthly_volume double"
)


def test_purchase_gaps_exclude_months_before_first_purchase(spark):
    purchases = {
        "late": {3: 10.0, 4: 20.0, 7: 60.0},
        "steady": {8: 1.0, 9: 1.0},
        "once": {1: 2.5},
    }
    rows = [
        (outlet, *month, "D")
        for outlet, months in purchases.items()
        for month in months.items()
    ]
    monthly_df = spark.createDataFrame(rows, MONTHLY_SCHEMA)
    assert sorted(find_purchase_gaps(monthly_df, last_month=9).collect()) == [
        ("late", 5, 2, True, "D", 60.0),
        ("late", 8, 2, False, "D", 60.0),
        ("once", 2, 8, False, "D", 20.0),
    ]
    assert find_purchase_gaps(monthly_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("free", "capped", "expected"),
    [
        # All 4 unconstrained outlets have at most 3 coolers, versus 2 of the 5 constrained ones.
        ([0, 1, 1, 3], [1, 3 + 1e-12, 4, 4, 8], (4, 5, 1.25, 4.0, 0.6, 3)),
        ([2, 5], [5, 2], (2, 2, 3.5, 3.5, 0.0, 0)),
        ([1, 2], [], (2, 0, 1.5, None, None, None)),
        ([], [1, 2], (0, 2, None, 1.5, None, None)),
        ([], [], (0, 0, None, None, None, None)),
    ],
)
def test_training_shift_for_single_feature(spark, free, capped, expected):
    cohorts = ((free, 0.8), (capped, 0.1))
    rows = [
        (float(coolers), cv, 12, 50.0, 100.0)
        for cohort, cv in cohorts
        for coolers in cohort
    ]
    shift = collect_by_key(
        measure_training_shift(spark.createDataFrame(rows, FEATURES_SCHEMA)), "feature"
    )
    assert shift["outlet_cooler_count"][1:] == pytest.approx(expected)
