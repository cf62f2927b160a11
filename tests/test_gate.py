"""Test that each release gate check can fail without triggering the others."""

import pytest

from brimline.estimation.ensemble import PREDICTION_COLUMN
from brimline.estimation.rules import AVG_VOLUME_COLUMN
from brimline.reports.gate import GateFailure, audit_predictions, enforce_gate
from tests.support import collect_by_key

SCHEMA = f"outlet_id string, {PREDICTION_COLUMN} double"
FIRST_ROW = ("OUT_00001", 100.0)


def failed(report_df):
    return [
        name
        for name, passed in collect_by_key(report_df, "check_name", "passed").items()
        if not passed
    ]


@pytest.mark.parametrize(
    ("rows", "check"),
    [
        ([FIRST_ROW], "row_count"),
        ([FIRST_ROW, FIRST_ROW], "unique_ids"),
        ([FIRST_ROW, ("OUT_00002", None)], "no_nulls"),
        ([FIRST_ROW, ("OUT_00002", float("nan"))], "no_nulls"),
        ([("OUT_00001", 200.0), ("OUT_00002", 0.0)], "min_positive"),
        ([FIRST_ROW, ("OUT_00002", 50_000.0)], "max_plausible"),
        ([("OUT_00001", 90.0), ("OUT_00002", 10.0)], "mean_plausible"),
        ([FIRST_ROW, ("OUT_2", 100.0)], "id_format"),
        ([("OUT_00001", 89.0), ("OUT_00002", 100.0)], "above_history"),
    ],
)
def test_each_violation_fails_only_its_check(spark, rows, check):
    history_df = spark.createDataFrame(
        [("OUT_00001", 90.0000001)], ["outlet_id", AVG_VOLUME_COLUMN]
    )
    assert failed(
        audit_predictions(spark.createDataFrame(rows, SCHEMA), 2, history_df)
    ) == [check]


def test_gate_allows_extra_columns_and_missing_history(spark):
    report_df = audit_predictions(
        spark.createDataFrame([(*FIRST_ROW, "x")], f"{SCHEMA}, `a.b` string"), 1
    )
    assert report_df.count() == 8
    enforce_gate(report_df)


def test_gate_error_reports_first_failed_check(spark):
    report_df = audit_predictions(
        spark.createDataFrame([FIRST_ROW], ["outlet_id", "liters"]), 1
    )
    with pytest.raises(GateFailure, match="required_columns failed: observed 1.0"):
        enforce_gate(report_df)


def test_empty_input_fails_min_max_and_mean_checks(spark):
    report_df = audit_predictions(spark.createDataFrame([], SCHEMA), 0)
    assert failed(report_df) == ["min_positive", "max_plausible", "mean_plausible"]
