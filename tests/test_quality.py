"""Test data quality checks and repairs against manually computed results."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from brimline.operators import quality, repair
from brimline.operators.lookup import Lookup
from brimline.operators.quality import (
    FAILURE_REASON_COL,
    apply_checks,
    filter_valid_rows,
)
from brimline.queries.quality import dq_trim
from tests import odd_tables
from tests.support import assert_same_table, collect_by_key

NAN = float("nan")


def make_numbered_df(spark, values, data_type):
    return spark.createDataFrame(
        list(enumerate(values, start=1)), f"row int, value {data_type}"
    )


def collect_failure_reasons(df, *checks):
    """Return failure reasons by row, asserting that both validation paths keep the same rows."""
    result = apply_checks(df.repartition(3), checks)
    assert_same_table(filter_valid_rows(df, checks), result.passed)
    reasons = collect_by_key(result.rows, "row", FAILURE_REASON_COL)
    assert len(reasons) == df.count()
    return {row_id: reason for row_id, reason in reasons.items() if reason}


@pytest.mark.parametrize(
    ("keep", "rejected"), [("first", [2, 4]), ("last", [1, 3]), ("none", [1, 2, 3, 4])]
)
def test_unique_rejects_duplicates_by_keep_policy(spark, keep, rejected):
    df = make_numbered_df(spark, ["a", "a", None, None, "b"], "string")
    failures = collect_failure_reasons(df, quality.Unique(["value"], ["row"], keep))
    assert failures == dict.fromkeys(rejected, "Duplicate on key: ['value']")


def test_unique_raises_on_invalid_keep_policy():
    with pytest.raises(ValueError, match="keep must be"):
        quality.Unique(["value"], ["row"], "any")


def test_required_reports_all_null_or_empty_columns(spark):
    values = [(1, "x", 1.0), (2, " ", NAN), (3, "x", None)]
    df = spark.createDataFrame(values, "row int, a string, b double")
    expected = {2: "Null/empty in: ['a', 'b']", 3: "Null/empty in: ['b']"}
    assert collect_failure_reasons(df, quality.Required(["a", "b"])) == expected


def test_in_set_always_rejects_null(spark):
    df = make_numbered_df(spark, ["a", "z", None], "string")
    allowed_values = ["a", "a", None]
    for values in (
        allowed_values,
        Lookup.of_keys(make_numbered_df(spark, allowed_values, "string"), "value"),
    ):
        failures = collect_failure_reasons(df, quality.InSet("value", values))
        assert failures == dict.fromkeys([2, 3], "Referential integrity: invalid value")


def test_in_range_is_inclusive_and_allows_null_and_nan(spark):
    df = make_numbered_df(spark, [-1.0, 0.0, 20.0, 21.0, None, NAN], "double")
    failures = collect_failure_reasons(df, quality.InRange("value", 0, 20))
    assert failures == dict.fromkeys([1, 4], "Range violation: value not in [0, 20]")


def test_satisfies_fails_when_predicate_is_null(spark):
    df = make_numbered_df(spark, [1, 0, None], "int")
    failures = collect_failure_reasons(df, quality.Satisfies(col("value") > 0, "Low"))
    assert failures == dict.fromkeys([2, 3], "Consistency: Low")


@pytest.mark.parametrize("exact", [True, False])
def test_rejects_iqr_outliers(spark, exact):
    df = make_numbered_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None, NAN], "double")
    failures = collect_failure_reasons(df, quality.NoOutliers("value", exact=exact))
    assert failures == {5: "IQR outlier: value outside [-4.00, 10.00]"}


def test_checks_only_apply_to_rows_that_passed_earlier_checks(spark):
    df = make_numbered_df(spark, [-900, -900, -900, 1, 1, 1, 1, 2, 3, 4, 100], "int")
    checks = [
        quality.InRange("value", 0),
        quality.Unique(["value"], ["row"]),
        quality.NoOutliers("value"),
    ]
    assert (
        collect_failure_reasons(df, *checks)[11]
        == "IQR outlier: value outside [-4.00, 10.00]"
    )
    assert apply_checks(df, checks).funnel().collect() == [
        (1, "range", 11, 3, 8),
        (2, "duplicate", 8, 3, 5),
        (3, "outlier", 5, 1, 4),
    ]


def test_invalid_and_valid_rows_reconcile_with_input(spark):
    df = make_numbered_df(spark, [1, 1, 7, 30, None, None, -2], "int")
    checks = [
        quality.InRange("value", 0, 20),
        quality.MatchesRegex("value", r"\d"),
        quality.InSet("value", [1, 30]),
    ]
    cases = [
        ([check], quality.find_invalid_cells(df, [check], "row")) for check in checks
    ]
    duplicates_df = quality.find_duplicate_keys(df, ["value"], ["row"]).join(
        df, "inner"
    )
    for case_checks, invalid_df in [
        *cases,
        ([quality.Unique(["value"], ["row"], "none")], duplicates_df),
    ]:
        valid_rows = collect_by_key(apply_checks(df, case_checks).passed, "row")
        assert sorted([*valid_rows, *collect_by_key(invalid_df, "row")]) == [
            1,
            2,
            3,
            4,
            5,
            6,
            7,
        ]


def test_dq_trim_writes_all_rows_and_counts_changed_cells(spark, odd_dir, lake):
    changed = Counter(
        row.column_name for row in dq_trim(spark, odd_dir, lake=lake).collect()
    )
    reported = Counter(
        collect_by_key(lake.read_report("trimmed_cells"), "column_name", "cells")
    )
    assert changed and reported == changed + Counter(total=changed.total())
    assert lake.read("trimmed/transactions").count() == len(odd_tables.TRANSACTIONS)


def test_rejected_rows_include_audit_columns(spark):
    result = apply_checks(
        make_numbered_df(spark, ["1", "x"], "string"),
        [quality.MatchesRegex("value", r"\d")],
    )
    (rejected_row,) = result.rejects("sample").collect()
    assert rejected_row[:4] == (2, "x", r"Format violation: value !~ \d", "sample")
    assert rejected_row[quality.REJECTED_AT_COL] is not None


def test_all_rows_pass_without_checks(spark):
    assert collect_failure_reasons(make_numbered_df(spark, [None], "int")) == {}


def test_stripping_skips_numeric_columns_and_counts_padded_cells(spark):
    df = make_numbered_df(spark, [" a", "b", None, "\t"], "string")
    stripped_df = repair.strip_columns(df, ["row", "value"])
    assert collect_by_key(stripped_df, "row", "value") == {
        1: "a",
        2: "b",
        3: None,
        4: "",
    }
    for input_df, expected_count in ((df, 2), (stripped_df, 0)):
        counts_df = repair.count_padded_cells(
            repair.find_padded_cells(input_df, df.columns, "row"), df.columns
        )
        assert counts_df.collect() == [
            ("row", 0),
            ("value", expected_count),
            ("total", expected_count),
        ]


def test_group_mode_breaks_ties_alphabetically_and_ignores_null_groups(spark):
    df = spark.createDataFrame(
        [
            (1, "a", "Small"),
            (2, "a", "Large"),
            (3, "a", None),
            (4, None, "Small"),
            (5, None, None),
        ],
        "row int, kind string, size string",
    )
    imputed = collect_by_key(
        repair.impute_group_mode(df, "size", "kind"), "row", "size"
    )
    assert (imputed[3], imputed[5]) == ("Large", None)


def test_mode_falls_back_to_the_default(spark):
    imputed_df = repair.impute_mode(
        make_numbered_df(spark, [None], "string"), "value", default="usual"
    )
    assert collect_by_key(imputed_df, "row", "value") == {1: "usual"}
