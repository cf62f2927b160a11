"""Approximate queries stay within their error bounds relative to exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from brimline.queries import estimates, quality, reports, sql, surroundings
from tests.support import data_dir, distance_matrix, run_sql


@pytest.fixture(params=["odd", "sf0.01"])
def tables(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def exact(name, input_dir):
    statement = (
        sql.build_statement(name) if name in sql.names() else f"SELECT * FROM {name}"
    )
    return run_sql(statement, input_dir).to_pandas()


def assert_close_rank(estimate, values, probability):
    """Assert that the quantile estimate is within a relative rank error of 0.001."""
    sorted_values, size = np.sort(values), len(values)
    min_rank = max(math.floor((probability - 0.001) * size), 1)
    max_rank = min(math.ceil((probability + 0.001) * size) + 1, size)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_outlier_fences(spark, tables):
    raw_pdf = exact("outlet_transactions", tables)
    actual = quality.approx_outlier_fences(spark, tables).collect()
    assert [row.column_name for row in actual] == ["volume_liters", "total_bill_value"]
    for row in actual:
        values = raw_pdf[row.column_name].dropna()
        assert_close_rank(row.q1, values, 0.25)
        assert_close_rank(row.q3, values, 0.75)
        assert row.value_count == len(values)
        assert row.upper_fence == row.q3 + 3 * (row.q3 - row.q1)
        assert row.outliers == (~values.between(row.lower_fence, row.upper_fence)).sum()


def test_column_profile(spark, tables):
    actual = quality.raw_column_profile(spark, tables).collect()
    assert len(actual) == 14
    for row in actual:
        values = exact(row.table_name, tables)[row.column_name]
        expected_range = (
            (None, None) if values.dtype == object else (values.min(), values.max())
        )
        assert (row.total_rows, row.null_rows) == (len(values), values.isna().sum())
        assert (row.min_value, row.max_value) == expected_range
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_active_outlets(spark, tables):
    valid_pdf = exact("kept_transactions", tables)
    year = valid_pdf.txn_year.astype(str)
    labels = [year + valid_pdf.txn_month.map("-{:02d}".format), year, "all"]
    periods_pdf = pd.concat(valid_pdf.assign(period_label=label) for label in labels)
    expected = periods_pdf.groupby(["distributor_id", "period_label"]).outlet_id.agg(
        ["size", "nunique"]
    )
    actual = reports.approx_active_outlets(spark, tables).collect()
    assert len(actual) == len(expected)
    for distributor, period, row_count, outlet_count in actual:
        expected_row_count, expected_outlet_count = expected.loc[(distributor, period)]
        assert row_count == expected_row_count
        assert outlet_count == pytest.approx(expected_outlet_count, rel=0.05, abs=2)


def test_peer_frontier(spark, tables):
    actual = estimates.approx_peer_frontier(spark, tables).toPandas()
    assert sorted(actual.p95) == pytest.approx(
        sorted(exact("peer_frontier", tables).p95)
    )
    assert (actual.m2_peer >= actual.p95).all()
    for _, peers in actual.groupby("outlet_type", dropna=False):
        for column, probability in (("peer_p75", 0.75), ("peer_p90", 0.9)):
            (estimate,) = peers[column].unique()
            assert_close_rank(estimate, peers.p95, probability)


def test_prediction_percentiles(spark, tables):
    expected = exact("rule_based_potential", tables).merge(
        exact("dominant_distributor", tables)
    )
    actual = reports.approx_prediction_percentiles(spark, tables).collect()
    assert len(actual) == 8 * (expected.distributor_id.nunique() + 1)
    for territory, percentile, outlet_count, liters in actual:
        territory_pdf = expected[
            (expected.distributor_id == territory) | (territory == "all")
        ]
        assert outlet_count == len(territory_pdf)
        assert_close_rank(
            liters, territory_pdf.maximum_monthly_liters, percentile / 100
        )


def test_outlet_density(spark, tables):
    outlets_pdf = exact("located_outlets", tables).sort_values("outlet_id")
    coordinates = outlets_pdf[["latitude", "longitude"]].to_numpy()
    distances = distance_matrix(coordinates, coordinates)
    actual = (
        surroundings.approx_outlet_density(spark, tables)
        .toPandas()
        .sort_values("outlet_id")
    )
    assert actual.outlet_id.tolist() == outlets_pdf.outlet_id.tolist()
    min_counts, max_counts = (
        (distances <= radius).sum(axis=1) - 1 for radius in (1.8, 2.2)
    )
    assert actual.approx_outlets_2km.between(min_counts, max_counts).all()
