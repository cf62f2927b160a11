"""The silver table, quarantine and failure counts are built in one pass and stay consistent."""

import time
from dataclasses import replace
from unittest.mock import PropertyMock, patch

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from brimline.cleaning.raw_data import RawData
from brimline.operators import frames
from brimline.operators.quality import (
    FAILURE_REASON_COL,
    REJECTED_AT_COL,
    SOURCE_DATASET_COL,
)
from brimline.plans.silver import (
    build_silver,
    funnel_report_path,
    read_quarantine,
    read_silver,
)
from brimline.queries import sql
from brimline.sources.datasets import HOLIDAYS, TRANSACTIONS
from brimline.sources.inputs import Inputs
from brimline.sources.lake import quarantine
from tests import odd_tables
from tests.support import assert_same_table, counting_fact_rows, run_sql


def with_transactions(data, transform):
    def read(dataset):
        return (
            transform(data.read(dataset))
            if dataset == TRANSACTIONS
            else data.read(dataset)
        )

    return RawData(read, data.read_distributors)


def get_row_counts(lake):
    """Return the stored (clean, rejected) row counts, asserting that they match the report."""
    report_df = lake.read_report(funnel_report_path(TRANSACTIONS))
    reported_counts = report_df.agg(F.min("rows_passed"), F.sum("rows_failed")).first()
    stored_counts = (
        read_silver(lake, TRANSACTIONS).count(),
        read_quarantine(lake, [TRANSACTIONS]).count(),
    )
    assert stored_counts == tuple(reported_counts)
    return stored_counts


@pytest.mark.parametrize(
    ("rows", "has_clean", "has_rejects"),
    [
        ("true", True, True),
        ("outlet_id = 'OUT_00002'", True, False),
        ("outlet_id IS NULL", False, True),
        ("row_id < 0", False, False),
    ],
)
def test_clean_and_rejected_counts_reconcile_after_single_scan(
    spark, odd_dir, lake, rows, has_clean, has_rejects
):
    data = with_transactions(
        RawData.from_tables(Inputs(spark, odd_dir)), lambda df: df.where(rows)
    )
    with counting_fact_rows(spark) as rows_scanned:
        build_silver(data, lake, [TRANSACTIONS])
        clean_count, rejected_count = get_row_counts(lake)
    assert rows_scanned.value == len(odd_tables.TRANSACTIONS)
    assert clean_count + rejected_count == data.read(TRANSACTIONS).count()
    assert (clean_count > 0, rejected_count > 0) == (has_clean, has_rejects)
    rejected_df = spark.read.parquet(lake.folder(quarantine(TRANSACTIONS)).path)
    assert (
        rejected_df.select(SOURCE_DATASET_COL, FAILURE_REASON_COL, REJECTED_AT_COL)
        .dropna()
        .count()
        == rejected_count
    )


def test_metrics_fall_back_to_stored_rows_on_observation_timeout(
    spark, odd_data, lake, monkeypatch
):
    expected = odd_data.recipe(TRANSACTIONS).checked().funnel()
    monkeypatch.setattr(frames, "_LISTENER_PATIENCE_SECONDS", 0.01)
    slow_get = PropertyMock(side_effect=lambda: time.sleep(1))
    with patch.object(Observation, "get", slow_get), counting_fact_rows(
        spark
    ) as rows_scanned:
        build_silver(odd_data, lake, [TRANSACTIONS])
    assert rows_scanned.value == len(odd_tables.TRANSACTIONS)
    assert_same_table(lake.read_report(funnel_report_path(TRANSACTIONS)), expected)


def test_failed_rerun_preserves_existing_tables(odd_dir, odd_data, lake):
    silver_df = build_silver(odd_data, lake, [TRANSACTIONS, HOLIDAYS])[TRANSACTIONS]
    failing_col = when(col("row_id") > 100, raise_error("bad block")).otherwise(1.0)
    failing_data = with_transactions(
        odd_data, lambda df: df.withColumn("volume_liters", failing_col)
    )
    written_tables = []
    with pytest.raises(Exception, match="bad block"):
        build_silver(
            failing_data,
            replace(lake, on_written=written_tables.append),
            [TRANSACTIONS, HOLIDAYS],
        )

    assert not written_tables
    expected = run_sql(sql.build_statement("clean_transactions"), odd_dir)
    assert_same_table(silver_df.select(expected.column_names), expected)
    assert sum(get_row_counts(lake)) == expected.num_rows
