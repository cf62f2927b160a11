"""Test fact table scan counts and check physical plans for unwanted operators."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from brimline.queries import cleaning, quality, sql
from brimline.queries.catalog import all_queries
from brimline.session import BROADCAST_BYTES, ROWS_PER_KEY
from tests import odd_tables
from tests.support import assert_same_table, counting_fact_rows, run_sql, settings

NO_BROADCAST_CONF = {BROADCAST_BYTES.setting: -1, ROWS_PER_KEY.setting: 1}


def capture_query_plans(spark, query_name, input_dir):
    """Return the physical plans of a query's result, checkpoints and Parquet writes."""
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def capture_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    def capture_write(writer, path):
        captured_dfs.append(writer._df)
        original_parquet(writer, path)

    with patch.object(dataframe_cls, "checkpoint", capture_checkpoint):
        with patch.object(DataFrameWriter, "parquet", capture_write):
            captured_dfs.append(all_queries()[query_name](spark, input_dir))
    return "\n".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )


# Without broadcasting, the referential integrity check adds a column-pruned scan to count ids.
@pytest.mark.parametrize(
    ("query", "limits", "scans"),
    [
        (cleaning.clean_transactions, {}, 1),
        (cleaning.clean_transactions, NO_BROADCAST_CONF, 2),
        (quality.dq_strict_chain, {}, 1),
        (quality.dq_strict_chain, NO_BROADCAST_CONF, 2),
        (quality.dq_duplicates, NO_BROADCAST_CONF, 2),
    ],
)
def test_fact_table_scan_count(spark, odd_dir, query, limits, scans):
    with settings(spark, limits), counting_fact_rows(spark) as rows_read:
        assert_same_table(
            query(spark, odd_dir), run_sql(sql.build_statement(query.__name__), odd_dir)
        )
    assert rows_read.value == scans * len(odd_tables.TRANSACTIONS)


@pytest.mark.parametrize("name", ["clean_transactions", "silver_layer"])
def test_silver_stage_does_not_cache(spark, odd_dir, name):
    plans = capture_query_plans(spark, name, odd_dir)
    assert re.search(r"CollectMetrics .*after_9", plans)
    assert not re.search("InMemoryRelation|InMemoryTableScan", plans)


@pytest.mark.parametrize(
    "name", ["dominant_distributor", "seasonality_factor", "factor_counts"]
)
def test_distributor_queries_compute_no_history_features(spark, odd_dir, name):
    assert not re.search(
        "monthly_volume|Window", capture_query_plans(spark, name, odd_dir)
    )


def test_feature_stages_avoid_cartesian_joins_and_row_wise_python_udfs(spark, odd_dir):
    plans = capture_query_plans(spark, "feature_matrix", odd_dir)
    assert "monthly_volume" in plans
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plans)
