"""Test that purchase features are computed with one shuffle and no window functions."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod

from brimline.features import history
from brimline.features.matrix import FeatureBuilder
from brimline.operators.frames import materialize
from brimline.operators.quality import MatchesRegex, Unique, aggregate_valid_rows
from tests.support import assert_same_table


def test_monthly_and_distributor_aggregates_share_one_shuffle(spark):
    sales_df = spark.range(5_000).select(
        format_string("OUT_%05d", col("id") % 71).alias("outlet_id"),
        (2023 + pmod(F.hash("id", lit(1)), 3)).alias("txn_year"),
        (1 + pmod(F.hash("id", lit(2)), 1 + col("id") % 71 % 12)).alias("txn_month"),
        format_string("DIST_%d", pmod(F.hash("id", lit(3)), 4)).alias("distributor_id"),
        format_string("SKU_%02d", col("id") % 97).alias("sku_id"),
        (1.0 + col("id") % 13).alias("volume_liters"),
        (5.0 * (col("id") % 17)).alias("total_bill_value"),
    )
    totals_df = materialize(history.distributor_totals(sales_df))
    features_df = history.purchase_features(totals_df)
    plan = features_df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and plan.count("Exchange") == 1

    history_df = history.compute_history_features(
        history.build_monthly_history(sales_df)
    ).drop("volumes")
    assert_same_table(
        features_df,
        history.find_main_distributors(sales_df).join(history_df, "outlet_id"),
    )


def test_outlet_id_validation_runs_after_aggregation_with_same_result(odd_data):
    totals_df = FeatureBuilder.from_raw(odd_data).totals
    plan = totals_df._jdf.queryExecution().optimizedPlan().toString()
    post_aggregation, _, pre_aggregation = plan.partition("Aggregate")
    assert "OUT_" in post_aggregation and "OUT_" not in pre_aggregation
    assert_same_table(totals_df, history.distributor_totals(odd_data.purchases()))


def test_key_validation_is_not_deferred_past_uniqueness_check(spark):
    df = spark.createDataFrame(
        [(1, "bad", 7), (2, "ok", 7)], "line int, shop string, bill int"
    )
    checks = [MatchesRegex("shop", "ok"), Unique(["bill"], ["line"])]
    counts_df = aggregate_valid_rows(
        df, checks, lambda valid_df: valid_df.groupBy("shop").count(), ["shop"]
    )
    assert counts_df.collect() == [("ok", 1)]
