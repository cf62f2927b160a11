"""Test that broadcast and salted lookup joins return the same rows as a plain join."""

import pytest
from pyspark.sql.functions import array, col, lit, repeat, spark_partition_id, when

from brimline.operators.lookup import Lookup
from brimline.session import BROADCAST_BYTES, ROWS_PER_KEY
from tests.support import assert_same_table, settings

SALTED_JOIN_CONF = {BROADCAST_BYTES.setting: 0, ROWS_PER_KEY.setting: 100}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 50)
    return spark.range(6_000).withColumn("key", key.cast("int"))


@pytest.fixture
def table(spark):
    rows = [(key, f"value {key}") for key in [None, *range(0, 50, 2)]] + [
        (0, "a second match")
    ]
    return spark.createDataFrame(rows, "key long, value string")


@pytest.mark.parametrize("limits", [{}, SALTED_JOIN_CONF], ids=["broadcast", "salted"])
@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", False), ("inner", True), ("semi", False), ("anti", False)],
)
def test_lookup_join_matches_plain_join(spark, facts, table, limits, how, nulls_match):
    condition = (
        facts.key.eqNullSafe(table.key) if nulls_match else facts.key == table.key
    )
    with settings(spark, limits):
        lookup = Lookup.of(table, "key", nulls_match=nulls_match)
        assert lookup.fits_broadcast == (not limits)
        assert_same_table(
            lookup.join(facts, how), facts.join(table, condition, how).drop(table.key)
        )


def test_salting_spreads_hot_key_across_partitions(spark, facts, table):
    with settings(spark, SALTED_JOIN_CONF | {"spark.sql.adaptive.enabled": False}):
        joined_df = Lookup.of_keys(table, "key").join(facts)
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6_000
    assert max(partition_sizes) < 1_500


def test_salting_spreads_duplicate_rows_across_partitions(spark, table):
    duplicates_df = spark.range(0, 6_000, 1, 48).select(lit(0).alias("key"))
    with settings(spark, SALTED_JOIN_CONF | {"spark.sql.adaptive.enabled": False}):
        joined_df = Lookup.of_keys(table, "key").mark(duplicates_df, "known")
        partition_sizes = (
            joined_df.groupBy(spark_partition_id(), "known").count().collect()
        )
    assert sum(row["count"] for row in partition_sizes if row["known"]) == 6_000
    assert max(row["count"] for row in partition_sizes) < 2_000


def test_few_wide_rows_exceed_broadcast_threshold(spark):
    wide_df = spark.range(3).withColumn("texts", array(repeat(lit("x"), 10_000)))
    with settings(spark, {BROADCAST_BYTES.setting: 20_000}):
        lookup = Lookup.of(wide_df, "id")
        assert not lookup.fits_broadcast
        assert lookup.where("id = 1").fits_broadcast


def test_empty_lookup_marks_all_rows_unmatched(facts, table):
    marked_df = Lookup.of(table.limit(0), "key").mark(facts, "known")
    assert marked_df.groupBy("known").count().collect() == [(False, 6_000)]
