"""Window function alternatives that avoid shuffling a skewed group or whole table to one task."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from brimline.operators.frames import materialize_with_metrics
from brimline.operators.lookup import Lookup, estimate_total_bytes

# One salt bucket per bit of a long. Adaptive query execution splits the buckets further.
_NUM_SALT_BUCKETS = 64


def compute_group_totals(
    rows: DataFrame, keys: list[str], salt_col: str, **totals: Column
) -> DataFrame:
    """Aggregate by ``keys`` and add a bitmask of each group's non-empty salt buckets."""
    bucket_mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), _get_salt_bucket(salt_col))
    )
    agg_exprs = [total.alias(name) for name, total in totals.items()]
    return rows.groupBy(*keys).agg(*agg_exprs, bucket_mask.alias("_occupied"))


def join_group_totals(
    rows: DataFrame,
    totals: DataFrame,
    keys: list[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to the output of ``compute_group_totals`` using a salted join.

    Totals are replicated only to non-empty salt buckets, so small groups add no overhead and no
    list of hot keys is needed.
    """
    buckets = F.filter(
        sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)),
        lambda bit: bit_get("_occupied", bit) == 1,
    )
    replicated_totals = totals.withColumn("_slice", explode(buckets)).drop("_occupied")
    salted_rows = rows.withColumn("_slice", _get_salt_bucket(salt_col))
    return salted_rows.join(replicated_totals, [*keys, "_slice"], how).drop("_slice")


def with_group_totals(
    rows: DataFrame, keys: list[str], salt_col: str, **totals: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The keys must not be null."""
    return join_group_totals(
        rows, compute_group_totals(rows, keys, salt_col, **totals), keys, salt_col
    )


def find_hot_keys(rows: DataFrame, key: str, max_rows: int) -> Lookup | None:
    """Return a lookup of keys exceeding ``max_rows`` rows with their ``count``, or None if empty."""
    counts = rows.groupBy(key).count().where(col("count") > max_rows)
    counts, metrics = materialize_with_metrics(
        counts, size=estimate_total_bytes(counts)
    )
    hot_keys = replace(
        Lookup.of_stored(counts, metrics["size"], key), key_counts=counts
    )
    return hot_keys if metrics["size"] else None


def with_exclusive_prefix_sum(
    rows: DataFrame,
    partition_col: str,
    order_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight_col``, ordered by ``partition_col``, ``order_col``.

    Partitions are summed in parallel, and only their totals are shuffled to a single task. There
    must be no more partitions than tasks in a stage. ``rows`` is read twice.
    """
    partition_offsets = (
        rows.groupBy(partition_col)
        .agg(F.sum(weight_col).alias("total"))
        .select(
            partition_col,
            sum_preceding_rows("total", [], [partition_col]).alias("_start"),
        )
    )
    rows_with_offsets = rows.join(broadcast(partition_offsets), partition_col)
    prefix_sum = col("_start") + sum_preceding_rows(
        weight_col, [partition_col], [order_col]
    )
    return rows_with_offsets.withColumn(output_col, prefix_sum).drop("_start")


def sum_preceding_rows(
    weight_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    """Sum ``weight_col`` over preceding rows. Each window partition must be bounded in size."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight_col).over(window), lit(0))


def _get_salt_bucket(salt_col: str) -> Column:
    return pmod(xxhash64(salt_col), lit(_NUM_SALT_BUCKETS)).cast("int")
