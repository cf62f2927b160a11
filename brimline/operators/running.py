"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from brimline.operators.frames import materialize
from brimline.operators.lookup import Lookup


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<weight>_so_far`` and the group total ``<weight>_total``.

    ``order_col`` must be unique within a group. Rows are evenly range-partitioned, so only the
    per-partition subtotals are processed in a single task.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, order_col).withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*by)
    offsets = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .withColumns(
            {
                f"{w}_so_far": F.sum(w).over(group_window.orderBy("_slice"))
                for w in weight_cols
            }
        )
        .withColumns({f"{w}_so_far": col(f"{w}_so_far") - col(w) for w in weight_cols})
        .withColumns({f"{w}_total": F.sum(w).over(group_window) for w in weight_cols})
        .drop(*weight_cols)
    )
    partition_window = Window.partitionBy(*by, "_slice").orderBy(order_col)
    joined_df = Lookup.of(offsets, *by, "_slice", nulls_match=True).join(partitioned_df)
    return joined_df.withColumns(
        {
            f"{w}_so_far": col(f"{w}_so_far") + F.sum(w).over(partition_window)
            for w in weight_cols
        }
    )
