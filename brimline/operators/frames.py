"""DataFrame utilities for controlling materialization, caching and parallelism."""

from __future__ import annotations

import math
import queue
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct

from brimline.session import get_checkpoint_dir

_LISTENER_PATIENCE_SECONDS = 2.0


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observed(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[DataFrame], dict]]:
    """Attach aggregate metrics to the next action, returning the DataFrame and a metrics getter.

    Metrics arrive over the listener bus, which drops events under load and would leave Spark
    blocked indefinitely. On timeout, the getter recomputes them from the DataFrame passed to it.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]

    def get_metrics(fallback_df: DataFrame) -> dict[str, Any]:
        result_queue: queue.SimpleQueue[dict[str, Any]] = queue.SimpleQueue()
        threading.Thread(
            target=lambda: result_queue.put(observation.get), daemon=True
        ).start()
        try:
            return result_queue.get(timeout=_LISTENER_PATIENCE_SECONDS)
        except queue.Empty:
            return fallback_df.agg(*metric_exprs).first().asDict()

    return rows.observe(observation, *metric_exprs), get_metrics


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates over them in the same pass."""
    rows, get_metrics = observed(rows, **metrics)
    materialized_df = materialize(rows)
    return materialized_df, get_metrics(materialized_df)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, size=count("*"))
    return materialized_df, metrics["size"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def evaluate_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, without re-evaluation by downstream filters.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so through a generator, so these expressions run once per row, while
    filters on other columns are still pushed down to the scan.
    """
    struct_col = struct(*[column.alias(name) for name, column in columns.items()])
    exploded_df = rows.select("*", explode(array(struct_col)).alias("_once"))
    output_cols = dict.fromkeys([*rows.columns, *columns])
    return exploded_df.select(
        *[
            col("_once")[name].alias(name) if name in columns else name
            for name in output_cols
        ]
    )


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator that expands each row into one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def literal_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Create a single-row DataFrame without a shuffle or a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *[v.alias(name) for name, v in values.items()]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All inputs must have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, schema: Any) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def task_count(
    spark: SparkSession, rows: int, *, fewest_rows: int, most_rows: int
) -> int:
    """Return the task count for work whose cost scales with row count rather than byte size.

    All cores are used once each would get ``fewest_rows``, and no task exceeds ``most_rows``.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(cores, math.ceil(rows / fewest_rows)), math.ceil(rows / most_rows)
    )


def training_task_count(rows: int, *, fewest_rows: int, most_rows: int) -> int:
    """Return a task count that ignores cluster size, since seeded fits depend on partitioning.

    Training makes thousands of short passes, each of which schedules every task and merges its
    statistics. More tasks mean more overhead but fewer rows per task, so square-root scaling
    balances the two: four times ``fewest_rows`` gives two tasks, and a hundred times gives ten.
    """
    return max(1, math.ceil(math.sqrt(rows / fewest_rows)), math.ceil(rows / most_rows))
