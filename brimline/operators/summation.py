"""Sum a fixed-size array over all rows, the only distributed step of an iterative fit."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Above this many partitions, aggregate the partial sums before collecting them to the driver.
_MOST_PARTIAL_SUMS = 64


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_batch`` to each Arrow batch and sum the resulting arrays of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(map(aggregate_batch, batches), start=np.zeros(shape))
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    sums_df = df.mapInArrow(sum_partition, "slot long, total double")
    if df.rdd.getNumPartitions() > _MOST_PARTIAL_SUMS:
        sums_df = sums_df.groupBy("slot").agg(F.sum("total"))
    partials = np.array(sums_df.collect(), dtype=float).reshape(-1, 2)
    return np.bincount(
        partials[:, 0].astype(int), partials[:, 1], math.prod(shape)
    ).reshape(shape)
