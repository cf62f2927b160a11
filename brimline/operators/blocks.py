"""Numeric rows packed into blocks cached on the executors, for fits that make hundreds of passes.

Each pass over the blocks is a single stage, with no repeated planning, shuffle or conversion.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = TypeVar("Block")

_ROWS_PER_BLOCK = 65_536
# Collect partial sums directly for up to this many partitions; above that, use treeReduce.
_MAX_PARTIAL_SUMS = 64


def as_blocks(df: DataFrame, values_col: Column) -> RDD[np.ndarray]:
    """Pack the equal-length double arrays in ``values_col`` into matrices, one column per row."""

    def serialize_block(matrices: list[np.ndarray]) -> pa.RecordBatch:
        block = np.vstack(matrices).T
        return pa.record_batch({"height": [len(block)], "cells": [block.tobytes()]})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = []
        for batch in filter(len, batches):
            flat_values = batch[0].flatten().to_numpy(zero_copy_only=False)
            matrices.append(flat_values.reshape(len(batch), -1))
            if sum(map(len, matrices)) >= _ROWS_PER_BLOCK:
                yield serialize_block(matrices)
                matrices = []
        if matrices:
            yield serialize_block(matrices)

    arrays_df = df.select(values_col.cast("array<double>").alias("values"))
    blocks_df = arrays_df.mapInArrow(pack_partition, "height long, cells binary")
    return blocks_df.rdd.map(
        lambda row: np.frombuffer(row.cells).reshape(row.height, -1)
    )


@contextmanager
def kept(blocks: RDD[Block]) -> Iterator[RDD[Block]]:
    """Persist ``blocks`` until the context exits. Lost partitions are recomputed."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()


def sum_over_blocks(
    blocks: RDD[Block], aggregate_fn: Callable[[Block], np.ndarray]
) -> np.ndarray:
    """Apply ``aggregate_fn`` to every block and sum the results. Requires at least one block."""

    def sum_partition(partition: Iterable[Block]) -> list[np.ndarray]:
        results = map(aggregate_fn, partition)
        return (
            []
            if (first := next(results, None)) is None
            else [reduce(operator.add, results, first)]
        )

    def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add(left, right, dtype=float)

    partial_sums = blocks.mapPartitions(sum_partition)
    if blocks.getNumPartitions() > _MAX_PARTIAL_SUMS:
        return partial_sums.treeReduce(add).astype(float)
    return reduce(add, partial_sums.collect(), 0.0)
