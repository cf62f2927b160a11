"""Helpers for comparing Spark results with independent reference results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from brimline.estimation.boosting import BoostingSettings
from brimline.sources.datasets import TABLE_SCHEMAS, TRANSACTIONS
from brimline.sources.files import Journal
from brimline.sources.inputs import Inputs

# Each tree takes at least one Spark job, so the tests use few trees and a high learning rate.
SMALL_MODEL = BoostingSettings(trees=6, learning_rate=0.3)


def data_dir(size: str) -> str:
    """Return the directory of the shared input tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def run_sql(statement: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    type_ids = [
        [field.type.id for field in table.schema] for table in (actual, expected)
    ]
    assert type_ids[0] == type_ids[1], (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect a small DataFrame into a dict from a unique key to its row or ``value_col`` value."""
    rows = df.collect()
    by_key = {
        row[key_col]: row if value_col is None else row[value_col] for row in rows
    }
    assert len(by_key) == len(rows), f"{key_col} is not unique"
    return by_key


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise haversine distances in km between two arrays of (latitude, longitude)."""
    a = np.radians(left)[:, None, :]
    b = np.radians(right)[None, :, :]
    hav_deltas = np.sin((b - a) / 2) ** 2
    hav_angle = (
        hav_deltas[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(hav_angle, 1.0)))


def squared_distances(points: np.ndarray, centroids: list[np.ndarray]) -> np.ndarray:
    return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)


def assert_converged(assignments: pd.DataFrame, points: np.ndarray) -> None:
    """Assert that each outlet's reported squared distance is that to the nearest centroid."""
    clusters = assignments.peer_cluster.to_numpy()
    centroids = [
        points[clusters == cluster].mean(axis=0) for cluster in np.unique(clusters)
    ]
    assert np.allclose(
        assignments.distance_sq,
        squared_distances(points, centroids).min(axis=1),
        rtol=1e-6,
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counting_fact_rows(spark: SparkSession) -> Iterator[Accumulator]:
    """Yield an accumulator that counts the raw transaction rows read across all jobs."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Inputs.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count(reader, table):
        df = original_read(reader, table)
        return (
            df.mapInArrow(count_rows, df.schema) if table == TRANSACTIONS.table else df
        )

    with patch.object(Inputs, "read", read_and_count):
        yield rows_read


class Stopped(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Simulate a crash after ``table`` writes a change but before it commits to the journal."""
    original_record = Journal.record

    def record_or_crash(journal: Journal, state: dict) -> None:
        if journal.folder.path.endswith(f"/{table}/versions"):
            raise Stopped
        original_record(journal, state)

    with patch.object(Journal, "record", record_or_crash):
        yield


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_cols = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(), key=lambda row: [str(row[name]) for name in sort_cols]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the shuffle records written by jobs started in the block."""
    sc = spark.sparkContext
    jvm_sc, tag = sc._jsc.sc(), uuid.uuid4().hex

    def count_shuffle_records() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = jvm_sc.statusStore()
        jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
        stages = {stage for job in jobs for stage in job.stageIds}
        return sum(
            store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
        )

    sc.addJobTag(tag)
    try:
        yield count_shuffle_records
    finally:
        sc.removeJobTag(tag)


@contextmanager
def started_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the Spark jobs started in the block."""
    sc = spark.sparkContext
    jvm_sc, tag = sc._jsc.sc(), uuid.uuid4().hex

    def count_jobs() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return len(jvm_sc.statusTracker().getJobIdsForTag(tag))

    sc.addJobTag(tag)
    try:
        yield count_jobs
    finally:
        sc.removeJobTag(tag)
