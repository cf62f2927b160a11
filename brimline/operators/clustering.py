"""Standardisation and k-means. Only column statistics and cluster centres reach the driver."""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from brimline.functions.numbers import nan_to_null, total
from brimline.operators.blocks import as_blocks, kept, sum_over_blocks
from brimline.operators.frames import (
    cached,
    materialize,
    materialize_with_count,
    training_task_count,
)
from brimline.operators.summation import sum_over_batches
from brimline.session import run_concurrently

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 300
# Squared distances within this tolerance are tied, so rounding error cannot decide an assignment.
_TIE_TOLERANCE = 1e-9
# Points are compared with the centres in chunks of this size, so distances fit in the CPU cache.
_POINTS_PER_STEP = 4_096


class ZScoreScaler(NamedTuple):
    """Converts a column to z-scores. Missing values count as 0, and a constant column scores 0."""

    source: str
    mean: float
    deviation: float

    def score(self) -> Column:
        return (
            (_zero_if_missing(self.source) - self.mean) / self.deviation
            if self.deviation
            else lit(0.0)
        )


def fit_scalers(df: DataFrame, columns: Mapping[str, str]) -> dict[str, ZScoreScaler]:
    """Fit a scaler to each column using its mean and population standard deviation.

    ``columns`` maps output names to source columns.
    """
    values = [_zero_if_missing(source) for source in columns.values()]
    stats = df.agg(
        *[struct(avg(v), when(F.min(v) < F.max(v), stddev_pop(v))) for v in values]
    ).first()
    return {
        name: ZScoreScaler(source, mean or 0.0, stddev or 0.0)
        for (name, source), (mean, stddev) in zip(columns.items(), stats)
    }


def with_z_scores(df: DataFrame, scalers: Mapping[str, ZScoreScaler]) -> DataFrame:
    return df.withColumns({name: scaler.score() for name, scaler in scalers.items()})


def nearest_centre(point: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Return the index of the centre nearest to an array column, or 0 if there are no centres.

    Ties go to the lowest index.
    """
    if not centres:
        return lit(0)

    centre_matrix = np.array(centres, dtype=float)

    @arrow_udf("int")
    def find_nearest(points: pa.Array) -> pa.Array:
        coord_pairs = zip(_to_matrix(points, centre_matrix).T, centre_matrix.T)
        distances = sum(
            np.subtract.outer(coords, centre_coords) ** 2
            for coords, centre_coords in coord_pairs
        )
        return pa.array(distances.argmin(axis=1), pa.int32())

    return find_nearest(point)


@dataclass(frozen=True)
class PointSet:
    """Input rows and their deduplicated, weighted points, partitioned for iterative clustering."""

    rows: DataFrame
    columns: Sequence[str]
    points: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> PointSet:
        """Build a point set with ``columns`` as coordinates. ``df`` should be cheap to evaluate."""
        distinct_df, num_points = materialize_with_count(
            df.groupBy(array(*columns).alias("point")).agg(count("*").alias("weight"))
        )
        num_partitions = training_task_count(
            num_points, fewest_rows=4_000, most_rows=1_000_000
        )
        # Deterministic partitioning and ordering make seeded initialisation reproducible.
        # Hashing at single precision ignores rounding error in the last digits.
        point_hash = xxhash64(col("point").cast("array<float>"))
        points_df = materialize(
            distinct_df.repartition(num_partitions, point_hash).sortWithinPartitions(
                point_hash
            )
        )
        return cls(df, columns, points_df, num_points)

    def kmeans(self, num_clusters: int, *, seed: int, starts: int = 1) -> DataFrame:
        """Add ``cluster`` and ``distance_sq`` from the best of ``starts`` k-means runs."""
        return self.around(self.centres(num_clusters, seed=seed, starts=starts))

    def around(self, centres: Sequence[Sequence[float]]) -> DataFrame:
        """Add ``cluster``, the index of the nearest centre, and ``distance_sq``."""
        cluster_index = nearest_centre(array(*self.columns), centres)
        return self._with_distance(
            materialize(self.rows.withColumn("cluster", cluster_index))
        )

    def centres(
        self, num_clusters: int, *, seed: int, starts: int = 1
    ) -> list[list[float]]:
        """Return the centres from the best of ``starts`` runs, or an empty list for one cluster."""
        return self.centres_by_count([num_clusters], seed=seed, starts=starts)[
            num_clusters
        ]

    def centres_by_count(
        self, cluster_counts: Sequence[int], *, seed: int, starts: int = 1
    ) -> dict[int, list[list[float]]]:
        """Compute ``centres`` for each value in ``cluster_counts``.

        MLlib initialises the centres. All runs then share one pass over the points per iteration.
        """
        best_centres: dict[int, list[list[float]]] = {
            num_clusters: [] for num_clusters in cluster_counts
        }
        runs = [
            (k, restart) for k in best_centres if k != 1 for restart in range(starts)
        ]
        if self.size <= 1 or not runs:
            return best_centres

        # Each initialisation scans the points several times, so convert them to vectors up front.
        vectors = array_to_vector("point").alias("features")
        training_df = materialize(self.points.select(vectors, "weight"))

        def init_centres(num_clusters: int, restart: int) -> np.ndarray:
            model = KMeans(
                k=min(num_clusters, self.size),
                seed=seed + restart,
                maxIter=0,
                # With at most k points, sampling without replacement gives each its own cluster.
                initMode="random" if self.size <= num_clusters else "k-means||",
                weightCol="weight",
            ).fit(training_df)
            return np.array(model.clusterCenters())

        initial_centres = run_concurrently(
            self.rows.sparkSession, *[partial(init_centres, *run) for run in runs]
        )
        point_with_weight = array_append("point", col("weight").cast("double"))
        with kept(as_blocks(self.points, point_with_weight)) as blocks:
            centres, costs = _run_kmeans(blocks, initial_centres)
        for num_clusters in {k for k, _ in runs}:
            run_indices = [i for i, (k, _) in enumerate(runs) if k == num_clusters]
            best_centres[num_clusters] = centres[
                min(run_indices, key=costs.__getitem__)
            ].tolist()
        return best_centres

    def kmeans_from(self, starts: Sequence[Sequence[float]]) -> DataFrame:
        """Run deterministic k-means from the given centres and add ``cluster`` and ``distance_sq``.

        Ties go to the lowest index, and an empty cluster keeps its centre. MLlib's estimator does
        not accept initial centres, so each iteration is computed as one pass of partial sums.
        """
        if not self.size:
            return self._with_distance(self.rows.withColumn("cluster", lit(0)))

        centres = np.array(starts, dtype=float)
        with cached(self.points) as points_df:
            for _ in range(MAX_ITERATIONS - 1):
                previous, centres = centres, _update_centres(points_df, centres)
                if np.allclose(centres, previous, rtol=0.0, atol=1e-13):
                    break

        @arrow_udf("int")
        def assign_cluster(points: pa.Array) -> pa.Array:
            return pa.array(
                _nearest_centre(_to_matrix(points, centres), centres), pa.int32()
            )

        assigned_df = self.rows.withColumn(
            "cluster", assign_cluster(array(*self.columns))
        )
        return self._with_distance(materialize(assigned_df))

    def _with_distance(self, assigned_df: DataFrame) -> DataFrame:
        """Add each row's squared distance to its cluster mean, broadcasting the means."""
        means_df = assigned_df.groupBy("cluster").agg(
            array(*map(avg, self.columns)).alias("_mean")
        )
        diffs = [col(name) - col("_mean")[i] for i, name in enumerate(self.columns)]
        joined_df = assigned_df.join(broadcast(means_df), "cluster")
        return joined_df.withColumn(
            "distance_sq", total(diff**2 for diff in diffs)
        ).drop("_mean")


def _zero_if_missing(column: str) -> Column:
    return coalesce(nan_to_null(col(column).cast("double")), lit(0.0))


def _to_matrix(points: pa.Array, centres: np.ndarray) -> np.ndarray:
    return points.flatten().to_numpy(zero_copy_only=False).reshape(-1, centres.shape[1])


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # A point's squared norm is constant across centres, so it can be omitted.
    distances = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return (distances <= distances.min(axis=1, keepdims=True) + _TIE_TOLERANCE).argmax(
        axis=1
    )


def _update_centres(points_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Recompute each centre as the weighted mean of its assigned points."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _to_matrix(batch["point"], centres)
        assignment_weights = np.zeros((len(centres), len(matrix)))
        assignment_weights[_nearest_centre(matrix, centres), np.arange(len(matrix))] = (
            batch["weight"]
        )
        return np.column_stack(
            [assignment_weights.sum(axis=1), assignment_weights @ matrix]
        )

    totals = sum_over_batches(
        points_df, compute_partial_sums, (len(centres), 1 + centres.shape[1])
    )
    weights = totals[:, :1]
    return np.divide(totals[:, 1:], weights, out=centres.copy(), where=weights > 0)


def _run_kmeans(
    blocks: RDD[np.ndarray], starts: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[float]]:
    """Run k-means to convergence from each initialisation and return the centres and costs.

    The cost is the sum of squared distances minus the points' squared norms, which are constant
    across runs.
    """
    centres, costs, active_runs = (
        list(starts),
        [0.0] * len(starts),
        list(range(len(starts))),
    )
    for _ in range(MAX_ITERATIONS):
        current = {run: centres[run] for run in active_runs}
        totals = sum_over_blocks(
            blocks, partial(_cluster_totals, list(current.values()))
        )
        end_offsets = np.cumsum([len(previous) for previous in current.values()])
        for (run, previous), run_totals in zip(
            current.items(), np.split(totals, end_offsets[:-1])
        ):
            sums = run_totals[:, :-1]
            weights = run_totals[:, -1:]
            costs[run] = float((previous * (weights * previous - 2 * sums)).sum())
            centres[run] = np.divide(
                sums, weights, out=previous.copy(), where=weights > 0
            )
        active_runs = [
            run for run in active_runs if not np.array_equal(centres[run], current[run])
        ]
        if not active_runs:
            break
    return centres, costs


def _cluster_totals(runs: Sequence[np.ndarray], block: np.ndarray) -> np.ndarray:
    """Return the weighted coordinate sums and total weight for each cluster of each run."""
    points = np.vstack([block[:-1], np.ones(block.shape[1])])
    weighted_points = points * block[-1]
    labels = np.empty(block.shape[1], np.intp)
    totals = []
    for centres in runs:
        # A point's squared norm is constant across centres, so it can be omitted.
        coefficients = np.vstack([-2 * centres.T, (centres**2).sum(axis=1)])
        for offset in range(0, len(labels), _POINTS_PER_STEP):
            chunk = slice(offset, offset + _POINTS_PER_STEP)
            (points[:, chunk].T @ coefficients).argmin(axis=1, out=labels[chunk])
        totals.append(
            np.transpose(
                [np.bincount(labels, row, len(centres)) for row in weighted_points]
            )
        )
    return np.vstack(totals)
