"""Exact k-nearest-neighbour search by Euclidean distance between two DataFrames of any size.

A k-d tree fitted on a sample partitions the candidates into leaves of similar size. Each query
first searches its own leaf. The k-th distance found there bounds the search radius, and a second
pass searches only the other leaves within it. The sample affects performance, never the result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    nth_value,
    pmod,
    when,
    xxhash64,
)

from brimline.operators.frames import materialize, materialize_with_count
from brimline.operators.lookup import Lookup

# Pickle the Arrow UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These two limit the sample size, and therefore the tree and everything else sent to every task.
_MAX_LEAVES = 1 << 15
_SAMPLES_PER_LEAF = 16
_DISTANCES_PER_STEP = 1 << 18


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    coordinate_cols: Sequence[str],
    k: int,
    *,
    tolerance: float = 1e-9,
    leaf_rows: int = 2_000,
) -> DataFrame:
    """Return each query's nearest candidates as ``key``, ``rank``, ``neighbor`` and ``distance``.

    Keys must be unique on each side and coordinates must be finite. Ranks start at 1. Distances
    within ``tolerance`` are treated as equal, and ties go to the smaller key, including at rank
    ``k``. A query returns fewer than ``k`` rows only if there are fewer than ``k`` candidates.
    """
    # Adding 0.0 normalizes negative zero so that grouping and joining treat it consistently.
    point = array(*[col(name).cast("double") + 0.0 for name in coordinate_cols]).alias(
        "point"
    )
    # Only the first k candidates at the same point can be selected. Spark drops the rest before
    # the shuffle, so a heavily duplicated point does not cause skew.
    row_number = (
        F.row_number()
        .over(Window.partitionBy("point").orderBy("neighbor"))
        .alias("place")
    )
    sites = candidates.select(col(key).alias("neighbor"), point).select("*", row_number)
    sites, num_sites = materialize_with_count(
        sites.where(col("place") <= k).drop("place")
    )

    num_leaves = min(math.ceil(num_sites / leaf_rows), _MAX_LEAVES)
    sample = sites.sample(
        min(num_leaves * _SAMPLES_PER_LEAF / max(num_sites, 1), 1.0), seed=0
    ).toArrow()
    tree = _KDTree.fit(_to_matrix(sample["point"], len(coordinate_cols)), num_leaves)
    sites = materialize(_route_to_leaves(sites.withColumn("reach", lit(0.0)), tree))
    search = partial(
        _search_leaves, sites=sites, k=k, tolerance=tolerance, block_rows=leaf_rows
    )

    query_points = queries.select(key, point)
    distinct_points = query_points.select("point", lit(0.0).alias("reach")).distinct()
    distinct_points = materialize(_route_to_leaves(distinct_points, tree))
    own_leaf_matches = materialize(search(distinct_points))
    radius = when(count("distance") >= k, F.max("distance") + 2 * tolerance).otherwise(
        math.inf
    )
    by_point = distinct_points.join(own_leaf_matches, "point", "left").groupBy(
        "point", col("leaf").alias("home")
    )
    other_leaf_probes = _route_to_leaves(
        by_point.agg(radius.alias("reach")), tree
    ).where("leaf != home")

    nearest = _rank_neighbors(
        own_leaf_matches.union(search(materialize(other_leaf_probes))), k, tolerance
    )
    return Lookup.of(nearest, "point").join(query_points, "inner").drop("point")


@dataclass(frozen=True)
class _KDTree:
    """A complete k-d tree in heap order. Points below a node's split value (``cut``) go left."""

    axis: np.ndarray
    cut: np.ndarray
    width: int

    @classmethod
    def fit(cls, points: np.ndarray, num_leaves: int) -> _KDTree:
        node_points, axes, split_values = [points], [], []
        for node in range((1 << max(num_leaves - 1, 0).bit_length()) - 1):
            axis, split_value = _find_best_split(node_points[node])
            left_mask = node_points[node][:, axis] < split_value
            node_points += [node_points[node][left_mask], node_points[node][~left_mask]]
            node_points[node] = points[:0]
            axes.append(axis)
            split_values.append(split_value)
        return cls(np.array(axes, int), np.array(split_values), points.shape[1])

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row and leaf indices for each point's leaf and any strictly within its radius."""
        row_idx = np.arange(len(points))
        node = np.zeros(len(points), int)
        box_offsets = np.zeros_like(points)
        for _ in range(len(self.cut).bit_length()):
            offset = points[row_idx, self.axis[node]] - self.cut[node]
            far_offsets = box_offsets.copy()
            far_offsets[np.arange(len(row_idx)), self.axis[node]] = offset
            far_in_range = np.linalg.norm(far_offsets, axis=1) < radii[row_idx]
            near_child = 2 * node + 1 + (offset >= 0)
            far_child = 2 * node + 1 + (offset < 0)
            row_idx = np.append(row_idx, row_idx[far_in_range])
            node = np.append(near_child, far_child[far_in_range])
            box_offsets = np.vstack([box_offsets, far_offsets[far_in_range]])
        return row_idx, node - len(self.cut)


def _find_best_split(points: np.ndarray) -> tuple[int, float]:
    """Return the axis and value of a split between distinct values, favouring balance and spread."""
    sorted_values = np.sort(points, axis=0)
    left_counts = np.arange(1, max(len(points), 1))[:, None]
    balance = np.minimum(left_counts, len(points) - left_counts) * (
        sorted_values[1:] > sorted_values[:-1]
    )
    if not balance.any():
        return 0, math.inf
    split_idx, axis = np.unravel_index(
        (balance**2 * points.std(axis=0)).argmax(), balance.shape
    )
    return (
        int(axis),
        (sorted_values[split_idx, axis] + sorted_values[split_idx + 1, axis]) / 2,
    )


def _route_to_leaves(df: DataFrame, tree: _KDTree) -> DataFrame:
    """Replicate each row for every ``leaf`` within its search radius (``reach``)."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(_DISTANCES_PER_STEP // (len(tree.cut) + 1), 64)
        for batch in batches:
            for chunk in (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            ):
                points = _to_matrix(chunk["point"], tree.width)
                row_idx, leaf_idx = tree.leaves_within(
                    points, chunk["reach"].to_numpy()
                )
                yield chunk.take(row_idx).append_column(
                    "leaf", pa.array(leaf_idx, pa.int32())
                )

    return df.mapInArrow(
        route_batches, df.withColumn("leaf", lit(None).cast("int")).schema
    )


def _search_leaves(
    visits: DataFrame, sites: DataFrame, k: int, tolerance: float, block_rows: int
) -> DataFrame:
    """Return the ``k`` nearest sites for each (point, leaf) pair, including ties with the k-th.

    To limit skew, a hot leaf's queries are salted into blocks and its sites replicated to each.
    """
    block_counts = visits.groupBy("leaf").agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    salted_queries = visits.join(broadcast(block_counts), "leaf").select(
        "leaf", pmod(xxhash64("point"), col("blocks")).alias("block"), "point"
    )
    replicated_sites = sites.join(broadcast(block_counts), "leaf").select(
        "leaf", expr("explode(sequence(0, blocks - 1)) AS block"), "point", "neighbor"
    )

    def search_block(block: pa.Table) -> pa.Table:
        queries = block.filter(block["neighbor"].is_null())
        candidates = block.drop_null()
        num_dims = len(block["point"][0])
        query_idx, site_idx, distances = _find_nearest_sites(
            _to_matrix(queries["point"], num_dims),
            _to_matrix(candidates["point"], num_dims),
            k,
            tolerance,
        )
        matches = {
            "point": queries["point"].take(query_idx),
            "neighbor": candidates["neighbor"].take(site_idx),
        }
        return pa.table(matches | {"distance": distances})

    combined_df = replicated_sites.unionByName(salted_queries, allowMissingColumns=True)
    schema = combined_df.select(
        "point", "neighbor", lit(None).cast("double").alias("distance")
    ).schema
    return combined_df.groupBy("leaf", "block").applyInArrow(search_block, schema)


def _find_nearest_sites(
    points: np.ndarray, sites: np.ndarray, k: int, tolerance: float
) -> list[np.ndarray]:
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    chunk_size = max(_DISTANCES_PER_STEP // max(len(sites), 1), 1)
    kth = min(k, len(sites)) - 1
    for start in range(0, len(points) if len(sites) else 0, chunk_size):
        # Subtract directly: the usual dot-product expansion loses precision for small distances.
        axis_pairs = zip(points[start : start + chunk_size].T, sites.T)
        distances = np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in axis_pairs))
        query_idx, site_idx = np.nonzero(
            distances <= np.partition(distances, kth)[:, [kth]] + tolerance
        )
        matches.append((start + query_idx, site_idx, distances[query_idx, site_idx]))
    return [np.concatenate(column) for column in zip(*matches)]


def _rank_neighbors(matches: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Return the top ``k`` matches per point. A gap above ``tolerance`` starts a new tie group."""
    by_distance = Window.partitionBy("point").orderBy("distance")
    full_window = by_distance.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distance = col("distance")
    kth_distance = nth_value("distance", k).over(full_window)
    is_new_tier = distance - lag(distance).over(by_distance) > tolerance
    rank = F.row_number().over(Window.partitionBy("point").orderBy("tier", "neighbor"))
    return (
        matches.withColumns(
            {"opens_tier": is_new_tier, "last": coalesce(kth_distance, distance)}
        )
        .where(distance <= col("last") + tolerance)
        .withColumn("tier", count_if("opens_tier").over(by_distance))
        .select("point", rank.alias("rank"), "neighbor", "distance")
        .where(col("rank") <= k)
    )


def _to_matrix(points: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    return pc.list_flatten(points).to_numpy().reshape(-1, num_dims)
