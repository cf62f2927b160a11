"""Single-linkage clustering: connected components of points under a distance threshold.

Points are first bucketed into cubes small enough that all points in a cube are connected. Edges
between cubes are then contracted per tile, with the tile size growing until one covers the globe.
Each pass leaves only the edges that cross tile boundaries, so the geometry bounds both the work
per task and the number of passes, regardless of point count or component diameter.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    shiftleft,
)

from brimline.functions.geo import EARTH_RADIUS_KM, arc_to_chord_km
from brimline.functions.numbers import total
from brimline.operators.cell_tree import AXES, SPLIT_FACTOR
from brimline.operators.frames import materialize_with_count
from brimline.operators.lookup import Lookup
from brimline.operators.proximity import (
    LEAF_SIZE,
    with_cartesian_position,
    prepare_queries,
    build_range_tree,
)

# Pickle the tile UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cube key packs three axis indices of 21 bits each. A tile key masks out the low bits of each.
_BITS_PER_AXIS = 21
_TILE_BITS = (8, 13, 17, _BITS_PER_AXIS)


def cluster_by_single_linkage(
    points: DataFrame, key: str, link_km: float, *, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Label each point that has coordinates with its cluster's ``group_id`` and ``group_size``.

    ``group_id`` is the smallest key in the cluster.
    """
    radius = arc_to_chord_km(link_km)
    # These cubes match the tree's level-1 cells, so no tree entry spans two cubes.
    side = 2 * radius / SPLIT_FACTOR
    if side * 2 ** (_BITS_PER_AXIS - 1) <= EARTH_RADIUS_KM:
        raise ValueError(f"Links of {link_km} km are too short to number their cubes")

    positions_df, queries = prepare_queries(
        with_cartesian_position(points).select(key, *AXES), key
    )
    members_df = positions_df.select(key, _cube_key(side).alias("cube"))
    neighbours_df = build_range_tree(
        positions_df, radius, leaf_size=leaf_size
    ).sum_within(
        queries, key, {"partners": ("points", radius)}, part=_cube_key(side, "at_")
    )
    edges_df = neighbours_df.join(members_df, key).selectExpr("cube AS a", "part AS b")

    a, b = col("a"), col("b")
    for bits in _TILE_BITS:
        canonical_df = edges_df.where(a != b).select(
            least(a, b).alias("a"), greatest(a, b).alias("b")
        )
        edges_df, edge_count = materialize_with_count(canonical_df.distinct())
        if not edge_count:
            break
        intra_tile_df = edges_df.where(
            _tile_key(a, bits) == _tile_key(b, bits)
        ).withColumn("tile", _tile_key(a, bits))
        roots_df = intra_tile_df.groupBy("tile").applyInPandas(
            _merge_tile, "cube long, leader long"
        )
        root_lookup = Lookup.of(roots_df, "cube")
        members_df = _replace_with_root(root_lookup, members_df, "cube")
        edges_df = _replace_with_root(
            root_lookup, _replace_with_root(root_lookup, edges_df, "a"), "b"
        )

    clusters_df = members_df.groupBy("cube").agg(
        F.min(key).alias("group_id"), count("*").alias("group_size")
    )
    return Lookup.of(clusters_df, "cube").join(members_df).drop("cube")


def _cube_key(side: float, prefix: str = "") -> Column:
    indices = [
        floor(col(prefix + axis) / side) + 2 ** (_BITS_PER_AXIS - 1) for axis in AXES
    ]
    return total(
        shiftleft(index, dim * _BITS_PER_AXIS) for dim, index in enumerate(indices)
    )


def _tile_key(cube: Column, bits: int) -> Column:
    axis_mask = 2**_BITS_PER_AXIS - 2**bits
    return cube.bitwiseAND(
        sum(axis_mask << dim * _BITS_PER_AXIS for dim in range(len(AXES)))
    )


def _replace_with_root(root_lookup: Lookup, df: DataFrame, column: str) -> DataFrame:
    """Replace each cube key in ``column`` with its component root, if it has one."""
    joined_df = root_lookup.join(df, on=[column])
    return joined_df.withColumn(column, coalesce("leader", column)).drop("leader")


def _merge_tile(links: pd.DataFrame) -> pd.DataFrame:
    """Map each cube to the smallest cube key in its connected component within the tile."""
    cubes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(cubes))
    while (parent[src] != parent[dst]).any():
        root_pairs = np.stack([parent[src], parent[dst]])
        np.minimum.at(parent, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"cube": cubes, "leader": cubes[parent]})
