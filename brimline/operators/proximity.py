"""Exact radius counts, nearest neighbours and distance joins without a cross join.

Every input has ``latitude`` and ``longitude`` columns. Rows missing either are excluded. ``key``
names a column that uniquely identifies a row. ``leaf_size`` is the approximate maximum number of
positions searched together, and only affects performance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from brimline.functions.geo import (
    chord_to_arc_km,
    to_cartesian_km,
    arc_to_chord_km,
    haversine_km,
)
from brimline.functions.numbers import is_finite
from brimline.operators.cell_tree import AXES, CellTree
from brimline.operators.frames import (
    materialize,
    materialize_with_count,
    task_count,
    union_all,
)
from brimline.operators.lookup import Lookup
from brimline.operators.tiles import MAX_TILE_SITES, Tiles
from brimline.session import run_concurrently

# Up to this many positions per cell, brute-force comparison is cheaper than another join.
LEAF_SIZE = 512
_PAIR_BLOCK_SIZE = 1024


def with_cartesian_position(df: DataFrame) -> DataFrame:
    """Add the Cartesian position in kilometres, dropping rows without finite coordinates."""
    lat, lon = col("latitude"), col("longitude")
    return _filter_finite_coordinates(df).withColumns(
        dict(zip(AXES, to_cartesian_km(lat, lon)))
    )


def prepare_queries(positions: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return the materialized positions and the same rows evenly repartitioned by ``key``.

    A search is compute-heavy relative to its input size, so partitioning by bytes or by location
    would concentrate the work in a few tasks.
    """
    materialized_df, num_rows = materialize_with_count(positions)
    num_partitions = task_count(
        positions.sparkSession, num_rows, fewest_rows=1_000, most_rows=50_000
    )
    return materialized_df, materialized_df.repartition(num_partitions, key)


def build_range_tree(
    positions: DataFrame,
    radius: float,
    weights: Mapping[str, Column] | None = None,
    leaf_size: int = LEAF_SIZE,
) -> CellTree:
    """Build a tree with top-level cells sized so a range query overlaps at most two per axis."""
    _require_positive(radius)
    return CellTree.build(
        positions, side=2 * radius, weights=weights, leaf_size=leaf_size
    )


def count_neighbors(
    points: DataFrame,
    key: str,
    radii_km: Mapping[str, float],
    *,
    leaf_size: int = MAX_TILE_SITES,
) -> DataFrame:
    """Count the other points within each radius (inclusive), in one column per named radius."""
    radii = {name: arc_to_chord_km(radius) for name, radius in radii_km.items()}
    return _count_excluding_self(
        with_cartesian_position(points).select(key, *AXES), key, radii, leaf_size
    )


def approximate_neighbors(
    points: DataFrame, key: str, output_col: str, radius_km: float, tolerance_km: float
) -> DataFrame:
    """Approximate the number of other points within ``radius_km`` of each point.

    Points within ``tolerance_km`` of the boundary may or may not be counted. Points are snapped to
    a fine grid and only occupied cells are searched, so area bounds the search cost regardless of
    the number of points.
    """
    # Snapping changes a distance by less than the diagonal of one grid cell.
    cell_size = 0.999 * tolerance_km / math.sqrt(3)
    radius = arc_to_chord_km(radius_km)
    snapped_df = materialize(
        with_cartesian_position(points).select(key, _cube_key(cell_size).alias("site"))
    )
    sites = snapped_df.groupBy("site").agg(count("*").alias("members"))
    materialized_df, queries = prepare_queries(
        sites.withColumns({axis: col("site")[axis] * cell_size for axis in AXES}),
        "site",
    )
    _require_positive(radius)
    tiles = Tiles.build(materialized_df, weights={"members": col("members")})
    counts = Lookup.of(
        tiles.sum_within(queries, "site", {output_col: ("members", radius)}), "site"
    )
    return counts.join(snapped_df).select(key, (col(output_col) - 1).alias(output_col))


def count_planar_neighbors(
    points: DataFrame,
    key: str,
    output_col: str,
    degrees: float,
    *,
    leaf_size: int = MAX_TILE_SITES,
) -> DataFrame:
    """Count the other points strictly closer than ``degrees`` in the latitude-longitude plane."""
    planar_coords = [col("latitude"), col("longitude"), lit(0.0)]
    positions = _filter_finite_coordinates(points).select(
        key, *[c.alias(axis) for c, axis in zip(planar_coords, AXES)]
    )
    return _count_excluding_self(
        positions, key, {output_col: math.nextafter(degrees, 0.0)}, leaf_size
    )


def sum_within(
    points: DataFrame,
    key: str,
    targets: DataFrame,
    aggregations: Mapping[str, tuple[Column, float]],
    *,
    leaf_size: int = MAX_TILE_SITES,
) -> DataFrame:
    """Sum the weights of the targets within range of each point, returning zero if there are none.

    ``aggregations`` maps each output column to an integer target weight and a radius in km.
    """
    ranges = {
        name: (name, arc_to_chord_km(radius))
        for name, (_, radius) in aggregations.items()
    }
    weights = {name: weight for name, (weight, _) in aggregations.items()}
    _require_positive(max(radius for _, radius in ranges.values()))
    (_, queries), tiles = run_concurrently(
        points.sparkSession,
        lambda: prepare_queries(
            with_cartesian_position(points).select(key, *AXES), key
        ),
        lambda: Tiles.build(with_cartesian_position(targets), leaf_size, weights),
    )
    return tiles.sum_within(queries, key, ranges)


def distance_to_nearest_neighbor(
    points: DataFrame, key: str, *, leaf_size: int = MAX_TILE_SITES
) -> DataFrame:
    """Return each point's ``distance_km`` to its nearest neighbour at any range, or null if none."""
    materialized_df, queries = prepare_queries(
        with_cartesian_position(points).select(key, *AXES), key
    )
    nearest = Tiles.build(materialized_df, leaf_size).nearest(
        queries, key, skip_self=True
    )
    return nearest.select(key, chord_to_arc_km(col("distance")).alias("distance_km"))


def distance_to_nearest_by_kind(
    points: DataFrame,
    key: str,
    targets: DataFrame,
    kind_col: str,
    kinds: Sequence[str],
    *,
    leaf_size: int = MAX_TILE_SITES,
) -> DataFrame:
    """Return each point's ``distance_km`` to the nearest target per kind, omitting empty kinds."""
    spark = points.sparkSession
    queries, sites = run_concurrently(
        spark,
        lambda: materialize(with_cartesian_position(points).select(key, *AXES)),
        lambda: materialize(with_cartesian_position(targets).select(kind_col, *AXES)),
    )

    def find_nearest(kind: str) -> DataFrame:
        tiles = Tiles.build(sites.where(col(kind_col) == kind), leaf_size)
        return tiles.nearest(queries, key, skip_self=False).withColumn(
            kind_col, lit(kind)
        )

    # If kinds is empty, run one search that matches nothing to preserve the output schema.
    searches = [partial(find_nearest, kind) for kind in dict.fromkeys(kinds or [None])]
    nearest = union_all(run_concurrently(spark, *searches)).dropna(subset="distance")
    return nearest.select(
        key, kind_col, chord_to_arc_km(col("distance")).alias("distance_km")
    )


def find_pairs_within_radius(
    points: DataFrame, key: str, radius_km: float, *, block_size: int = _PAIR_BLOCK_SIZE
) -> DataFrame:
    """Return each pair at most ``radius_km`` apart once, as ``key_a`` < ``key_b``, ``distance_km``.

    Grid cells are as wide as the radius, which keeps the number of comparisons proportional to the
    output size. Dense cells are salted into blocks to distribute their pairs across tasks.
    """
    side = arc_to_chord_km(radius_km) * (1 + 1e-6)
    cells = with_cartesian_position(points).select(
        key,
        "latitude",
        "longitude",
        *[floor(col(axis) / side).alias(axis) for axis in AXES],
    )
    materialized_df, probes = prepare_queries(cells, key)
    block_counts = Lookup.of(
        materialized_df.groupBy(*AXES).agg(
            ceil(count("*") / block_size).alias("blocks")
        ),
        *AXES,
    )
    candidates = block_counts.join(materialized_df).select(
        *AXES,
        pmod(xxhash64(key), col("blocks")).alias("block"),
        col(key).alias("key_b"),
        col("latitude").alias("latitude_b"),
        col("longitude").alias("longitude_b"),
    )
    for axis in AXES:
        probes = probes.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    probes = block_counts.join(probes, "inner").withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    pair_coords = [
        col(name) for name in ("latitude", "longitude", "latitude_b", "longitude_b")
    ]
    return (
        Lookup.of(candidates, *AXES, "block")
        .join(probes, "inner")
        .where(col(key) < col("key_b"))
        .select(
            col(key).alias("key_a"),
            "key_b",
            haversine_km(*pair_coords).alias("distance_km"),
        )
        .where(col("distance_km") <= radius_km)
    )


def flag_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_km: float,
    flag_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Flag the points, identified by ``keys``, that have any target at most ``radius_km`` away.

    The grid cell diagonal is just under the radius, so a point sharing a cell with a target is
    flagged immediately. This avoids searching dense areas.
    """
    cell_key = _cube_key(0.999 * arc_to_chord_km(radius_km) / math.sqrt(3)).alias(
        "_cube"
    )
    target_cells = Lookup.of_keys(
        with_cartesian_position(targets).select(cell_key), "_cube"
    )
    flagged_df = materialize(
        target_cells.mark(
            with_cartesian_position(points).select(*points.columns, cell_key), flag_col
        ).drop("_cube")
    )
    unmatched_df = flagged_df.where(~col(flag_col)).withColumn("_point", struct(*keys))
    counts = sum_within(
        unmatched_df, "_point", targets, {"_targets": (lit(1), radius_km)}
    )
    resolved_df = unmatched_df.join(counts, "_point").withColumn(
        flag_col, col("_targets") > 0
    )
    return flagged_df.where(flag_col).unionByName(
        resolved_df.select(*flagged_df.columns)
    )


def _require_positive(radius: float) -> None:
    if radius <= 0:
        raise ValueError(f"The radius must be positive, not {radius}")


def _cube_key(side: float) -> Column:
    return struct(*[floor(col(axis) / side).alias(axis) for axis in AXES])


def _filter_finite_coordinates(df: DataFrame) -> DataFrame:
    return df.where(is_finite(col("latitude")) & is_finite(col("longitude")))


def _count_excluding_self(
    positions: DataFrame, key: str, radii: Mapping[str, float], leaf_size: int
) -> DataFrame:
    materialized_df, queries = prepare_queries(positions, key)
    _require_positive(max(radii.values()))
    tiles = Tiles.build(materialized_df, leaf_size)
    counts = tiles.sum_within(
        queries, key, {name: ("points", r) for name, r in radii.items()}
    )
    # Subtract each point's self-match.
    return counts.withColumns({name: col(name) - 1 for name in radii})
