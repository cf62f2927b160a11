"""Spatial index that partitions points into compact tiles of bounded size.

Points at the same position are aggregated into a site, and dense areas get more, smaller tiles.
A query is routed only to tiles that cannot be resolved from their bounding box, so a search
shuffles about one row per query and never materializes point pairs as rows. Queries for a skewed
tile are salted into slices, which bounds both the queries and the sites held by one task.

Coordinates are the columns ``x``, ``y`` and ``z``, and distances are Euclidean.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    from_json,
    get,
    lit,
    nullif,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from brimline.operators import boxes
from brimline.operators.boxes import BoundingBoxes
from brimline.operators.cell_tree import AXES
from brimline.operators.frames import materialize, materialize_with_count, task_count
from brimline.session import QUERIES_PER_TILE

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TILE_SITES = 16_384
# Tile boundaries are computed from a sample of the sites. Sampling affects only tile balance.
_SAMPLE_PER_TILE = 64
_MAX_SAMPLE_SIZE = 250_000
_POSITION_COLUMNS = tuple(f"at_{axis}" for axis in AXES)


@dataclass(frozen=True)
class Tiles:
    """Materialized ``sites`` with their ``tile``, and each tile's ID, bounds and total weights."""

    sites: DataFrame
    numbers: np.ndarray
    bounds: BoundingBoxes
    totals: dict[str, np.ndarray]

    @classmethod
    def build(
        cls,
        points: DataFrame,
        max_sites: int = MAX_TILE_SITES,
        weights: Mapping[str, Column] | None = None,
    ) -> Tiles:
        """Partition ``points`` into tiles of up to about ``max_sites``. Weights must be integers."""
        weights = {"points": lit(1), **(weights or {})}
        sites, num_sites = materialize_with_count(
            points.groupBy(
                *[col(axis).alias(name) for axis, name in zip(AXES, _POSITION_COLUMNS)]
            ).agg(
                *[
                    zeroifnull(F.sum(weight)).alias(name)
                    for name, weight in weights.items()
                ]
            )
        )
        if num_sites > max_sites:
            tile = _nearest_tile(
                _compute_tile_bounds(sites, num_sites, max_sites), _POSITION_COLUMNS
            )
            sites = materialize(sites.withColumn("tile", tile))
        else:
            sites = sites.withColumn("tile", lit(0))

        min_cols, max_cols = (
            [f"{func}({name})" for name in _POSITION_COLUMNS] for func in ("min", "max")
        )
        agg_exprs = [F.expr(expr).alias(expr) for expr in min_cols + max_cols]
        agg_exprs += [F.sum(name).alias(name) for name in weights]
        stats = sites.groupBy("tile").agg(*agg_exprs).toArrow().sort_by("tile")
        bounds = BoundingBoxes(
            _columns_to_matrix(stats, min_cols), _columns_to_matrix(stats, max_cols)
        )
        totals = dict(zip(weights, _columns_to_matrix(stats, list(weights))))
        return cls(sites, stats["tile"].to_numpy(), bounds, totals)

    def sum_within(
        self, queries: DataFrame, key: str, sum_specs: Mapping[str, tuple[str, float]]
    ) -> DataFrame:
        """Sum weights around each query. ``sum_specs`` maps output column to (weight, radius)."""
        bounds = self.bounds
        tile_ids = self.numbers
        output_cols = list(sum_specs)
        weights = [weight for weight, _ in sum_specs.values()]
        radii = np.array([radius for _, radius in sum_specs.values()])
        totals = np.column_stack([self.totals[weight] for weight in weights])

        def route_queries(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            """Return the tiles partially covered by any radius, and the sums over all other tiles."""
            covered_sums = np.zeros((len(batch), len(radii)))
            tile_pairs = []
            search_radii = np.full(len(batch), radii.max())
            for rows, tiles, min_dist, max_dist in bounds.near(
                _columns_to_matrix(batch, AXES), search_radii
            ):
                covered = max_dist <= radii[:, None, None]
                needs_search = ((min_dist <= radii[:, None, None]) & ~covered).any(
                    axis=0
                )
                covered_sums[rows] = np.einsum(
                    "crt,tc->rc", covered & ~needs_search, totals[tiles]
                )
                tile_pairs.append(_row_tile_pairs(rows, tile_ids[tiles], needs_search))
            return {"_tiles": _to_tile_lists(tile_pairs, len(batch))} | _to_long_arrays(
                output_cols, covered_sums
            )

        def search_tile(query_table: pa.Table, sites: pa.Table) -> dict[str, pa.Array]:
            query_coords = _columns_to_matrix(query_table, AXES)
            site_weights = _columns_to_matrix(sites, weights).T
            return _to_long_arrays(
                output_cols,
                boxes.sum_within(
                    query_coords,
                    _columns_to_matrix(sites, _POSITION_COLUMNS),
                    site_weights,
                    radii,
                ),
            )

        fields = dict.fromkeys(output_cols, "long")
        routed = _materialize_with_fields(
            queries.select(key, *AXES), route_queries, {"_tiles": "array<int>"} | fields
        )
        tile_queries = routed.select(key, *AXES, explode("_tiles").alias("_tile"))
        partial_sums = self._visit(tile_queries, search_tile, fields).select(
            key, *output_cols
        )
        partial_sums = partial_sums.union(routed.select(key, *output_cols))
        return partial_sums.groupBy(key).agg(
            *[F.sum(name).alias(name) for name in output_cols]
        )

    def nearest(self, queries: DataFrame, key: str, *, skip_self: bool) -> DataFrame:
        """Return the ``distance`` from each query to its nearest point, or null if there is none.

        Search the closest tile first, then any tile whose bounding box is nearer than that result.
        With ``skip_self``, the queries are the indexed points and self-matches are excluded.
        """
        bounds, tile_ids = self.bounds, self.numbers
        if not len(tile_ids):
            return queries.select(key, lit(None).cast("double").alias("distance"))

        def search_tile(query_table: pa.Table, sites: pa.Table) -> dict[str, pa.Array]:
            query_coords = _columns_to_matrix(query_table, AXES)
            site_coords = _columns_to_matrix(sites, _POSITION_COLUMNS)
            distances = boxes.nearest(query_coords, site_coords, skip_own=skip_self)
            has_multiple_points = sites["points"].to_numpy() > 1
            if skip_self and has_multiple_points.any():
                distances[
                    boxes.nearest(query_coords, site_coords[:, has_multiple_points])
                    == 0
                ] = 0.0
            return {"distance": pa.array(distances)}

        def route_queries(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            best_dist, searched_tiles = _columns_to_matrix(batch, ["distance", "_tile"])
            tile_pairs = []
            for rows, tiles, min_dist, _ in bounds.near(
                _columns_to_matrix(batch, AXES), best_dist
            ):
                is_candidate = (min_dist < best_dist[rows, None]) & (
                    tile_ids[tiles] != searched_tiles[rows, None]
                )
                tile_pairs.append(_row_tile_pairs(rows, tile_ids[tiles], is_candidate))
            return {"_tiles": _to_tile_lists(tile_pairs, len(batch))}

        fields = {"distance": "double"}
        tile = (
            _nearest_tile(bounds, AXES, tile_ids)
            if len(tile_ids) > 1
            else lit(int(tile_ids[0]))
        )
        initial_queries = materialize(queries.select(key, *AXES, tile.alias("_tile")))
        results = self._visit(initial_queries, search_tile, fields)
        if len(tile_ids) > 1:
            first_pass = _materialize_with_fields(
                results, route_queries, {"_tiles": "array<int>"}
            )
            remaining_queries = first_pass.select(
                key, *AXES, explode("_tiles").alias("_tile")
            )
            results = first_pass.drop("_tiles").unionByName(
                self._visit(remaining_queries, search_tile, fields)
            )
        best_dist = nullif(F.min("distance"), lit(math.inf))
        return results.groupBy(key).agg(best_dist.alias("distance"))

    def _visit(
        self,
        tile_queries: DataFrame,
        search_tile: Callable[[pa.Table, pa.Table], Mapping[str, pa.Array]],
        fields: Mapping[str, str],
    ) -> DataFrame:
        """Cogroup queries with the sites in their ``_tile`` and add ``fields`` from ``search_tile``.

        ``tile_queries`` must have the query key as its first column, and is read twice.
        """
        spark = tile_queries.sparkSession
        query_cols = tile_queries.columns
        counts = dict(tile_queries.groupBy("_tile").count().collect())
        max_queries = QUERIES_PER_TILE.get(spark)
        slice_counts = [
            math.ceil(counts.get(tile_id, 0) / max_queries)
            for tile_id in range(max(counts, default=0) + 1)
        ]
        slice_counts_col = from_json(lit(json.dumps(slice_counts)), "array<int>")
        salted_queries = tile_queries.withColumn(
            "_slice", pmod(F.hash(query_cols[0]), get(slice_counts_col, "_tile"))
        )
        slice_id = explode(sequence(lit(0), get(slice_counts_col, "tile") - 1))
        sites = self.sites.where(get(slice_counts_col, "tile") > 0).withColumn(
            "slice", slice_id
        )

        def search_group(query_table: pa.Table, sites: pa.Table) -> pa.Table:
            return _with_arrow_columns(
                query_table.select(query_cols), search_tile(query_table, sites)
            )

        num_partitions = task_count(
            spark, sum(counts.values()), fewest_rows=2_000, most_rows=max_queries
        )
        salted_queries = salted_queries.repartition(
            num_partitions, "_tile", "_slice"
        ).groupBy("_tile", "_slice")
        sites = sites.repartition(num_partitions, "tile", "slice").groupBy(
            "tile", "slice"
        )
        return salted_queries.cogroup(sites).applyInArrow(
            search_group, _with_null_fields(tile_queries, fields).schema
        )


def _compute_tile_bounds(
    sites: DataFrame, num_sites: int, max_sites: int
) -> BoundingBoxes:
    """Compute bounding boxes from a sample, each covering up to about ``max_sites`` sites."""
    sample_size = min(
        _SAMPLE_PER_TILE * num_sites / max_sites, _MAX_SAMPLE_SIZE, num_sites
    )
    sample_df = sites.where(
        pmod(xxhash64(*_POSITION_COLUMNS), lit(num_sites)) < sample_size
    )
    sample = _columns_to_matrix(
        sample_df.select(*_POSITION_COLUMNS).toArrow(), _POSITION_COLUMNS
    )
    groups = boxes.partition_points(sample, sample.shape[1] * max_sites / num_sites)
    return BoundingBoxes.around(sample[:, groups % sample.shape[1]])


def _nearest_tile(
    bounds: BoundingBoxes, axes: Sequence[str], tile_ids: np.ndarray | None = None
) -> Column:
    @arrow_udf("int")
    def nearest_tile_udf(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        indices = bounds.closest(np.array([x, y, z]))
        return pa.array(indices if tile_ids is None else tile_ids[indices], pa.int32())

    return nearest_tile_udf(*axes)


def _materialize_with_fields(
    df: DataFrame,
    compute_fields: Callable[[pa.RecordBatch], Mapping[str, pa.Array]],
    fields: Mapping[str, str],
) -> DataFrame:
    """Append the ``fields`` returned by ``compute_fields`` to each batch and materialize."""

    def append_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _with_arrow_columns(batch, compute_fields(batch))
            for batch in batches
            if len(batch)
        )

    return materialize(
        df.mapInArrow(append_fields, _with_null_fields(df, fields).schema)
    )


def _with_null_fields(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in fields.items()}
    )


def _with_arrow_columns(
    table: pa.Table | pa.RecordBatch, columns: Mapping[str, pa.Array]
) -> pa.Table | pa.RecordBatch:
    for name, column in columns.items():
        table = table.append_column(name, column)
    return table


def _columns_to_matrix(
    table: pa.Table | pa.RecordBatch, names: Sequence[str]
) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in names], dtype=float)


def _to_long_arrays(names: Sequence[str], values: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: pa.array(column.astype(np.int64)) for name, column in zip(names, values.T)
    }


def _row_tile_pairs(
    rows: np.ndarray, tiles: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    row_indices, tile_indices = np.nonzero(mask)
    return np.array([rows[row_indices], tiles[tile_indices]])


def _to_tile_lists(pairs: Sequence[np.ndarray], num_rows: int) -> pa.Array:
    """Group the output of ``_row_tile_pairs`` into one list of tile IDs per row."""
    rows, tiles = np.hstack(pairs)
    offsets = np.append(0, np.bincount(rows, minlength=num_rows).cumsum()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, pa.array(tiles[rows.argsort()], pa.int32())
    )
