"""Partitioning schemes that make a load's cost scale with its size rather than the table's."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    expr,
    floor,
    least,
    lit,
    radians,
    sequence,
    transform,
)

from brimline.functions.geo import EARTH_RADIUS_KM
from brimline.operators.lookup import Lookup
from brimline.session import OUTLETS_PER_BUCKET
from brimline.sources.versioned import VersionedTable, hash_bucket

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 16_384
# Each grid cell is 0.05 degrees on a side, or about 5 km.
_GRID_CELLS_PER_DEGREE = 20
_LONGITUDE_CELL_COUNT = 360 * _GRID_CELLS_PER_DEGREE
_GRID_CELL_EXPR = (
    f"floor(latitude * {_GRID_CELLS_PER_DEGREE}) * {_LONGITUDE_CELL_COUNT}"
    f" + pmod(floor(longitude * {_GRID_CELLS_PER_DEGREE}), {_LONGITUDE_CELL_COUNT})"
)

FILE_PARTITION_EXPR = hash_bucket(_MOST_BUCKETS, "file_name")


def bucket_count(outlets: DataFrame) -> int:
    """Return the bucket count for a table whose size scales with the number of outlets."""
    target_buckets = math.ceil(
        outlets.count() / OUTLETS_PER_BUCKET.get(outlets.sparkSession)
    )
    return min(max(target_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)


def spatial_partition_expr(buckets: int) -> str:
    """Return an expression that buckets rows by the grid cell of ``latitude`` and ``longitude``.

    Use it for tables whose updates are spatially local.
    """
    return hash_bucket(buckets, _GRID_CELL_EXPR)


def read_nearby_cells(
    table: VersionedTable, points: DataFrame, radius_km: float
) -> DataFrame:
    """Read all rows in the grid cells that come within ``radius_km`` of any point.

    ``table`` must be partitioned by ``spatial_partition_expr``.
    """
    lat_delta = 1.001 * math.degrees(radius_km / EARTH_RADIUS_KM)
    max_abs_lat = least(F.abs("latitude") + lat_delta, lit(90.0))
    lon_delta = least(lat_delta / cos(radians(max_abs_lat)), lit(180.0))

    def explode_cell_centers(axis: str, delta: Column | float) -> Column:
        min_index, max_index = (
            floor((col(axis) + sign * delta) * _GRID_CELLS_PER_DEGREE)
            for sign in (-1, 1)
        )
        cell_indices = sequence(min_index, max_index)
        return explode(
            transform(
                cell_indices, lambda index: (index + 0.5) / _GRID_CELLS_PER_DEGREE
            )
        )

    cells, buckets = table.stage(
        points.where((F.abs("latitude") <= 90) & (F.abs("longitude") <= 360))
        .select(
            "latitude", explode_cell_centers("longitude", lon_delta).alias("longitude")
        )
        .select(
            explode_cell_centers("latitude", lat_delta).alias("latitude"), "longitude"
        )
        .distinct()
    )
    cell_id = expr(_GRID_CELL_EXPR).alias("_area")
    cell_lookup = Lookup.of(cells.select(cell_id), "_area")
    return cell_lookup.join(table.read(buckets).select("*", cell_id), "semi").drop(
        "_area"
    )
