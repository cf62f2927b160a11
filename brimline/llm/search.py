"""Exact top-k search by integer inner product, using distributed cover trees.

The top level of the data tree is a set of *regions*, each with a centre and a covering radius. A
query is routed only to regions whose score upper bound reaches its current k-th best score. Within
a region, queries and data are hash-partitioned into bounded blocks. For each *cell* (a query block
and a data block), a task builds the lower levels, runs a dual-tree search and emits the top ``k``
matches per query.
"""

from __future__ import annotations

import json
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    from_json,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from brimline.llm.arrays import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from brimline.llm.cover_tree import (
    INT64_MAX,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    Regions,
)
from brimline.llm.runtime import Columns, map_groups, map_slices, checkpoint_to_storage
from brimline.operators.frames import empty_frame

_CELL_KEYS = ["region", "query_block", "data_block"]
_MAX_REGIONS = 1024
_MAX_TASKS = 1 << 16
# Oversample by this many rows to avoid an empty random sample.
_EXTRA_SAMPLES = 64


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping ``embedding`` components to ``floor(scale * x)``.

    The integers are stored as doubles, which represent them exactly for any float input. Rows are
    dropped if their id or embedding is null, or if any component is null or non-finite.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)

    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_embeddings = embeddings.where(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", quantize_component)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    block_rows: int = 8192,
    leaf_size: int = 256,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the ``quantize`` output schema; other columns are ignored. A query never matches
    its own id, and returns fewer rows if there are fewer candidates. Ranks start at 1, with ties
    broken by ascending ``vec_id``. Shorter vectors are zero-padded. Duplicate ids are merged,
    keeping the best score. If either input is empty, so is the result. Scores are exact for vectors
    of any size. The search fails only if a returned score reaches the int64 limits.

    Region centres and each query's initial k-th score come from a sample of at most ``sample_rows``
    data rows. Every row is indexed, so the sample affects only pruning efficiency.
    """
    num_rows = data.count()
    if not num_rows:
        return empty_frame(
            data.sparkSession, "query_id long, rank int, vec_id long, score long"
        )
    vector = col("vector").cast("array<double>")
    queries, data = (df.select("vec_id", vector) for df in (queries, data))
    fraction = min((sample_rows + _EXTRA_SAMPLES) / num_rows, 1.0)
    sample = data.sample(fraction, seed=0).limit(sample_rows).toArrow()
    num_regions = min(math.ceil(num_rows / block_rows), _MAX_REGIONS)
    regions = Regions(
        sample["vec_id"].to_numpy(),
        _to_matrix(sample["vector"]),
        num_regions,
        leaf_size,
    )

    candidates = map_groups(
        _build_search_cells(queries, data, regions, k, block_rows),
        _CELL_KEYS,
        partial(_search_cell, k=k, leaf_size=leaf_size),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    message = "The score of vector %d for query %d does not fit a long"
    overflow = raise_error(format_string(message, "vec_id", "query_id"))
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
        .withColumn(
            "score", when(F.abs("score") < INT64_MAX, col("score")).otherwise(overflow)
        )
    )


def _build_search_cells(
    queries: DataFrame, data: DataFrame, regions: Regions, k: int, block_rows: int
) -> DataFrame:
    """Co-locate each data block with every query block routed to the same region."""
    assign = partial(_assign_regions, regions=regions)
    base_schema = "vec_id long, vector array<double>"
    assigned_data = checkpoint_to_storage(
        map_slices(data, assign, f"{base_schema}, region int, distance double"),
        "vectors",
    )
    radii, data_counts = _aggregate_by_region(
        assigned_data, regions, F.max("distance"), count("*")
    )

    route = partial(_route_queries, regions=regions, radii=radii, k=k)
    routed_queries = checkpoint_to_storage(
        map_slices(queries, route, f"{base_schema}, regions array<int>"), "queries"
    )
    region_queries = routed_queries.withColumn("region", explode("regions"))
    (query_counts,) = _aggregate_by_region(region_queries, regions, count("*"))

    query_blocks, data_blocks = (
        np.ceil(n / block_rows).astype(int) for n in (query_counts, data_counts)
    )
    cell_counts = query_blocks * data_blocks
    query_rows = region_queries.where(_lookup_by_region(cell_counts) > 0).select(
        _block_id(query_blocks).alias("query_block"),
        _explode_block_ids(data_blocks).alias("data_block"),
        *["region", "vec_id", "vector", lit(True).alias("is_query")],
    )
    data_rows = assigned_data.where(_lookup_by_region(cell_counts) > 0).select(
        _explode_block_ids(query_blocks).alias("query_block"),
        _block_id(data_blocks).alias("data_block"),
        *["region", "vec_id", "vector", lit(False).alias("is_query")],
    )
    # Cells are small but CPU-heavy, so set the partition count to stop AQE coalescing them by size.
    return query_rows.unionByName(data_rows).repartition(
        int(cell_counts.sum().clip(1, _MAX_TASKS)), *_CELL_KEYS
    )


def _assign_regions(batch: pa.RecordBatch, regions: Regions) -> Columns:
    region_ids, distances = regions.nearest(_to_matrix(batch["vector"]))
    return dict(
        zip(batch.column_names, batch.columns), region=region_ids, distance=distances
    )


def _route_queries(
    batch: pa.RecordBatch, regions: Regions, radii: np.ndarray, k: int
) -> Columns:
    region_mask = regions.in_reach(
        batch["vec_id"].to_numpy(), _to_matrix(batch["vector"]), radii, k
    )
    region_ids = to_list_array(
        np.int32(np.nonzero(region_mask)[1]),
        lengths_to_offsets(region_mask.sum(axis=1)),
    )
    return dict(zip(batch.column_names, batch.columns), regions=region_ids)


def _aggregate_by_region(
    rows: DataFrame, regions: Regions, *aggregates: Column
) -> np.ndarray:
    """Collect each aggregate's value per region, using 0 for empty regions."""
    result = np.zeros((len(regions.centres), len(aggregates)))
    for region, *values in rows.groupBy("region").agg(*aggregates).collect():
        result[region] = values
    return result.T


def _lookup_by_region(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "array<long>")[col("region")]


def _block_id(block_counts: np.ndarray) -> Column:
    return pmod(xxhash64("vec_id", "vector"), _lookup_by_region(block_counts))


def _explode_block_ids(block_counts: np.ndarray) -> Column:
    return explode(sequence(lit(0), _lookup_by_region(block_counts) - 1))


def _search_cell(cell: pa.Table, k: int, leaf_size: int) -> Columns:
    is_query = cell["is_query"].to_numpy()
    if is_query.all() or not is_query.any():
        return {"query_id": [], "vec_id": [], "score": []}
    rows = np.column_stack(
        [cell["vec_id"].to_numpy(), _to_matrix(cell["vector"]).view(np.int64)]
    )
    query_rows, data_rows = (
        np.unique(side, axis=0) for side in (rows[is_query], rows[~is_query])
    )
    query_tree, data_tree = (
        CoverTree(s[:, 0], s[:, 1:].view(float), leaf_size)
        for s in (query_rows, data_rows)
    )
    # Vectors with duplicate ids can push other ids out of the top k, so over-fetch to compensate.
    effective_k = k + len(data_rows) - pc.count_distinct(data_rows[:, 0]).as_py()
    search = DualTreeSearch(query_tree, data_tree, effective_k)
    has_match = search.scores != NO_SCORE
    return {
        "query_id": query_tree.ids[np.nonzero(has_match)[0]],
        "vec_id": search.matches[has_match],
        "score": search.scores[has_match],
    }


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max()))
    row_indices = offsets_to_parent_indices(offsets)
    matrix[row_indices, np.arange(len(values)) - offsets[row_indices]] = (
        values.to_numpy()
    )
    return matrix
