"""Exact Jaccard comparisons of a bounded number of texts within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from brimline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    count_values,
)
from brimline.llm.runtime import Columns, slice_batches
from brimline.llm.shingles import shingle_sets

_SHINGLES_PER_PRODUCT = 2048


def core_members(
    batch: pa.RecordBatch, threshold: float, shingle_words: int
) -> Columns:
    """Return the texts close enough to their group's centroid to guarantee they are all linked.

    The centroid is the set of shingles found in a majority of the group's ``samples``. Jaccard
    distance is a metric, so two texts within half the maximum distance of the centroid are within
    the maximum distance of each other.
    """
    centroids, is_core = {}, []
    for i, shingles in enumerate(shingle_sets(batch["text"], shingle_words)):
        leader = batch["leader"][i].as_py()
        if leader not in centroids:
            samples = shingle_sets(batch["samples"][i].values, shingle_words)
            sample_shingles, counts = count_values(np.concatenate(samples))
            centroids[leader] = sample_shingles[2 * counts > len(samples)]
        overlap = len(np.intersect1d(shingles, centroids[leader], assume_unique=True))
        is_core.append(
            overlap / (len(shingles) + len(centroids[leader]) - overlap)
            > (1 + threshold) / 2
        )
    return {"text_no": batch["text_no"].filter(is_core)}


def verify_tile(tile: pa.Table, threshold: float, shingle_words: int) -> Columns:
    """Compare all pairs of texts across a tile's two blocks, or within its single block."""
    tile = tile.sort_by("text_no")
    block_ids, text_ids, copy_counts = (
        tile[name].to_numpy() for name in ("block", "text_no", "copies")
    )
    left_rows = np.flatnonzero(block_ids == tile["low_block"][0].as_py())
    right_rows = np.flatnonzero(block_ids == tile["high_block"][0].as_py())
    if not len(left_rows) or not len(right_rows):
        return {"text_no": [], "root": [], "links": []}
    text_shingles = [
        shingles
        for batch in slice_batches(tile.combine_chunks().to_batches())
        for shingles in shingle_sets(batch["text"], shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in text_shingles])
    overlaps = _compute_intersection_sizes(text_shingles, left_rows, right_rows)
    is_similar = (
        overlaps / (sizes[left_rows, None] + sizes[right_rows] - overlaps) >= threshold
    )

    adjacency = np.zeros((len(text_shingles), len(text_shingles)), bool)
    adjacency[np.ix_(left_rows, right_rows)] = is_similar
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    link_counts = adjacency @ copy_counts
    has_links = link_counts > 0
    return {
        "text_no": text_ids[has_links],
        "root": text_ids[_find_component_roots(adjacency)][has_links],
        "links": link_counts[has_links],
    }


def _compute_intersection_sizes(
    text_shingles: list[np.ndarray], left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices of shared shingles."""
    all_shingles = np.concatenate(text_shingles)
    sort_order = np.argsort(all_shingles)
    row_indices = offsets_to_parent_indices(
        lengths_to_offsets(np.array([len(shingles) for shingles in text_shingles]))
    )[sort_order]
    equals_next = np.diff(all_shingles[sort_order]) == 0
    is_first = np.concatenate([[True], ~equals_next])
    is_shared = ~is_first | np.append(equals_next, False)
    row_indices = row_indices[is_shared]
    col_indices = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(left_rows), len(right_rows)))
    num_cols = int(is_first[is_shared].sum())
    for start in range(0, num_cols, _SHINGLES_PER_PRODUCT):
        stop = min(start + _SHINGLES_PER_PRODUCT, num_cols)
        chunk = slice(*np.searchsorted(col_indices, [start, stop]))
        incidence = np.zeros((len(text_shingles), stop - start), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlaps += incidence[left_rows] @ incidence[right_rows].T
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """For each row of an adjacency matrix, return the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = np.array([start] if roots[start] < 0 else [], int)
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
