"""Per-task distance computations for spatial search, run on blocks of nearby query points.

Points are arrays with one row per axis. Distances to boxes and to points are rounded identically,
so a box's distance bounds hold exactly for its points, even in floating point.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POINTS_PER_BLOCK = 64
_SITES_PER_BOX = 24


@dataclass(frozen=True)
class BoundingBoxes:
    """Axis-aligned bounding boxes, stored as their minimum and maximum corners."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def around(cls, groups: np.ndarray) -> BoundingBoxes:
        """Build a bounding box for each group of points, indexed by (axis, group, point)."""
        return cls(groups.min(axis=2), groups.max(axis=2))

    def take(self, indices: np.ndarray) -> BoundingBoxes:
        return BoundingBoxes(self.low[:, indices], self.high[:, indices])

    def span(self, other: BoundingBoxes) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum distance to each box, with one row per ``other`` box."""
        gap_below = self.low[:, None] - other.high[..., None]
        gap_above = other.low[..., None] - self.high[:, None]
        gaps = np.maximum(np.maximum(gap_below, gap_above), 0.0)
        return _euclidean_norm(gaps), _euclidean_norm(np.minimum(gap_below, gap_above))

    def near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each block's point indices, candidate boxes within ``radii``, and distance bounds."""
        for rows, min_dist, _ in self.by_block(points):
            candidates = np.flatnonzero(min_dist <= radii[rows].max())
            yield rows, candidates, *self.take(candidates).span(
                BoundingBoxes(points[:, rows], points[:, rows])
            )

    def closest(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the nearest box for each point, by minimum distance."""
        box_indices = np.zeros(points.shape[1], np.int32)
        for rows, min_dist, max_dist in self.by_block(points):
            candidates = np.flatnonzero(min_dist <= max_dist.min())
            distances, _ = self.take(candidates).span(
                BoundingBoxes(points[:, rows], points[:, rows])
            )
            box_indices[rows] = candidates[distances.argmin(axis=1)]
        return box_indices

    def by_block(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the indices of each block of nearby points, and its distance bounds to all boxes."""
        num_points = points.shape[1]
        if not num_points:
            return
        blocks = partition_points(points, _POINTS_PER_BLOCK)
        block_boxes = BoundingBoxes.around(points[:, blocks % num_points])
        for block_index, rows in enumerate(blocks):
            min_dist, max_dist = self.span(block_boxes.take([block_index]))
            yield rows[rows < num_points], min_dist[0], max_dist[0]


def partition_points(points: np.ndarray, max_size: float) -> np.ndarray:
    """Partition point indices into compact, equal-sized groups of up to about ``max_size``, one per row.

    Groups are padded with out-of-range indices, which wrap around to the first points.
    """
    num_points = points.shape[1]
    depth = max(math.ceil(math.log2(num_points / max_size)), 0)
    groups = np.arange(math.ceil(num_points / 2**depth) * 2**depth)[None]
    for _ in range(depth):
        coords = points.take(groups % num_points, axis=1)
        widest_axis_coords = coords[
            np.ptp(coords, axis=2).argmax(axis=0), np.arange(len(groups))
        ]
        order = widest_axis_coords.argpartition(groups.shape[1] // 2, axis=1)
        groups = np.take_along_axis(groups, order, axis=1).reshape(2 * len(groups), -1)
    return groups


def sum_within(
    points: np.ndarray, sites: np.ndarray, weights: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """For each point, sum each column of ``weights`` over the sites within that column's radius."""
    groups, grouped_sites, boxes = _group_into_boxes(sites)
    weights = np.vstack([weights, np.zeros((groups.size - len(weights), len(radii)))])[
        groups
    ]
    box_totals = weights.sum(axis=1)
    sums = np.zeros((points.shape[1], len(radii)))
    radius_masks = [(radius, radii == radius) for radius in np.unique(radii)]
    for rows, min_dist, max_dist in boxes.by_block(points):
        for radius, column_mask in radius_masks:
            boundary_boxes = np.flatnonzero((min_dist <= radius) & (max_dist > radius))
            in_radius = (
                _distances(points[:, rows], grouped_sites[:, boundary_boxes]) <= radius
            )
            block_sums = (
                in_radius @ weights[boundary_boxes].reshape(-1, len(radii))
                + (max_dist <= radius) @ box_totals
            )
            sums[rows] += block_sums * column_mask
    return sums


def nearest(
    points: np.ndarray, sites: np.ndarray, *, skip_own: bool = False
) -> np.ndarray:
    """Return each point's distance to the nearest site. ``skip_own`` excludes sites at distance 0."""
    _, grouped_sites, boxes = _group_into_boxes(sites)
    nearest_dist = np.full(points.shape[1], np.inf)

    def update_nearest(rows: np.ndarray, box_mask: np.ndarray) -> None:
        distances = _distances(points[:, rows], grouped_sites[:, box_mask])
        if skip_own:
            distances[distances == 0] = np.inf
        nearest_dist[rows] = np.minimum(
            nearest_dist[rows], distances.min(axis=1, initial=np.inf)
        )

    for rows, min_dist, _ in boxes.by_block(points):
        is_closest = min_dist == min_dist.min()
        update_nearest(rows, is_closest)
        update_nearest(rows, ~is_closest & (min_dist < nearest_dist[rows].max()))
    return nearest_dist


def _group_into_boxes(
    sites: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, BoundingBoxes]:
    groups = partition_points(sites, _SITES_PER_BOX)
    grouped_sites = sites.take(groups % sites.shape[1], axis=1)
    return groups, grouped_sites, BoundingBoxes.around(grouped_sites)


def _distances(points: np.ndarray, grouped_sites: np.ndarray) -> np.ndarray:
    return _euclidean_norm(
        np.subtract.outer(point_coords, site_coords.ravel())
        for point_coords, site_coords in zip(points, grouped_sites)
    )


def _euclidean_norm(components: Iterable[np.ndarray]) -> np.ndarray:
    """Compute Euclidean norms from per-axis vector components. Overwrites the input arrays."""
    squares = (np.square(component, out=component) for component in components)
    total = next(squares)
    for square in squares:
        total += square
    return np.sqrt(total, out=total)
