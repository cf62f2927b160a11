"""Cover trees and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import numpy as np

from brimline.llm.arrays import lengths_to_offsets, concat_ranges

# The covering scale of a node's children is the node's radius divided by this base.
_BASE = 1.3
# Relative tolerance added to floating-point bounds so that rounding never prunes a match.
_EPSILON = 1e-9
_SCORES_PER_BATCH = 1 << 18
NO_SCORE = np.iinfo(np.int64).min
# Scores are clamped to +/- this value, which preserves their rank relative to in-range scores.
INT64_MAX = np.iinfo(np.int64).max


class CoverTree:
    """A cover tree over integer vectors, stored in flat arrays with the root at index 0.

    Every centre is one of the points and is also the centre of its node's first child. Sibling
    centres are farther apart than their scale, and each point lies within that scale of its
    assigned centre. A node is a leaf if it has at most ``leaf_size`` points or all its points are
    identical. A node's radius is the exact distance to its farthest descendant point.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.points = vectors[id_order].astype(float)
        self.order = np.arange(len(ids))
        nodes, node_stats = [(0, 0, len(ids))], []
        for centre, start, size in nodes:
            members = self.order[start : start + size]
            distances = np.linalg.norm(
                self.points[members] - self.points[centre], axis=1
            )
            first_child = len(nodes)
            if size > leaf_size and distances.max() > 0:
                centres, assignments = _select_child_centres(
                    self.points[members], distances
                )
                sizes = np.bincount(assignments)
                starts = start + lengths_to_offsets(sizes)[:-1]
                nodes += zip([centre, *members[centres]], starts, sizes)
                self.order[start : start + size] = members[
                    np.argsort(assignments, kind="stable")
                ]
            node_stats.append((distances.max(), first_child, len(nodes) - first_child))
        self.centre, self.start, self.size = map(np.array, zip(*nodes))
        self.radius, self.first_child, self.child_count = map(
            np.array, zip(*node_stats)
        )
        self.norm = np.linalg.norm(self.points[self.centre], axis=1)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points under the given nodes, sorted by id."""
        return np.sort(self.order[concat_ranges(self.start[nodes], self.size[nodes])])

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])


def _select_child_centres(
    points: np.ndarray, distances: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Select centres by farthest-first traversal until all points are covered at the next scale.

    Returns the new centres and each point's nearest centre, where 0 is the parent's centre.
    """
    scale = distances.max() / _BASE
    centres = []
    assignments = np.zeros(len(points), int)
    while distances.max() > scale:
        centres.append(int(distances.argmax()))
        deltas = points - points[centres[-1]]
        new_distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        assignments[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
    return centres, assignments


class DualTreeSearch:
    """Finds the top ``k`` data points per query by inner product, breaking ties by smaller id.

    A (query node, data node) pair is pruned when its upper bound is below the lowest k-th score
    in the query node. A query never matches a data point with the same id. Unfilled result slots
    keep ``NO_SCORE``.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.matches = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0
        self._most_excluded = np.unique(data.ids, return_counts=True)[1].max()
        max_abs_score = (queries.norm[0] + queries.radius[0]) * (
            data.norm[0] + data.radius[0]
        )
        self._doubles_are_exact = max_abs_score < 2**53
        self._slack = _EPSILON * max_abs_score
        stack = [(0, np.array([0]))]
        while stack:
            node, frontier = stack.pop()
            frontier = self._descend(node, frontier)
            if queries.child_count[node]:
                stack += [
                    (child, frontier) for child in queries.children(np.array([node]))
                ]
            else:
                self._score_leaves(node, frontier)

    def _descend(self, node: int, frontier: np.ndarray) -> np.ndarray:
        """Prune the frontier and expand data nodes whose radius is at least the query node's.

        For a query leaf, all remaining data nodes are expanded down to their leaves.
        """
        queries, data = self._queries, self._data
        min_radius = queries.radius[node] if queries.child_count[node] else 0
        while True:
            frontier = frontier[
                self._ceilings(node, frontier) >= self._floor(node, frontier)
            ]
            to_expand = (data.child_count[frontier] > 0) & (
                data.radius[frontier] >= min_radius
            )
            if not to_expand.any():
                return frontier
            frontier = np.concatenate(
                [frontier[~to_expand], data.children(frontier[to_expand])]
            )

    def _centre_scores(self, node: int, frontier: np.ndarray) -> np.ndarray:
        centres = self._data.points[self._data.centre[frontier]]
        return centres @ self._queries.points[self._queries.centre[node]]

    def _ceilings(self, node: int, frontier: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score between the query node and each data node."""
        query_radius = self._queries.radius[node]
        query_norm = self._queries.norm[node]
        data_radius = self._data.radius[frontier]
        data_norm = self._data.norm[frontier]
        margin = (
            query_radius * data_norm
            + data_radius * query_norm
            + query_radius * data_radius
        )
        return self._centre_scores(node, frontier) + margin + self._slack

    def _floor(self, node: int, frontier: np.ndarray) -> float:
        """Return a lower bound on the k-th score of the node's queries, using only data centres."""
        min_centres = self._k + self._most_excluded
        if len(frontier) < min_centres:
            return -np.inf
        margin = self._queries.radius[node] * self._data.norm[frontier]
        return np.partition(self._centre_scores(node, frontier) - margin, -min_centres)[
            -min_centres
        ]

    def _score_leaves(self, node: int, leaves: np.ndarray) -> None:
        """Score leaves by descending upper bound so the lowest k-th score can prune the rest."""
        query_indices = self._queries.members(np.array([node]))
        bounds = self._ceilings(node, leaves)
        best_first = np.argsort(-bounds)
        leaves = leaves[best_first]
        bounds = bounds[best_first]
        batch_size = max(_SCORES_PER_BATCH // len(query_indices), 1)
        limit = 4
        while len(leaves):
            candidates = self._data.members(leaves[:limit])
            for start in range(0, len(candidates), batch_size):
                self._score(query_indices, candidates[start : start + batch_size])
            keep_mask = bounds[limit:] >= self.scores[query_indices, -1].min()
            leaves = leaves[limit:][keep_mask]
            bounds = bounds[limit:][keep_mask]
            limit = 8 * limit

    def _score(self, query_indices: np.ndarray, candidates: np.ndarray) -> None:
        queries, data = self._queries, self._data
        if self._doubles_are_exact:
            scores = (queries.points[query_indices] @ data.points[candidates].T).astype(
                np.int64
            )
        else:
            scores = _compute_overflow_safe_scores(
                queries.points[query_indices], data.points[candidates]
            )
        self.scored_pairs += scores.size
        scores[queries.ids[query_indices, None] == data.ids[candidates]] = NO_SCORE

        rows = np.arange(len(query_indices))
        best_scores = [self.scores[query_indices]]
        best_ids = [self.matches[query_indices]]
        for _ in range(min(self._k, len(candidates))):
            best = scores.argmax(axis=1)
            best_scores.append(scores[rows, best])
            best_ids.append(data.ids[candidates[best]])
            scores[rows, best] = NO_SCORE
        all_scores = np.column_stack(best_scores)
        all_ids = np.column_stack(best_ids)
        top_k = np.lexsort((all_ids, ~all_scores))[:, : self._k]
        self.scores[query_indices] = np.take_along_axis(all_scores, top_k, axis=1)
        self.matches[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)


def _compute_overflow_safe_scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute int64 inner products, using clamped Python integers for pairs that may overflow."""
    left, right = (
        np.int64(matrix.clip(-(2.0**62), 2.0**62)) for matrix in (queries, data)
    )
    scores = left @ right.T
    for row, column in np.argwhere(np.abs(queries) @ np.abs(data).T >= 2.0**62):
        exact_score = sum(int(a) * int(b) for a, b in zip(queries[row], data[column]))
        scores[row, column] = max(-INT64_MAX, min(exact_score, INT64_MAX))
    return scores


class Regions:
    """The top level of a cover tree, built from a sample to partition data too large for one task.

    Up to ``max_regions`` centres are selected from the sample by farthest-first traversal.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, max_regions: int, leaf_size: int
    ) -> None:
        ids, first_indices = np.unique(ids, return_index=True)
        self._sample = CoverTree(ids, vectors[first_indices], leaf_size)
        self._leaf_size = leaf_size
        points, selected = self._sample.points, []
        distances = np.full(len(points), np.inf)
        while len(selected) < max_regions and distances.max() > 0:
            selected.append(distances.argmax())
            distances = np.minimum(
                distances, np.linalg.norm(points - points[selected[-1]], axis=1)
            )
        self.centres = points[selected]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest region and its distance to that region's centre."""
        dim = max(vectors.shape[1], self.centres.shape[1])
        points, centres = (
            _pad_or_truncate(matrix, dim) for matrix in (vectors, self.centres)
        )
        regions = (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        return regions, np.linalg.norm(points - centres[regions], axis=1)

    def in_reach(
        self, ids: np.ndarray, queries: np.ndarray, radii: np.ndarray, k: int
    ) -> np.ndarray:
        """Flag the (query, region) pairs whose upper bound is at least the sample's k-th score."""
        resized = _pad_or_truncate(queries, self.centres.shape[1])
        search = DualTreeSearch(
            CoverTree(ids, resized, self._leaf_size), self._sample, k
        )
        lower_bounds = np.empty((len(ids), 1))
        lower_bounds[np.argsort(ids, kind="stable")] = search.scores[:, -1:]
        padded_radii = radii + _EPSILON * (np.linalg.norm(self.centres, axis=1) + radii)
        return (
            resized @ self.centres.T
            + np.outer(np.linalg.norm(queries, axis=1), padded_radii)
            >= lower_bounds
        )


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad the vectors to ``dim`` dimensions."""
    return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])
