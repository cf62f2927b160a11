"""The pigeonring principle (Qin and Xiao, 2018) for the Hamming distance of 64-bit fingerprints.

The bits are split into segments arranged in a ring. If two fingerprints are within the distance,
there is a start segment from which every chain of consecutive segments differs by at most its
proportional share of that distance. Most segments of such a *viable* chain are equal, so the
possible sets of equal segments serve as blocking keys, and the bit budgets of longer chains prune
the resulting candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, combinations, count, pairwise

import numpy as np

BITS = 64
# Key chains are extended until the expected bucket size for unrelated fingerprints is at most this.
_BUCKET_SIZE = 32


@dataclass(frozen=True)
class PigeonRing:
    """Pigeonring filter for matching fingerprints that differ in at most ``distance`` bits."""

    distance: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.segments <= BITS:
            raise ValueError(f"The distance must be from 0 to {(BITS - 1) // 2}")

    @property
    def segments(self) -> int:
        return 2 * self.distance + 1

    def budget(self, length: int) -> int:
        """Return how many bits may differ in the first ``length`` segments of a viable chain."""
        return length * self.distance // self.segments

    def keyed_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length with keys selective enough for ``num_fingerprints``."""
        for length in range(1, self.segments):
            key_bits = (length - self.budget(length)) * BITS / self.segments
            if length > 1 and num_fingerprints <= _BUCKET_SIZE * 2**key_bits:
                return length
        return self.segments

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return the start segment and the mask of equal bits for each viable chain pattern."""
        patterns = [
            mismatches
            for mismatches in combinations(range(length), self.budget(length))
            if all(
                rank <= self.budget(i + 1) for rank, i in enumerate(mismatches, start=1)
            )
        ]
        return [
            (
                start,
                sum(
                    m
                    for i, m in enumerate(self._masks(start)[:length])
                    if i not in mismatches
                ),
            )
            for start in range(self.segments)
            for mismatches in patterns
        ]

    def viable(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return indices of the bit differences whose chains from ``starts`` stay within budget."""
        chain_masks = np.array(
            [list(accumulate(self._masks(s))) for s in range(self.segments)], "u8"
        )
        candidates = np.arange(len(differences))
        for length in range(1, self.segments):
            if self.budget(length) < self.budget(length + 1):
                distances = np.bitwise_count(
                    differences[candidates]
                    & chain_masks[starts[candidates], length - 1]
                )
                candidates = candidates[distances <= self.budget(length)]
        return candidates

    def spanning_links(
        self, cells: np.ndarray, starts: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a spanning forest of the matches within each cell, with fewer edges than rows.

        Rows must be sorted by cell. Each row is compared with the later rows of its cell, one
        offset at a time.
        """
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        rows = np.arange(len(cells))
        cell_ends = np.searchsorted(cells, cells, side="right")
        for offset in count(1):
            rows = rows[rows + offset < cell_ends[rows]]
            if not len(rows):
                break
            differences = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            candidates = self.viable(differences, starts[rows])
            matched_rows = rows[
                candidates[np.bitwise_count(differences[candidates]) <= self.distance]
            ]
            roots = _merge_components(
                roots, node_indices[matched_rows], node_indices[matched_rows + offset]
            )
        has_parent = roots != np.arange(len(nodes))
        return nodes[has_parent], nodes[roots[has_parent]]

    def _masks(self, start: int) -> list[int]:
        """Return the bitmask of each segment, in ring order from ``start``."""
        boundaries = [BITS * i // self.segments for i in range(self.segments + 1)]
        masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        return masks[start:] + masks[:start]


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the union-find root of each node after adding the edges from ``src`` to ``dst``."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots
