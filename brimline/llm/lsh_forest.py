"""MinHash LSH forest (Bawa et al., 2005) that shortens its prefixes to reach a target recall.

Each tree assigns a set a signature of MinHash digits. Sorted, a tree's signatures form an implicit
prefix trie: the sets under a node are consecutive rows with the same prefix. The search starts with
full signatures and drops one digit from one tree per step. It stops at the first step where both
the theoretical recall and the recall measured on the corpus reach the target.

Recall is measured with one probe per set: a subset whose similarity to the set is at the
threshold, which makes it the least similar match that must still be found.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, substring

from brimline.llm.arrays import lengths_to_offsets, splitmix64

_DIGIT_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class LSHForest:
    """LSH forest tuned to find pairs at ``threshold`` similarity with probability ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    digits: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if self.expected_recall([1] * self.trees) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall}"
            )

    def label(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-empty set's signatures, by tree, and the step that matches its probe."""
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        offsets = lengths_to_offsets(sizes)
        probe_sizes = np.ceil(sizes * self.threshold - 1e-9).astype(np.int64)
        # The probe is a prefix of the sorted set. The sort order depends on each hash's high bits
        # and MinHash on its low bits, so the prefix is effectively a random subset.
        boundaries = np.column_stack([offsets[:-1], offsets[:-1] + probe_sizes]).ravel()
        boundaries = np.append(boundaries, offsets[-1])
        hashes = np.concatenate([*sets, np.zeros(1, np.uint64)]).astype(np.uint32)
        factors = splitmix64(np.arange(self.trees * self.digits)).astype(np.uint32) | 1
        minhashes = np.stack(
            [np.minimum.reduceat(hashes * factor, boundaries) for factor in factors]
        ).T
        probe = minhashes[0:-1:2]
        remainder = minhashes[1::2]
        signatures = np.where(
            (probe_sizes < sizes)[:, None], np.minimum(probe, remainder), probe
        )

        digit_matches = (probe == signatures).reshape(
            len(sets), self.trees, self.digits
        )
        prefix_lengths = np.logical_and.accumulate(digit_matches, axis=2).sum(axis=2)
        steps = (self.digits - prefix_lengths - 1) * self.trees + np.arange(
            1, self.trees + 1
        )
        return signatures.astype(_DIGIT_DTYPE), np.maximum(steps.min(axis=1), 0)

    def depths(self, step: int) -> list[int]:
        """Return the prefix length of each tree after ``step`` search steps."""
        levels, extra_steps = divmod(step, self.trees)
        return [
            self.digits - levels - (tree < extra_steps) for tree in range(self.trees)
        ]

    def expected_recall(self, depths: list[int]) -> float:
        return 1 - math.prod(1 - self.threshold**depth for depth in depths)

    def ascend(self, probes_by_step: Mapping[int, int]) -> list[int]:
        """Return the largest depths that reach the target recall, given probe counts per step."""
        num_required = self.recall * sum(probes_by_step.values())
        num_found = 0
        for step in range((self.digits - 1) * self.trees):
            num_found += probes_by_step.get(step, 0)
            if (
                num_found >= num_required
                and self.expected_recall(self.depths(step)) >= self.recall
            ):
                return self.depths(step)
        return [1] * self.trees

    def prefixes(self, signature_col: str, depths: list[int]) -> Column:
        """Return one bucket key per tree: the tree index followed by the signature prefix."""
        bytes_per_tree = self.digits * _DIGIT_DTYPE.itemsize
        return array(
            *[
                concat(
                    lit(tree.to_bytes(2, "big")),
                    substring(
                        signature_col,
                        tree * bytes_per_tree + 1,
                        depth * _DIGIT_DTYPE.itemsize,
                    ),
                )
                for tree, depth in enumerate(depths)
            ]
        )
