"""Test that scoring evaluates each (feature, threshold) split once across all trees."""

import numpy as np
import pyarrow as pa

from brimline.operators.forest import Forest


class ThresholdSpy:
    """Test spy that acts as a threshold of 0.5 and counts column comparisons."""

    __array_ufunc__ = None
    comparisons = 0

    def __lt__(self, column):
        self.comparisons += 1
        return column > 0.5


def test_threshold_comparisons_are_shared_across_trees():
    threshold = ThresholdSpy()
    # Each node is (feature index, threshold, left child, right child, value).
    # The nodes form an unbalanced tree, a single-leaf tree and a decision stump.
    nodes = [
        *[(0, threshold, 1, 4, 0), (1, threshold, 2, 3, 0)],
        *[(0, 0, 2, 2, 1), (0, 0, 3, 3, 2), (0, 0, 4, 4, 3)],
        (0, 0, 5, 5, 10),
        *[(1, threshold, 7, 8, 0), (0, 0, 7, 7, 100), (0, 0, 8, 8, 200)],
    ]
    forest = Forest(2, np.array([0, 5, 6]), *map(np.array, zip(*nodes)))
    features = pa.array([[0.0, 0.5], [0.5, 1.0], [1.0, 0.0], [1.0, 1.0]])
    scores = sum(
        forest.amount[tree_nodes].take(leaf_indices)
        for tree_nodes, leaf_indices in forest.leaves(features)
    )
    assert scores.tolist() == [111, 212, 113, 213]
    assert threshold.comparisons == 2
