"""Array representation of gradient-boosted trees for vectorized batch inference."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a split or a leaf in MLlib's model debug string, which lists the nodes in pre-order.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, stored in pre-order.

    A leaf's child indices point to itself, and its ``amount`` is its weighted prediction.
    """

    inputs: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    amount: np.ndarray

    @classmethod
    def of(cls, model: GBTRegressionModel) -> Forest:
        matches = _NODE_PATTERN.finditer(model.toDebugString)
        nodes = []

        def parse_node(weight: float) -> int:
            index = len(nodes)
            feature, threshold, prediction = next(matches).groups()
            nodes.append((0, 0.0, index, index, weight * float(prediction or 0)))
            if prediction is None:
                nodes[index] = (
                    int(feature),
                    float(threshold),
                    parse_node(weight),
                    parse_node(weight),
                    0.0,
                )
            return index

        roots = np.array([parse_node(weight) for weight in model.treeWeights])
        return cls(model.numFeatures, roots, *map(np.array, zip(*nodes)))

    def prediction(self, features: Column) -> Column:
        """Return the weighted sum of the tree predictions for a feature array column."""

        @arrow_udf("double")
        def predict(batch: pa.Array) -> pa.Array:
            return pa.array(
                sum(
                    self.amount[tree_slice].take(indices)
                    for tree_slice, indices in self.leaves(batch)
                )
            )

        return predict(features)

    def leaves(self, batch: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each tree's node slice and every row's leaf index within that slice.

        Trees share most of their thresholds, so each feature-threshold comparison is cached.
        """
        columns = batch.flatten().to_numpy().reshape(-1, self.inputs).T.copy()
        fields = (self.feature, self.threshold, self.left, self.right)
        nodes = list(zip(*(field.tolist() for field in fields)))

        @cache
        def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] > threshold).view(np.uint8)

        for root, end in pairwise([*self.roots.tolist(), len(nodes)]):
            node_offsets = np.arange(end - root, dtype=np.min_scalar_type(end - root))
            stack = []
            for node in reversed(range(root, end)):
                feature, threshold, left, right = nodes[node]
                if left == right:
                    stack.append(node_offsets[node - root])
                else:
                    left_leaf, right_leaf = stack.pop(), stack.pop()
                    stack.append(
                        left_leaf
                        + exceeds_threshold(feature, threshold)
                        * (right_leaf - left_leaf)
                    )
            yield slice(root, end), np.broadcast_to(stack.pop(), len(batch))
