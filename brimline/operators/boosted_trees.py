"""Histogram-based gradient-boosted regression trees. Each pass aggregates over all rows.

A pass adds one level to a tree, and passes dominate training time. Trees with small step sizes are
therefore pipelined: a tree starts while the previous few are still growing their lower levels, and
they all share one pass. As a result, its upper splits do not account for those trees' predictions.
Its last splits and its leaves are fitted to the exact residuals of all earlier trees.

Step sizes follow MLlib: the first tree has weight 1, and later ones fit the gradient of the squared
error, which is twice the residual. The result is an MLlib model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append

from brimline.operators.blocks import as_blocks, kept, sum_over_blocks
from brimline.operators.tree_model import Node, build_gbt_model

# Pickle this module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each feature gets 32 equal-frequency bins, with the top bin subdivided to resolve the upper tail.
_BIN_QUANTILES = np.append(np.arange(1, 32) / 32, 1 - 0.5 ** np.array([6, 7, 9, 12]))
_SKETCH_POINTS = 16_384
# Sentinel split bin for a node that is not split: all its rows go left.
_NO_SPLIT = 255
# Maximum total step size of unfinished trees, as a fraction of the residual.
_MAX_PENDING_STEP_SUM = 0.65
# Maximum number of node combinations for trees that share a joint histogram.
_MAX_JOINT_NODES = 256
# Maximum number of bin combinations for features that share a scan over the rows.
_MAX_JOINT_BINS = 32
# Finished trees are re-evaluated in each pass until this many are applied to the cached residuals.
_TREES_PER_REFRESH = 12
# Relative tolerance within which a difference between means is treated as rounding error.
_NOISE_TOLERANCE = 1e-6

# The feature index and the last bin that goes left, for each node of each level.
Splits = list[tuple[np.ndarray, np.ndarray]]
# Bin indices by feature and row, and the residual of each row.
BinnedBlock = tuple[np.ndarray, np.ndarray]


def fit_boosted_trees(
    rows: DataFrame,
    inputs: Column,
    target: Column,
    *,
    trees: int,
    depth: int,
    learning_rate: float,
    input_share: float,
    seed: int,
) -> GBTRegressionModel:
    """Fit ``target`` on the feature array ``inputs``. Values must be finite and ``rows`` non-empty.

    Each split samples ``input_share`` of the features. Deterministic for the same partition layout.
    """
    if trees < 1 or depth < 0 or not (0 < learning_rate <= 1 and 0 < input_share <= 1):
        raise ValueError(
            "Boosting needs a tree, a depth from 0, and shares above 0 and up to 1"
        )
    step_sizes = [1.0] + [2 * learning_rate] * (trees - 1)
    with kept(as_blocks(rows, array_append(inputs, target.cast("double")))) as blocks:
        values, weights = _sketch_quantiles(blocks)
        cuts = [_bin_thresholds(column, weights) for column in values[:-1]]
        # Scale targets to about 1, so that histograms can be transferred in single precision.
        target_scale = 2.0 ** (math.frexp(np.abs(values[-1]).max())[1] - 1)
        widths = [len(edges) + 1 for edges in cuts]
        selector = _SplitSelector(
            widths, math.ceil(input_share * len(cuts)), np.random.default_rng(seed)
        )
        fitted_trees = _grow_trees(
            blocks.map(partial(_bin_block, cuts, target_scale)),
            step_sizes,
            depth,
            selector,
        )
    return build_gbt_model(
        rows.sparkSession,
        [tree.node(cuts, target_scale) for tree in fitted_trees],
        step_sizes,
        len(cuts),
    )


@dataclass
class _Tree:
    """A full binary tree stored by level. ``totals`` holds each node's row count and residual sum."""

    step: float
    splits: Splits = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    totals: list[np.ndarray] = field(default_factory=list)

    def amounts(self) -> np.ndarray:
        """Return each leaf's contribution to the prediction."""
        row_counts, residual_sums = self.totals[-1]
        return self.step * residual_sums / np.maximum(row_counts, 1)

    def node(
        self, cuts: Sequence[np.ndarray], unit: float, level: int = 0, index: int = 0
    ) -> Node:
        """Build the subtree rooted at a node, in the original feature and target units."""
        row_count, residual_sum = self.totals[level][:, index]
        leaf = Node(int(row_count), float(residual_sum / row_count * unit))
        if level == len(self.splits):
            return leaf
        feature, split_bin = (int(values[index]) for values in self.splits[level])
        left = self.node(cuts, unit, level + 1, 2 * index)
        if split_bin == _NO_SPLIT:
            return left
        return leaf._replace(
            feature=feature,
            threshold=float(cuts[feature][split_bin]),
            gain=float(self.gains[level][index] / row_count),
            children=(left, self.node(cuts, unit, level + 1, 2 * index + 1)),
        )


@dataclass(frozen=True)
class _SplitSelector:
    """Selects splits among ``drawn`` sampled features. ``widths`` is the number of bins per feature."""

    widths: list[int]
    drawn: int
    draw: np.random.Generator

    def deepen(self, tree: _Tree, histogram: np.ndarray, depth: int) -> None:
        """Split the tree's last level, given row counts and residual sums by node and feature bin."""
        nodes = np.arange(histogram.shape[1])
        num_features = len(self.widths)
        valid_bins = np.arange(max(self.widths) + 1) < np.array(self.widths)[:, None]
        padded_histogram = np.zeros((2, len(nodes), *valid_bins.shape))
        padded_histogram[:, :, valid_bins] = histogram
        node_totals = padded_histogram[:, :, 0].sum(axis=2)
        tree.totals = tree.totals or [node_totals]
        if not depth:
            return

        left = padded_histogram.cumsum(axis=3)[..., :-1]
        right = padded_histogram[..., ::-1].cumsum(axis=3)[..., -2::-1]
        left_mean, right_mean = (
            side[1] / np.maximum(side[0], 1) for side in (left, right)
        )
        gains = (
            (left_mean - right_mean) ** 2
            * left[0]
            * right[0]
            / np.maximum(node_totals[0], 1)[:, None, None]
        )
        gains[
            np.abs(left_mean - right_mean) <= _NOISE_TOLERANCE * np.abs(left_mean)
        ] = 0
        gains[
            self.draw.random((len(nodes), num_features)).argsort(axis=1) >= self.drawn
        ] = 0
        best_split = gains.reshape(len(nodes), -1).argmax(axis=1)
        feature, split_bin = np.unravel_index(best_split, gains.shape[1:])
        best_gain = gains[nodes, feature, split_bin]

        child_totals = [
            np.where(best_gain > 0, side[:, nodes, feature, split_bin], unsplit_totals)
            for side, unsplit_totals in ((left, node_totals), (right, 0))
        ]
        split_bin = np.where(best_gain > 0, split_bin, _NO_SPLIT)
        tree.splits.append((feature.astype(np.int32), split_bin.astype(np.uint8)))
        tree.gains.append(best_gain)
        tree.totals.append(np.stack(child_totals, axis=2).reshape(2, -1))


def _grow_trees(
    blocks: RDD[BinnedBlock],
    step_sizes: Sequence[float],
    depth: int,
    selector: _SplitSelector,
) -> list[_Tree]:
    """Grow one tree per step size. At most one tree starts in each pass, so at most one finishes."""
    queued_steps = list(step_sizes)
    growing = []
    fitted_trees = []
    unapplied_trees = []
    with ExitStack() as stack:

        def persist_blocks(
            blocks: RDD[BinnedBlock],
        ) -> tuple[RDD[BinnedBlock], ExitStack]:
            cache_scope = stack.enter_context(ExitStack())
            return cache_scope.enter_context(kept(blocks)), cache_scope

        (blocks, current_scope), previous_scope = persist_blocks(blocks), ExitStack()
        while queued_steps or growing:
            pending_step_sum = sum(tree.step for tree in growing)
            if queued_steps and (
                not growing
                or pending_step_sum + queued_steps[0] <= _MAX_PENDING_STEP_SUM
            ):
                growing.append(_Tree(queued_steps.pop(0)))
            if len(unapplied_trees) == _TREES_PER_REFRESH:
                previous_scope, (blocks, current_scope) = current_scope, persist_blocks(
                    blocks.map(partial(_after, unapplied_trees))
                )
                unapplied_trees = []

            growing_splits = [tree.splits for tree in growing]
            histograms = sum_over_blocks(
                blocks,
                partial(
                    _build_histograms, unapplied_trees, growing_splits, selector.widths
                ),
            )
            previous_scope.close()
            end_offsets = np.cumsum([2 ** len(splits) for splits in growing_splits])
            for tree, histogram in zip(
                growing, np.split(histograms, end_offsets[:-1], axis=1)
            ):
                selector.deepen(tree, histogram, depth)
            if len(growing[0].splits) == depth:
                fitted_trees.append(growing.pop(0))
                unapplied_trees.append(
                    (fitted_trees[-1].splits, fitted_trees[-1].amounts())
                )
    return fitted_trees


def _sketch_quantiles(blocks: RDD[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's evenly spaced quantiles, including min and max, with row-count weights."""
    num_points = max(_SKETCH_POINTS // blocks.getNumPartitions(), 64)

    def sketch_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_rows = block.shape[1]
        ranks = (
            np.linspace(0, num_rows - 1, min(num_points, num_rows)).round().astype(int)
        )
        return np.sort(block, axis=1)[:, ranks], np.diff(ranks, prepend=-1)

    values, weights = zip(*blocks.map(sketch_block).collect())
    return np.hstack(values), np.hstack(weights)


def _bin_thresholds(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the bin thresholds of one feature. Low-cardinality features get one bin per value."""
    distinct, inverse = np.unique(values, return_inverse=True)
    lower_indices = np.arange(len(distinct) - 1)
    if len(lower_indices) > len(_BIN_QUANTILES):
        cumulative_weights = np.bincount(inverse, weights).cumsum()
        quantile_indices = np.searchsorted(
            cumulative_weights, _BIN_QUANTILES * cumulative_weights[-1]
        )
        lower_indices = np.unique(
            np.minimum(
                np.append(quantile_indices, lower_indices[-1]), lower_indices[-1]
            )
        )
    return distinct[lower_indices] / 2 + distinct[lower_indices + 1] / 2


def _bin_block(
    cuts: Sequence[np.ndarray], unit: float, block: np.ndarray
) -> BinnedBlock:
    bins = [
        np.searchsorted(edges, column).astype(np.uint8)
        for edges, column in zip(cuts, block)
    ]
    return np.array(bins), block[-1] / unit


def _assign_nodes(splits: Splits, bins: np.ndarray) -> np.ndarray:
    """Return the index of the node that each row reaches after the last level of ``splits``."""
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 ** len(splits) - 1))
    for features, split_bins in splits:
        goes_right = np.zeros(len(nodes), bool)
        for node, (feature, split_bin) in enumerate(
            zip(features.tolist(), split_bins.tolist())
        ):
            if split_bin != _NO_SPLIT:
                goes_right |= (nodes == node) & (bins[feature] > split_bin)
        nodes += nodes + goes_right
    return nodes


def _after(
    finished: Sequence[tuple[Splits, np.ndarray]], block: BinnedBlock
) -> BinnedBlock:
    """Return the block with the ``finished`` trees' predictions subtracted from its residuals."""
    bins, residuals = block
    for splits, leaf_values in finished:
        residuals = residuals - leaf_values.take(_assign_nodes(splits, bins))
    return bins, residuals


def _build_histograms(
    finished: Sequence[tuple[Splits, np.ndarray]],
    growing: Sequence[Splits],
    widths: Sequence[int],
    block: BinnedBlock,
) -> np.ndarray:
    """Compute row counts and residual sums by feature bin for the leaves of all growing trees."""
    bins, residuals = _after(finished, block)
    node_counts = [2 ** len(splits) for splits in growing]
    bin_offsets = np.cumsum([0, *widths])
    feature_bundles = [
        (bundle, _joint_bin_index(bins, widths, bundle))
        for bundle in _group_by_cardinality(widths, _MAX_JOINT_BINS)
    ]
    stride = max(*widths, _MAX_JOINT_BINS)
    tree_histograms = {}
    for tree_group in _group_by_cardinality(node_counts, _MAX_JOINT_NODES):
        shape = [node_counts[tree] for tree in tree_group]
        joint_nodes = np.ravel_multi_index(
            [_assign_nodes(growing[tree], bins) for tree in tree_group], shape
        )
        node_offsets = joint_nodes * stride
        flat_indices = np.empty_like(joint_nodes)
        joint_histogram = np.empty((2, math.prod(shape), bin_offsets[-1]), np.float32)
        for features, joint_bins in feature_bundles:
            np.add(node_offsets, joint_bins, out=flat_indices)
            for weights, statistic in zip((None, residuals), joint_histogram):
                sums = np.bincount(
                    flat_indices, weights, len(statistic) * stride
                ).reshape(-1, stride)
                for feature, marginal in zip(
                    features,
                    _marginalize_histograms(sums, [widths[i] for i in features]),
                ):
                    statistic[:, bin_offsets[feature] : bin_offsets[feature + 1]] = (
                        marginal
                    )
        for tree_axis, tree in enumerate(tree_group):
            other_axes = tuple(
                1 + axis for axis in range(len(tree_group)) if axis != tree_axis
            )
            tree_histograms[tree] = joint_histogram.reshape(2, *shape, -1).sum(
                axis=other_axes
            )
    return np.concatenate(
        [tree_histograms[tree] for tree in range(len(growing))], axis=1
    )


def _joint_bin_index(
    bins: np.ndarray, widths: Sequence[int], inputs: Sequence[int]
) -> np.ndarray:
    """Combine each row's bins for the features in ``inputs`` into a single flat index."""
    joint_bins = bins[inputs[0]]
    for feature in inputs[1:]:
        joint_bins = joint_bins * widths[feature] + bins[feature]
    return joint_bins


def _marginalize_histograms(
    sums: np.ndarray, widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each feature's sums by node and bin, given sums by node and ``_joint_bin_index``."""
    remaining = sums[:, : math.prod(widths)]
    for width in widths[:-1]:
        reshaped = remaining.reshape(len(sums), width, -1)
        yield np.einsum("nbr->nb", reshaped)
        remaining = np.einsum("nbr->nr", reshaped)
    yield remaining


def _group_by_cardinality(sizes: Sequence[int], max_product: int) -> list[list[int]]:
    """Group indices so their ``sizes`` multiply to at most ``max_product``. Larger items stay alone."""
    groups: list[list[int]] = []
    for index, size in enumerate(sizes):
        candidates = (
            g for g in groups if size * math.prod(sizes[i] for i in g) <= max_product
        )
        if group := next(candidates, None):
            group.append(index)
        else:
            groups.append([index])
    return groups
