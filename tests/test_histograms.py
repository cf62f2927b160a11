"""Test that features with few bins share a pass over the rows but keep separate histograms."""

from unittest.mock import patch

import numpy as np

from brimline.operators.boosted_trees import _build_histograms


def test_low_cardinality_features_are_bundled_and_keep_separate_histograms():
    rng = np.random.default_rng(3)
    bins_per_feature = [37, 2, 2, 1, 3, 2, 37, 2, 5, 2, 2, 1]
    bins = np.array(
        [rng.integers(0, num_bins, 4_000) for num_bins in bins_per_feature], np.uint8
    )
    residuals = rng.normal(size=4_000)
    partial_trees = [[(np.array([0]), np.array([17]))], []]
    with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
        histograms = _build_histograms(
            [], partial_trees, bins_per_feature, (bins, residuals)
        )

    node_masks = np.array([bins[0] <= 17, bins[0] > 17, np.ones(4_000)])
    one_hot_bins = np.vstack(
        [
            row == np.arange(num_bins)[:, None]
            for row, num_bins in zip(bins, bins_per_feature)
        ]
    ).T
    assert np.array_equal(histograms[0], node_masks @ one_hot_bins)
    assert np.allclose(
        histograms[1], (node_masks * residuals) @ one_hot_bins, atol=1e-4
    )
    assert bincount_spy.call_count == 2 * 5
