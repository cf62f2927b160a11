"""Test that nearest-neighbor search matches brute force while pruning most candidate pairs."""

import numpy as np
import pytest

from brimline.operators.neighbors import _KDTree, nearest_neighbors
from brimline.session import BROADCAST_BYTES, ROWS_PER_KEY
from tests.support import settings

AXES = ["x", "y", "z"]


def table(spark, prefix, points):
    rows = [(f"{prefix}{n:04d}", *map(float, point)) for n, point in enumerate(points)]
    return spark.createDataFrame(rows[::-1], "id string, x double, y double, z double")


def assert_matches_brute_force(spark, queries, candidates, k, **options):
    input_dfs = table(spark, "q", queries), table(spark, "c", candidates)
    neighbors_df = nearest_neighbors(*input_dfs, "id", AXES, k, **options)
    expected = []
    for query_index, query in enumerate(np.array(queries)):
        distances = np.linalg.norm(np.reshape(candidates, (-1, 3)) - query, axis=1)
        nearest = enumerate(np.argsort(distances.round(7), kind="stable")[:k], start=1)
        expected += [
            (f"q{query_index:04d}", rank, f"c{n:04d}", distances[n])
            for rank, n in nearest
        ]
    actual = sorted(neighbors_df.select("id", "rank", "neighbor", "distance").collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])


@pytest.mark.parametrize(
    "limits", [{}, {BROADCAST_BYTES.setting: -1, ROWS_PER_KEY.setting: 20}]
)
def test_handles_ties_duplicate_points_and_outliers(spark, limits):
    rng = np.random.default_rng(0)
    # On a grid with 0.1 spacing, many distances differ only by floating-point error.
    candidates = [
        *rng.integers(0, 8, (500, 3)) * 0.1,
        *[(0.3, -0.0, 0.3)] * 250,
        (90, 90, 90),
    ]
    queries = [
        *rng.integers(-1, 9, (200, 3)) * 0.1,
        *[(0.3, 0, 0.3)] * 100,
        (99, 99, 99),
    ]
    with settings(spark, limits):
        assert_matches_brute_force(
            spark, queries, rng.permutation(candidates), 10, leaf_rows=8
        )


@pytest.mark.parametrize(("queries", "candidates"), [(2, 3), (2, 0), (0, 3)])
def test_handles_small_and_empty_inputs(spark, queries, candidates):
    points = np.random.default_rng(1).normal(size=(5, 3))
    assert_matches_brute_force(spark, points[:queries], points[2 : 2 + candidates], 10)


def test_kd_tree_is_balanced_and_queries_visit_few_leaves():
    rng = np.random.default_rng(2)
    flags = np.eye(5)[rng.integers(0, 5, 100_000)] * 2.5
    points = np.column_stack([rng.exponential(size=(100_000, 3)), flags])
    tree = _KDTree.fit(points[:4096], 256)
    assert (
        np.bincount(tree.leaves_within(points, np.zeros(len(points)))[1]).max()
        < 4 * 400
    )

    radii = [
        np.sort(np.linalg.norm(points - query, axis=1))[10] for query in points[-50:]
    ]
    assert len(tree.leaves_within(points[-50:], np.array(radii))[0]) < 4 * 50
