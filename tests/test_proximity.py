"""Test spatial searches against brute force in dense clusters, at the poles and on the antimeridian."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from brimline.operators import proximity
from brimline.operators.chaining import cluster_by_single_linkage
from brimline.session import BROADCAST_BYTES, ROWS_PER_KEY
from tests.support import collect_by_key, distance_matrix, settings

# A small leaf size produces a multi-level tree from only a few hundred points.
TEST_LEAF_SIZE = 12
SHUFFLE_JOIN_CONF = {BROADCAST_BYTES.setting: 0, ROWS_PER_KEY.setting: 150}


def generate_points(seed):
    rng = np.random.default_rng(seed)
    antimeridian_longitudes = (rng.normal(180, 0.01, 30) + 180) % 360 - 180
    return np.concatenate(
        [
            rng.normal([7.0, 80.0], 0.008, (250, 2)),
            rng.normal([7.001, 80.001], 0.0004, (80, 2)),
            np.tile([7.002, 80.003], (200, 1)),
            rng.uniform([6.0, 79.5], [9.0, 82.0], (40, 2)),
            np.column_stack([rng.normal(-20, 0.01, 30), antimeridian_longitudes]),
            rng.uniform([89.985, -180], [90.0, 180], (30, 2)),
            [[-60.0 - seed, -30.0]],
        ]
    )


def make_points_df(spark, points):
    rows = [(n, *point) for n, point in enumerate(np.asarray(points).tolist())]
    invalid_rows = [(-1, None, 80.0), (-2, 7.0, float("nan"))]
    return spark.createDataFrame(
        rows + invalid_rows, "id long, latitude double, longitude double"
    )


def collect_sorted_by_id(df, column):
    return [value for _, value in sorted(collect_by_key(df, "id", column).items())]


POINTS = generate_points(1)
TARGETS = generate_points(2)
PAIRWISE_DISTANCES = distance_matrix(POINTS, POINTS) + np.diag(
    np.full(len(POINTS), np.inf)
)
TARGET_DISTANCES = distance_matrix(POINTS, TARGETS)


@pytest.mark.parametrize(
    "limits", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_neighbor_counts(spark, limits):
    radii = {"near": 0.5, "far": 2.0}
    with settings(spark, limits):
        counts_df = proximity.count_neighbors(
            make_points_df(spark, POINTS), "id", radii, leaf_size=TEST_LEAF_SIZE
        )
        actual = counts_df.orderBy("id").toPandas()
    for name, radius in radii.items():
        assert (
            actual[name].tolist() == (PAIRWISE_DISTANCES <= radius).sum(axis=1).tolist()
        )


def test_approximate_counts_are_within_tolerance(spark):
    counts_df = proximity.approximate_neighbors(
        make_points_df(spark, POINTS), "id", "n", 2.0, 0.2
    )
    actual = np.array(collect_sorted_by_id(counts_df, "n"))
    assert ((PAIRWISE_DISTANCES <= 1.8).sum(axis=1) <= actual).all()
    assert (actual <= (PAIRWISE_DISTANCES <= 2.2).sum(axis=1)).all()


def test_planar_counts_are_exact_at_exclusive_radius_boundary(spark):
    lattice = np.array(
        [(7 + 0.006 * a, 80 + 0.006 * b) for a in range(14) for b in range(14)]
    )
    distances = np.sqrt(((lattice[:, None] - lattice[None]) ** 2).sum(axis=2))
    points_df = make_points_df(spark, lattice)
    counts_df = proximity.count_planar_neighbors(
        points_df, "id", "n", 0.018, leaf_size=4
    )
    assert (
        collect_sorted_by_id(counts_df, "n")
        == ((distances < 0.018).sum(axis=1) - 1).tolist()
    )


def test_weighted_sums_include_points_without_targets(spark):
    sums = {"total": (col("id") % 5 - 1, 1.0)}
    totals_df = proximity.sum_within(
        make_points_df(spark, POINTS),
        "id",
        make_points_df(spark, TARGETS),
        sums,
        leaf_size=TEST_LEAF_SIZE,
    )
    weights = np.arange(len(TARGETS)) % 5 - 1
    assert (
        collect_sorted_by_id(totals_df, "total")
        == ((TARGET_DISTANCES <= 1.0) @ weights).tolist()
    )


@pytest.mark.parametrize(
    "limits", [{}, SHUFFLE_JOIN_CONF], ids=["broadcast", "shuffled"]
)
def test_nearest_neighbor_has_no_radius_limit(spark, limits):
    with settings(spark, limits):
        nearest_df = proximity.distance_to_nearest_neighbor(
            make_points_df(spark, POINTS), "id", leaf_size=TEST_LEAF_SIZE
        )
        assert collect_sorted_by_id(nearest_df, "distance_km") == pytest.approx(
            PAIRWISE_DISTANCES.min(axis=1), abs=1e-9
        )


@pytest.mark.parametrize(("points", "expected"), [([], []), ([(7.0, 80.0)], [None])])
def test_nearest_neighbor_handles_empty_and_single_point_inputs(
    spark, points, expected
):
    nearest_df = proximity.distance_to_nearest_neighbor(
        make_points_df(spark, points), "id"
    )
    assert collect_sorted_by_id(nearest_df, "distance_km") == expected


def test_nearest_by_kind_skips_kinds_without_targets(spark):
    kind = when(col("id") % 97 == 0, "rare").otherwise("common")
    targets_df = make_points_df(spark, TARGETS).withColumn("kind", kind)
    nearest_df = proximity.distance_to_nearest_by_kind(
        make_points_df(spark, POINTS),
        "id",
        targets_df,
        "kind",
        ["common", "rare", "absent"],
        leaf_size=TEST_LEAF_SIZE,
    )
    distances = nearest_df.toPandas().pivot(
        index="id", columns="kind", values="distance_km"
    )
    is_rare = np.arange(len(TARGETS)) % 97 == 0
    assert distances.columns.tolist() == ["common", "rare"]
    assert distances["rare"].tolist() == pytest.approx(
        TARGET_DISTANCES[:, is_rare].min(axis=1), abs=1e-9
    )
    assert distances["common"].tolist() == pytest.approx(
        TARGET_DISTANCES[:, ~is_rare].min(axis=1), abs=1e-9
    )


def test_each_pair_within_radius_is_returned_once(spark):
    pairs_df = proximity.find_pairs_within_radius(
        make_points_df(spark, POINTS), "id", 0.5, block_size=16
    )
    pairs = sorted(pairs_df.collect())
    left_ids, right_ids = np.nonzero(np.triu(PAIRWISE_DISTANCES <= 0.5))
    assert [pair[:2] for pair in pairs] == list(zip(left_ids, right_ids))
    assert np.allclose(
        [pair[2] for pair in pairs],
        PAIRWISE_DISTANCES[left_ids, right_ids],
        rtol=0,
        atol=1e-9,
    )


def test_flags_points_within_radius_of_a_target(spark):
    points_df = make_points_df(spark, POINTS)
    targets_df = make_points_df(spark, TARGETS)
    flagged_df = proximity.flag_within_radius(points_df, targets_df, 0.3, "hit", ["id"])
    assert (
        collect_sorted_by_id(flagged_df, "hit")
        == (TARGET_DISTANCES <= 0.3).any(axis=1).tolist()
    )


def test_single_linkage_clusters_match_connected_components(spark):
    # A 180 km line of points spans several tiles, with one gap wider than the linkage distance.
    line_points = np.column_stack(
        [np.delete(np.arange(400), 250) * 0.004, np.full(399, 30.0)]
    )
    points = np.random.default_rng(3).permutation(np.concatenate([POINTS, line_points]))
    adjacency = distance_matrix(points, points) <= 0.5
    expected, previous = np.arange(len(points)), None
    while not np.array_equal(expected, previous):
        previous = expected
        expected = np.where(adjacency, expected, len(points)).min(axis=1)

    clusters_df = cluster_by_single_linkage(
        make_points_df(spark, points), "id", 0.5, leaf_size=TEST_LEAF_SIZE
    )
    actual = clusters_df.orderBy("id").toPandas()
    assert actual["group_id"].tolist() == expected.tolist()
    assert actual["group_size"].tolist() == np.bincount(expected)[expected].tolist()


def test_range_tree_cells_do_not_exceed_leaf_size(spark):
    tree = proximity.build_range_tree(
        proximity.with_cartesian_position(make_points_df(spark, POINTS)),
        2.0,
        leaf_size=TEST_LEAF_SIZE,
    )
    positions_df = tree.positions.table
    assert (
        positions_df.groupBy("cell").count().agg(F.max("count")).first()[0]
        <= TEST_LEAF_SIZE
    )
    assert positions_df.agg(F.sum("points")).first()[0] == len(POINTS)
