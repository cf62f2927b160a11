"""Tiled searches match brute force, and shuffle size scales with points rather than pairs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from brimline.operators import proximity
from brimline.operators.tiles import Tiles
from brimline.session import BROADCAST_BYTES, QUERIES_PER_TILE
from tests.support import distance_matrix, settings, shuffled_rows


def generate_market_points(seed, size):
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [rng.normal([7.0, 80.0], stddev, (size // 2, 2)) for stddev in (0.01, 0.3)]
    )
    points[:5] = points[5]
    return points


def create_points_df(spark, points):
    pdf = pd.DataFrame(points, columns=["latitude", "longitude"]).reset_index(
        names="id"
    )
    return spark.createDataFrame(pdf)


def test_dense_tiles_with_split_queries_match_brute_force(spark):
    points = generate_market_points(1, 2_000)
    distances = distance_matrix(points, points) + np.diag(np.full(len(points), np.inf))
    points_df = create_points_df(spark, points)
    radii = {"near": 0.5, "far": 5.0}
    with settings(spark, {QUERIES_PER_TILE.setting: 200}):
        counts_df = proximity.count_neighbors(points_df, "id", radii, leaf_size=300)
        nearest_df = proximity.distance_to_nearest_neighbor(
            points_df, "id", leaf_size=300
        )
        actual = counts_df.join(nearest_df, "id").orderBy("id").toPandas()
    for name, radius in radii.items():
        assert actual[name].tolist() == (distances <= radius).sum(axis=1).tolist()
    assert actual.distance_km.tolist() == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_tile_size_is_bounded_for_dense_points(spark):
    tiles = Tiles.build(
        proximity.with_cartesian_position(
            create_points_df(spark, generate_market_points(2, 8_000))
        ),
        600,
    )
    assert tiles.totals["points"].sum() == 8_000
    assert tiles.sites.groupBy("tile").count().agg(F.max("count")).first()[0] <= 2 * 600


def test_count_neighbors_shuffle_is_bounded_per_point(spark):
    points_df = create_points_df(spark, generate_market_points(3, 4_000))
    with shuffled_rows(spark) as shuffled_row_count:
        proximity.count_neighbors(points_df, "id", {"n": 2.0}).collect()
    assert shuffled_row_count() <= 6 * 4_000


def test_nearest_by_kind_shuffle_is_bounded_per_output_row(spark):
    points = generate_market_points(4, 2_000)
    targets = generate_market_points(5, 4_000)
    targets_df = create_points_df(spark, targets).withColumn(
        "kind", expr("string(id % 2)")
    )
    with settings(spark, {BROADCAST_BYTES.setting: 0}), shuffled_rows(
        spark
    ) as shuffled_row_count:
        actual = proximity.distance_to_nearest_by_kind(
            create_points_df(spark, points), "id", targets_df, "kind", ["0", "1"]
        ).toPandas()
    expected = distance_matrix(points, targets).reshape(2_000, -1, 2).min(axis=1)
    pivoted_pdf = actual.pivot(index="id", columns="kind", values="distance_km")
    assert np.allclose(pivoted_pdf, expected, rtol=0, atol=1e-9)
    assert shuffled_row_count() <= 6 * len(actual)
