"""Test peer clustering against NumPy k-means and the ceiling model on held-out outlets."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from brimline.estimation import boosting, peers
from brimline.estimation.boosting import CeilingModel, is_unconstrained
from brimline.estimation.rules import P95_VOLUME_COLUMN
from brimline.features.matrix import TYPE_FLAGS
from brimline.operators.clustering import PointSet, nearest_centre
from brimline.operators.frames import materialize
from brimline.plans.model import score_outlets, train_model
from tests.support import (
    SMALL_MODEL,
    assert_converged,
    collect_by_key,
    settings,
    squared_distances,
)


@pytest.fixture(scope="module")
def stable(features):
    return peers.fit_deterministic_peer_groups(features).orderBy("outlet_id").toPandas()


def test_deterministic_groups_match_numpy_kmeans_seeded_from_largest_segments(
    stable, points
):
    flags = np.column_stack([stable[list(TYPE_FLAGS)], np.ones(len(stable))])
    segments = flags.argmax(axis=1) * 10 + stable.outlet_size_encoded.to_numpy()
    ranked = sorted(
        set(segments), key=lambda segment: (-(segments == segment).sum(), segment)
    )
    centroids = [points[segments == segment].mean(axis=0) for segment in ranked[:20]]
    for _ in range(300):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    assert stable.peer_cluster.tolist() == labels.tolist()
    assert_converged(stable, points)


def test_learned_groups_converge_with_inertia_close_to_deterministic_groups(
    features, stable, points
):
    groups = peers.fit_peer_groups(features).orderBy("outlet_id").toPandas()
    assert sorted(groups.peer_cluster.unique()) == list(range(20))
    assert groups.distance_sq.sum() <= 1.2 * stable.distance_sq.sum()
    assert_converged(groups, points)


def test_inertia_decreases_as_k_increases(features):
    summary = (
        peers.summarize_sweep(peers.sweep_group_counts(features))
        .orderBy("k")
        .toPandas()
    )
    assert summary.cluster_sizes.map(len).tolist() == [5, 10, 20, 40]
    assert summary.cluster_sizes.map(sum).tolist() == [features.count()] * 4
    assert summary.total_distance_sq.is_monotonic_decreasing


@pytest.mark.parametrize("distinct", [0, 1, 9])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, distinct):
    coordinates = [
        (col("id") % distinct + float(axis)).alias(f"x{axis}") for axis in range(12)
    ]
    df = spark.range(4 * distinct).select(*coordinates)
    assignments = PointSet.of(df, df.columns).kmeans(20, seed=1).collect()
    assert len(assignments) == 4 * distinct
    assert len({row.cluster for row in assignments}) == distinct
    assert all(row.distance_sq == 0 for row in assignments)


def test_kmeans_breaks_ties_by_lowest_index_and_keeps_empty_clusters(spark):
    df = spark.createDataFrame([(0.0,), (1.0 + 1e-12,), (2.0,)], "x double")
    assignments = (
        PointSet.of(df, ["x"])
        .kmeans_from([[0.0], [50.0], [2.0]])
        .orderBy("x")
        .collect()
    )
    assert [row.cluster for row in assignments] == [0, 0, 2]


def test_selects_fifty_features_without_target_leakage(features):
    feature_columns = boosting.select_feature_columns(features)
    assert len(feature_columns) == 50
    assert not set(feature_columns) & {
        "outlet_id",
        "distributor_id",
        *boosting.LEAKING_FEATURES,
    }


def test_model_beats_median_baseline_on_held_out_outlets(features):
    scored_df = boosting.predict_held_out(
        features, col("outlet_id").rlike("[05]$"), SMALL_MODEL
    )
    errors_df = boosting.held_out_errors(scored_df).where("held_out")
    mae = collect_by_key(errors_df, "predictor", "mean_absolute_error")
    assert mae["ml_prediction"] < mae["baseline"] / 2


def test_saved_model_predictions_match_fitted_model(spark, features, lake):
    path = lake.folder("model").path
    # Constrained outlets are excluded from training, so corrupting their targets must have no effect.
    corrupted_target = when(
        col("txn_cv_monthly_volume").between(0.01, 0.29) & ~is_unconstrained(), 1e9
    )
    model = train_model(
        features.withColumn(
            P95_VOLUME_COLUMN, coalesce(corrupted_target, P95_VOLUME_COLUMN)
        ),
        path,
        SMALL_MODEL,
    )
    scored_df = score_outlets(features, path, lake)
    expected = collect_by_key(model.predict(features), "outlet_id", "ml_prediction")
    assert collect_by_key(scored_df, "outlet_id", "ml_prediction") == expected
    assert max(expected.values()) < 1e5
    assert (
        scored_df.where(
            col("m4_ml_ceiling") != greatest(P95_VOLUME_COLUMN, "ml_prediction")
        ).count()
        == 0
    )

    top_features = model.top_inputs(spark).collect()
    assert [row.feature_rank for row in top_features] == [1, 2, 3, 4, 5]
    assert top_features[0].feature.startswith("txn_")
    assert 0 < sum(row.importance for row in top_features) <= 1
    with pytest.raises(ValueError, match=r"lacks model inputs: \['poi_total'\]"):
        score_outlets(features.drop("poi_total"), path, lake)


def test_ceiling_falls_back_to_outlet_p95_without_training_data(
    spark, features, folder
):
    path = (folder / "model").path
    CeilingModel.fit(features, lit(False)).save(path)
    model = CeilingModel.load(path)
    assert (
        model.ceilings(features)
        .where(f"NOT ml_prediction <=> {P95_VOLUME_COLUMN}")
        .count()
        == 0
    )
    assert model.top_inputs(spark).count() == 0


def test_cold_start_scores_outlets_without_history(features):
    scored = boosting.predict_cold_start(features, SMALL_MODEL).toPandas()
    training = scored[scored.cohort == "training"]
    assert set(scored.cohort) == {"cold", "constrained", "training"}
    assert (scored.cold_ceiling == scored.ml_prediction.clip(lower=0)).all()
    assert scored[scored.txn_months_active == 0].cold_ceiling.nunique() > 1
    model_error = training.cold_ceiling - training[P95_VOLUME_COLUMN]
    baseline_error = training[P95_VOLUME_COLUMN].median() - training[P95_VOLUME_COLUMN]
    assert model_error.abs().mean() < baseline_error.abs().mean()


def test_training_results_are_independent_of_parallelism(spark):
    rng, num_rows = np.random.default_rng(3), 9_000
    peer_scores = rng.normal(size=(6, 12))[rng.integers(0, 6, num_rows)] + rng.normal(
        0, 0.3, (num_rows, 12)
    )
    features_pdf = pd.DataFrame(
        peer_scores, columns=list(peers.PEER_SCORES.values())
    ).assign(
        outlet_id=[f"OUT_{n:05d}" for n in range(num_rows)],
        **{P95_VOLUME_COLUMN: rng.lognormal(5, 1, num_rows)},
    )

    def fit_and_predict(cores):
        with patch.object(SparkContext, "defaultParallelism", cores):
            with settings(spark, {"spark.sql.shuffle.partitions": cores}):
                df = materialize(spark.createDataFrame(features_pdf).repartition(cores))
                groups_df = peers.fit_peer_groups(
                    df, peers.PeerSettings(groups=7, starts=1)
                )
                model = CeilingModel.fit(
                    df, lit(True), settings=boosting.BoostingSettings(2)
                )
                scored_df = model.predict(
                    peers.with_peer_frontier(groups_df, "peer_cluster")
                )
                return (
                    scored_df.orderBy("outlet_id")
                    .select("m2_peer", "ml_prediction")
                    .collect()
                )

    assert np.allclose(fit_and_predict(cores=1), fit_and_predict(cores=5), rtol=1e-12)


def test_nearest_centre_is_vectorized_and_breaks_ties_by_lowest_index(spark):
    df = spark.createDataFrame(
        [([0.0, 1.0],), ([1.0, 1.0],), ([1.5, 1.0],)], "p array<double>"
    )
    assigned_df = df.select(
        nearest_centre(col("p"), [[0.0, 0.0], [2.0, 0.0]]).alias("n")
    )
    assert [row.n for row in assigned_df.collect()] == [0, 0, 1]
    assert (
        "lambdafunction"
        not in assigned_df._jdf.queryExecution().executedPlan().toString()
    )
