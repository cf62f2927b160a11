"""Batched k-means runs share passes over the data and match separate MLlib runs."""

from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from brimline.operators.clustering import PointSet
from tests.support import started_jobs


@pytest.fixture(scope="module")
def cloud(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(4_500, 3)), columns=list("xyz")
    )
    return PointSet.of(spark.createDataFrame(pd.concat([pdf, pdf[:500]])), list("xyz"))


def test_multi_start_matches_best_mllib_run_with_fewer_jobs(spark, cloud):
    training_df = cloud.points.select(
        array_to_vector("point").alias("features"), "weight"
    )
    with started_jobs(spark) as job_count:
        models = [
            KMeans(k=5, seed=seed, maxIter=300, tol=0.0, weightCol="weight").fit(
                training_df
            )
            for seed in range(7, 11)
        ]
        mllib_job_count = job_count()
        centroids = cloud.centres(5, seed=7, starts=4)
        assert job_count() - mllib_job_count < 0.75 * mllib_job_count
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assert np.allclose(centroids, best_model.clusterCenters())


def test_batched_k_values_match_individual_fits(cloud):
    centroids_by_k = cloud.centres_by_count([1, 2, 4], seed=3)
    assert [len(centroids) for centroids in centroids_by_k.values()] == [0, 2, 4]
    assert centroids_by_k == {k: cloud.centres(k, seed=3) for k in centroids_by_k}


def test_initializations_reuse_materialized_vectors(cloud):
    original_fit, plan_nodes = KMeans.fit, []

    def spy_fit(estimator, df):
        plan_nodes.append(df._jdf.queryExecution().optimizedPlan().nodeName())
        return original_fit(estimator, df)

    with patch.object(KMeans, "fit", spy_fit):
        assert len(cloud.centres(2, seed=1, starts=2)) == 2
    assert plan_nodes == ["LogicalRDD"] * 2
