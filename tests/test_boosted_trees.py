"""Test boosted trees against NumPy and MLlib references, and check their passes over the data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, col, lit

from brimline.operators.boosted_trees import fit_boosted_trees
from brimline.operators.forest import Forest
from brimline.operators.frames import materialize
from tests.support import started_jobs

FEATURE_COLUMNS = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        rng.integers(0, 20, (3_000, 4)).astype(float), columns=FEATURE_COLUMNS
    )
    noise = rng.normal(0, 3, len(pdf))
    return pdf.assign(y=pdf.a * pdf.b + 40 * np.sin(pdf.c) + noise, id=range(len(pdf)))


@pytest.fixture(scope="module")
def rows(spark, table):
    return materialize(spark.createDataFrame(table).repartition(3, "id"))


def fit(rows, **options):
    options = {
        "trees": 5,
        "depth": 3,
        "learning_rate": 0.3,
        "input_share": 1.0,
    } | options
    return fit_boosted_trees(rows, array(*FEATURE_COLUMNS), col("y"), seed=1, **options)


def collect_predictions(model, rows):
    scored_df = rows.withColumn(
        "value", Forest.of(model).prediction(array(*FEATURE_COLUMNS))
    )
    return scored_df.orderBy("id").toPandas().value.to_numpy()


def reference_tree_predictions(features, residuals, depth):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    split_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if not depth or not split_masks:
        return np.full(len(residuals), residuals.mean())
    left_mask = max(
        split_masks,
        key=lambda s: sum(residuals[x].sum() ** 2 / x.sum() for x in (s, ~s)),
    )
    leaf_means = np.empty(len(residuals))
    for mask in (left_mask, ~left_mask):
        leaf_means[mask] = reference_tree_predictions(
            features[mask], residuals[mask], depth - 1
        )
    return leaf_means


def test_high_learning_rate_matches_reference_boosting(rows, table):
    expected = np.zeros(len(table))
    for weight in [1.0] + [0.6] * 13:
        expected += weight * reference_tree_predictions(
            table[FEATURE_COLUMNS].to_numpy(), table.y.to_numpy() - expected, 3
        )
    assert np.allclose(
        collect_predictions(fit(rows, trees=14), rows), expected, atol=1e-3
    )


def test_low_learning_rate_shares_passes_and_fits_leaves_to_exact_residuals(
    spark, rows, table
):
    with started_jobs(spark) as count_jobs:
        model = fit(rows, trees=30, depth=6, learning_rate=0.05, input_share=0.8)
        assert count_jobs() < 2 * 30
    assert model.treeWeights == [1.0] + [0.1] * 29
    assert {tree.depth for tree in model.trees} == {6}

    forest = Forest.of(model)
    residuals = table.y.copy()
    features = (
        rows.orderBy("id").select(array(*FEATURE_COLUMNS)).toArrow()[0].combine_chunks()
    )
    for weight, (nodes, leaf_indices) in zip(
        model.treeWeights, forest.leaves(features), strict=True
    ):
        contributions = forest.amount[nodes][leaf_indices]
        assert np.allclose(
            contributions,
            weight * residuals.groupby(leaf_indices).transform("mean"),
            atol=1e-3,
        )
        residuals -= contributions


def test_batch_predictions_match_mllib(rows):
    features_df = rows.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS)))
    for model in (
        fit(rows),
        GBTRegressor(labelCol="y", maxIter=2, maxDepth=3).fit(features_df),
    ):
        expected = (
            model.transform(features_df).orderBy("id").select("prediction").toPandas()
        )
        assert np.allclose(
            collect_predictions(model, rows), expected.prediction, rtol=1e-12
        )


@pytest.mark.parametrize("value", [0.0, 0.1, 1e300])
def test_constant_target_produces_no_splits(rows, value):
    model = fit(rows.withColumn("y", lit(value)), trees=1)
    assert model.totalNumNodes == 1
    assert collect_predictions(model, rows) == pytest.approx(value, rel=1e-5)


def test_fit_scans_input_once(spark, rows, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fit(rows.mapInArrow(count_rows, rows.schema), trees=2)
    assert rows_read.value == len(table)
