"""Decompose a predicted ceiling into per-feature contributions in litres.

A node's value is the mean output of its tree over the training outlets that reach the node.
Each split on an outlet's decision path attributes the change in node value to the split feature.
Summed over all trees, the contributions equal the prediction minus the mean training prediction.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, avg, col, desc, inline, lit

from brimline.estimation.boosting import CeilingModel
from brimline.operators.forest import Forest
from brimline.operators.frames import empty_frame
from brimline.operators.summation import sum_over_batches

# Pickle the batch functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = (
    "outlet_id string, feature string, feature_value double, contribution double, "
    "base_value double, ml_prediction double"
)
_ROWS_PER_BATCH = 1_024


def explain(model: CeilingModel, features: DataFrame, trained_on: Column) -> DataFrame:
    """Return one row per outlet and feature, with its value and its ``contribution`` in litres.

    ``base_value`` is the mean prediction of the rows matching ``trained_on``. The first pass counts
    those rows per leaf and the second traverses each outlet's decision paths; neither shuffles.
    Returns an empty DataFrame if the model has no trees.
    """
    if not model.is_trained:
        return empty_frame(features.sparkSession, _SCHEMA)
    trees = model.forest
    feature_values = model.input_values().alias("values")
    training_df = features.where(trained_on).select(feature_values)
    leaf_counts = sum_over_batches(
        training_df, lambda batch: _count(trees, batch[0]), trees.amount.shape
    )
    node_means = _compute_node_means(trees, leaf_counts)

    @arrow_udf("array<double>")
    def contributions_udf(rows: pa.Array) -> pa.Array:
        contributions = _compute_contributions(trees, rows, node_means)
        return pa.ListArray.from_arrays(
            np.arange(0, contributions.size + 1, trees.inputs), contributions
        )

    scored_df = model.predict(features).select(
        "outlet_id", "ml_prediction", feature_values
    )
    contributions_df = scored_df.withColumn("contribution", contributions_udf("values"))
    feature_names = lit(model.inputs).alias("feature")
    return contributions_df.select(
        "outlet_id",
        inline(
            arrays_zip(
                feature_names, col("values").alias("feature_value"), "contribution"
            )
        ),
        lit(float(node_means[trees.roots].sum())).alias("base_value"),
        "ml_prediction",
    )


def summarize_contributions(contributions_df: DataFrame) -> DataFrame:
    """Return the mean absolute, minimum and maximum contribution per feature, in litres."""
    aggs = {
        "mean_absolute_liters": avg(F.abs("contribution")),
        "lowest_liters": F.min("contribution"),
        "highest_liters": F.max("contribution"),
    }
    summary_df = contributions_df.groupBy("feature").agg(
        *[expr.alias(name) for name, expr in aggs.items()]
    )
    return summary_df.orderBy(desc("mean_absolute_liters"), "feature")


def _count(trees: Forest, rows: pa.Array) -> np.ndarray:
    """Count the rows assigned to each leaf."""
    counts = np.zeros(len(trees.amount))
    for nodes, leaf_indices in trees.leaves(rows):
        counts[nodes] = np.bincount(leaf_indices, minlength=len(counts[nodes]))
    return counts


def _compute_node_means(trees: Forest, leaf_counts: np.ndarray) -> np.ndarray:
    """Compute each node's count-weighted mean output. Nodes with no rows weight children equally."""
    node_means = trees.amount.copy()
    node_counts = leaf_counts.copy()
    for node in np.flatnonzero(trees.left != trees.right)[::-1]:
        children = [trees.left[node], trees.right[node]]
        node_counts[node] = node_counts[children].sum()
        weights = node_counts[children] if node_counts[node] else np.ones(2)
        node_means[node] = node_means[children] @ weights / weights.sum()
    return node_means


def _compute_contributions(
    trees: Forest, rows: pa.Array, node_means: np.ndarray
) -> np.ndarray:
    """Return feature contributions in row-major order. Rows in a leaf share its path contributions."""
    contributions = np.zeros((len(rows), trees.inputs))
    for nodes, leaf_indices in trees.leaves(rows):
        root = nodes.start
        path_contributions = np.zeros((nodes.stop - nodes.start, trees.inputs))
        for node in root + np.flatnonzero(trees.left[nodes] != trees.right[nodes]):
            for child in (trees.left[node], trees.right[node]):
                path_contributions[child - root] = path_contributions[node - root]
                path_contributions[child - root, trees.feature[node]] += (
                    node_means[child] - node_means[node]
                )
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            contributions[batch] += path_contributions.take(leaf_indices[batch], axis=0)
    return contributions.ravel()
