"""Test invariants of the model training queries, using features built by the reference SQL."""

from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from brimline.estimation import attribution
from brimline.estimation.boosting import select_feature_columns, is_unconstrained
from brimline.estimation.ensemble import (
    ESTIMATE_COLUMNS,
    METHOD_WEIGHTS,
    PREDICTION_COLUMN,
    Learned,
)
from brimline.estimation.peers import PeerSettings
from brimline.estimation.rules import P95_VOLUME_COLUMN
from brimline.queries import learning, operations, sql
from brimline.queries.network import OutletNetwork
from tests.support import (
    SMALL_MODEL,
    assert_converged,
    collect_by_key,
    data_dir,
    run_sql,
)

SMALL_ENSEMBLE = Learned(PeerSettings(starts=1), SMALL_MODEL)


@contextmanager
def given(features):
    with patch.multiple(
        OutletNetwork, matrix=lambda _: features, peer_features=lambda _: features
    ):
        yield


@pytest.fixture
def run(spark, features):
    """Run a query and index it by outlet, halving the target of unconstrained ``perturbed_ids``."""

    def run_query(query, perturbed_ids=(), **options):
        factor = when(
            col("outlet_id").isin(list(perturbed_ids)) & is_unconstrained(), 0.5
        ).otherwise(1)
        with given(
            features.withColumn(P95_VOLUME_COLUMN, col(P95_VOLUME_COLUMN) * factor)
        ):
            result = query(spark, data_dir("sf0.01"), **options).toPandas()
        return (
            result.set_index("outlet_id").sort_index()
            if "outlet_id" in result
            else result
        )

    return run_query


def get_sql_reference(name):
    table = run_sql(sql.build_statement(name), data_dir("sf0.01"))
    return table.to_pandas().set_index("outlet_id").sort_index()


def assert_beats_the_median(predicted, target, factor):
    assert (predicted - target).abs().mean() <= factor * (
        target.median() - target
    ).abs().mean()


def assert_blended(estimates):
    weighted = [
        estimates[method]
        * np.where(estimates.is_constrained, constrained_weight, unconstrained_weight)
        for method, (unconstrained_weight, constrained_weight) in METHOD_WEIGHTS.items()
    ]
    assert estimates.raw_potential.tolist() == pytest.approx(sum(weighted).tolist())


def test_learned_and_stable_peer_clusters_converge(run, points):
    learned = run(learning.peer_clusters)
    stable = run(learning.stable_peer_clusters)
    for groups in (learned, stable):
        assert list(groups) == ["peer_cluster", "distance_sq"]
        assert groups.peer_cluster.between(0, 19).all()
        assert_converged(groups, points)
    assert learned.distance_sq.sum() <= 1.2 * stable.distance_sq.sum()


def test_peer_count_sweep_reports_each_k(run, lake):
    sweep = run(learning.peer_count_sweep, lake=lake)
    assert list(sweep) == ["k", "peer_cluster", "distance_sq"]
    report = lake.read_report("fit_per_group_count").orderBy("k").toPandas()
    inertia = sweep.groupby("k").distance_sq.sum()
    assert report.k.tolist() == [5, 10, 20, 40] and inertia.is_monotonic_decreasing
    assert report.total_distance_sq.tolist() == pytest.approx(inertia.tolist())
    assert (
        list(report.cluster_sizes[0])
        == sweep[sweep.k == 5].peer_cluster.value_counts().tolist()
    )


def test_peer_benchmark_uses_cluster_percentiles(run):
    result = run(learning.peer_benchmark)
    assert list(result) == ["peer_cluster", "p95", "peer_p75", "peer_p90", "m2_peer"]
    p75, p90 = (
        result.groupby("peer_cluster").p95.transform("quantile", q) for q in (0.75, 0.9)
    )
    expected = np.where(result.p95 > p75 + 1e-9, np.maximum(result.p95, p90), p75)
    assert result.m2_peer.tolist() == pytest.approx(expected)


def test_ml_ceiling_fits_unconstrained_outlets(run):
    result = run(learning.ml_ceiling, settings=SMALL_MODEL)
    assert list(result) == ["is_constrained", "p95", "ml_prediction", "m4_ml_ceiling"]
    assert result.is_constrained.equals(
        get_sql_reference("constraint_flags").is_constrained
    )
    assert (result.m4_ml_ceiling == np.maximum(result.p95, result.ml_prediction)).all()
    unconstrained = result[~result.is_constrained]
    assert_beats_the_median(unconstrained.ml_prediction, unconstrained.p95, 0.5)


def test_top_features_are_model_inputs_ranked_by_importance(run, features):
    result = run(learning.top_features, settings=SMALL_MODEL)
    assert list(result) == ["feature_rank", "feature", "importance"]
    assert (
        result.feature_rank.tolist() == [1, 2, 3, 4, 5]
        and result.importance.is_monotonic_decreasing
    )
    assert set(result.feature) <= set(select_feature_columns(features))


def test_held_out_targets_do_not_leak_into_model(run, lake):
    result = run(learning.ml_ceiling_holdout, settings=SMALL_MODEL, lake=lake)
    assert list(result) == ["held_out", "p95", "baseline", "ml_prediction"]
    assert result.held_out.tolist() == [
        outlet_id[-1] in "05" for outlet_id in result.index
    ]
    assert np.allclose(result.baseline, result[~result.held_out].p95.median())
    held_out = result[result.held_out]
    errors = collect_by_key(
        lake.read_report("held_out_errors").where("held_out"), "predictor"
    )
    for predictor, row in errors.items():
        assert row.mean_absolute_error == pytest.approx(
            (held_out[predictor] - held_out.p95).abs().mean()
        )
    assert (
        errors["ml_prediction"].mean_absolute_error
        < errors["baseline"].mean_absolute_error
    )

    perturbed = run(
        learning.ml_ceiling_holdout,
        perturbed_ids=set(held_out.index),
        settings=SMALL_MODEL,
    )
    assert not perturbed.p95.equals(result.p95) and perturbed.ml_prediction.equals(
        result.ml_prediction
    )


def test_new_outlets_do_not_affect_saved_model(run):
    result = run(learning.saved_model_scoring, settings=SMALL_MODEL)
    assert list(result) == ["is_new", "p95", "ml_prediction", "m4_ml_ceiling"]
    new_ids = set(result[result.is_new].index)
    perturbed = run(
        learning.saved_model_scoring, perturbed_ids=new_ids, settings=SMALL_MODEL
    )
    assert not perturbed.p95.equals(result.p95) and perturbed.ml_prediction.equals(
        result.ml_prediction
    )


def test_cold_start_ceiling_covers_outlets_without_history(run):
    result = run(learning.cold_start_ceiling, settings=SMALL_MODEL)
    assert (
        list(result) == ["cohort", "p95", "cold_ceiling"]
        and (result.cold_ceiling >= 0).all()
    )
    assert (
        (result.cohort == "cold")
        == (get_sql_reference("constraint_flags").months_active < 6)
    ).all()
    training = result[result.cohort == "training"]
    assert_beats_the_median(training.cold_ceiling, training.p95, 1.0)


def test_estimate_potential_blends_reinjects_and_reports(run, lake):
    result = run(learning.estimate_potential, ensemble=SMALL_ENSEMBLE, lake=lake)
    assert list(result) == [
        "reinjected",
        "is_constrained",
        "peer_cluster",
        *ESTIMATE_COLUMNS,
    ]
    assert result.reinjected.equals(
        get_sql_reference("complete_predictions").reinjected
    )
    scored = result[~result.reinjected]
    assert_blended(scored)
    median = scored[PREDICTION_COLUMN].median()
    assert np.allclose(result[result.reinjected][PREDICTION_COLUMN], median)

    percentiles = collect_by_key(
        lake.read_report("percentiles"), "percentile_no", "liters"
    )
    assert len(percentiles) == 8 and percentiles[50] == pytest.approx(median)
    assert lake.read_report("range_and_history_coverage").first().max_liters == max(
        scored[PREDICTION_COLUMN]
    )
    assert lake.read_report("mean_prediction_by_size").toPandas().outlets.sum() == len(
        scored
    )
    first_predictions = collect_by_key(
        lake.read_report("first_predictions"), "outlet_id", PREDICTION_COLUMN
    )
    assert first_predictions == result[PREDICTION_COLUMN][:10].to_dict()


def test_ceiling_recovery_censors_volume_of_tested_outlets(run, lake):
    result = run(learning.ceiling_recovery, ensemble=SMALL_ENSEMBLE, lake=lake)
    original = get_sql_reference("feature_matrix")
    flags = get_sql_reference("constraint_flags")
    is_tested = (
        ~flags.is_constrained
        & (flags.months_active >= 12)
        & flags.index.str.contains("[05]$")
    )
    assert result.tested.tolist() == is_tested.tolist() and is_tested.any()
    assert np.allclose(result.true_p95, original[P95_VOLUME_COLUMN])
    assert np.allclose(
        result.p95,
        original.txn_median_monthly_volume.where(
            is_tested, original[P95_VOLUME_COLUMN]
        ),
    )
    assert result.is_constrained.tolist() == (flags.is_constrained | is_tested).tolist()
    assert np.allclose(
        result.m1_quantile[~is_tested],
        get_sql_reference("quantile_uncap").m1_quantile[~is_tested],
    )
    assert_blended(result)
    reported = collect_by_key(
        lake.read_report("recovery_errors"), "estimate", "mean_error"
    )
    expected = {
        name: (result[name] - result.true_p95)[is_tested].mean()
        for name in ESTIMATE_COLUMNS[:5]
    }
    assert reported == pytest.approx(expected)


def test_raw_to_predictions_exports_every_listed_outlet(spark, odd_dir):
    exported_df = operations.raw_to_predictions(spark, odd_dir, ensemble=SMALL_ENSEMBLE)
    assert exported_df.dtypes == [
        ("outlet_id", "string"),
        (PREDICTION_COLUMN, "double"),
    ]
    liters = collect_by_key(exported_df, "outlet_id", PREDICTION_COLUMN)
    expected_rows = run_sql(
        sql.build_statement("complete_predictions"), odd_dir
    ).to_pylist()
    assert liters.keys() == {row["outlet_id"] for row in expected_rows}
    scored_liters = [
        liters[row["outlet_id"]] for row in expected_rows if not row["reinjected"]
    ]
    assert scored_liters == [round(value, 2) for value in scored_liters]
    assert np.allclose(
        [liters[r["outlet_id"]] for r in expected_rows if r["reinjected"]],
        np.median(scored_liters),
    )


def reference_contributions(debug_string, weights, values, training_mask):
    """Compute feature contributions by traversing each tree in the model's debug string."""
    contributions = np.zeros(values.shape)

    def traverse(lines, node_mask):
        line = next(lines).strip()
        if line.startswith("Predict"):
            return node_mask * float(line.split()[1])
        feature = int(line.split()[2])
        threshold = float(line.split()[4].rstrip(")"))
        child_masks = [
            node_mask & (values[:, feature] <= threshold),
            node_mask & (values[:, feature] > threshold),
        ]
        predictions = traverse(lines, child_masks[0])
        assert next(lines).strip().startswith("Else")
        predictions = predictions + traverse(lines, child_masks[1])
        for child_mask in child_masks:
            delta = (
                predictions[child_mask & training_mask].mean()
                - predictions[node_mask & training_mask].mean()
            )
            contributions[child_mask, feature] += weight * delta
        return predictions

    for tree, weight in zip(debug_string.split("  Tree ")[1:], weights, strict=True):
        traverse(iter(tree.splitlines()[1:]), np.ones(len(values), bool))
    return contributions


def test_contributions_match_reference_and_sum_to_prediction(run, features):
    with patch.object(attribution, "explain", wraps=attribution.explain) as explain_spy:
        result = run(learning.ceiling_attribution, settings=SMALL_MODEL)
    model = explain_spy.call_args.args[0]
    assert list(result) == [
        "feature",
        "feature_value",
        "contribution",
        "base_value",
        "ml_prediction",
    ]
    wide = result.pivot(columns="feature")
    values, contributions = (
        wide[name][model.inputs] for name in ("feature_value", "contribution")
    )
    assert values.shape == (features.count(), 50)
    assert np.allclose(
        values, get_sql_reference("feature_matrix")[model.inputs].astype(float)
    )

    training_mask = ~get_sql_reference("constraint_flags").is_constrained.to_numpy(bool)
    trees = model.trees.toDebugString, model.trees.treeWeights
    assert np.allclose(
        contributions, reference_contributions(*trees, values.to_numpy(), training_mask)
    )
    (base_value,), predicted = set(result.base_value), wide.ml_prediction.iloc[:, 0]
    assert base_value == pytest.approx(predicted[training_mask].mean())
    assert np.allclose(base_value + contributions.sum(axis=1), predicted)
    assert np.allclose(contributions[training_mask].mean(), 0)
    assert not contributions.cal_holidays_jan.any()


def test_attribution_is_empty_without_training_data(spark, features):
    with given(features.where(~is_unconstrained())):
        assert learning.ceiling_attribution(spark, data_dir("sf0.01")).count() == 0
