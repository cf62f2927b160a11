"""Test that incremental updates match a full run without retraining any models."""

import shutil
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import Estimator

from brimline.cli import main
from brimline.estimation.ensemble import (
    METHOD_WEIGHTS,
    PREDICTION_COLUMN,
    Learned,
    RuleBased,
)
from brimline.estimation.peers import PeerSettings
from brimline.features.history import purchase_features
from brimline.operators.quality import FAILURE_REASON_COL
from brimline.plans import model, update
from brimline.plans.bronze import read_bronze
from brimline.plans.run import Run
from brimline.plans.silver import funnel_report_path
from brimline.queries import operations, sql
from brimline.reports.gate import GateFailure
from brimline.sources import lake as tables
from brimline.sources.datasets import COORDINATES, OUTLETS, TRANSACTIONS
from brimline.sources.inputs import Inputs
from brimline.sources.lake import Lake
from tests import odd_tables
from tests.odd_tables import EARLY, LATE
from tests.support import (
    SMALL_MODEL,
    assert_same_table,
    collect_by_key,
    data_dir,
    run_sql,
)

CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
CLEAN_TABLES = {
    OUTLETS: "clean_outlets",
    COORDINATES: "clean_coordinates",
    TRANSACTIONS: "clean_transactions",
}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write edge-case tables whose late rows add OUT_00006, remove OUT_00009 and relocate OUT_00003."""
    coordinate_rows = [
        (0, "OUT_00003", 7.143, 80.001, LATE),
        *odd_tables.TABLES[COORDINATES.table],
    ]
    invalid_rows = [
        (n, f"OUT_0000{n}", 2024, 13, "DIST_W_01", "SKU_01", 1.0, 1.0, EARLY)
        for n in (6, 9)
    ]
    overrides = {
        COORDINATES.table: coordinate_rows,
        TRANSACTIONS.table: [*invalid_rows, *odd_tables.TABLES[TRANSACTIONS.table]],
    }
    return odd_tables.write(
        tmp_path_factory.mktemp("network"), odd_tables.TABLES | overrides
    )


@pytest.fixture(scope="module")
def first_run(spark, network, tmp_path_factory):
    root = tmp_path_factory.mktemp("first_run")
    Run(
        Inputs(spark, network, before=CUTOFF), Lake(spark, str(root)), RuleBased()
    ).execute()
    return root


@pytest.fixture
def lake(spark, first_run, tmp_path):
    return Lake(spark, str(shutil.copytree(first_run, tmp_path / "lake")))


def get_part_files(lake, table="[a-z]*"):
    return set(Path(lake.root).glob(f"{table}/**/part-*"))


def test_update_is_atomic_matches_full_run_and_is_idempotent(spark, network, lake):
    delivery = Inputs(spark, network, since=CUTOFF)
    initial_files = get_part_files(lake)
    with pytest.raises(GateFailure, match="min_positive"):
        update.merge_delivery(delivery, lake, must_pass_gate=True)
    assert get_part_files(lake) == initial_files
    initial_gold = collect_by_key(lake.read(tables.MODEL_READY), "outlet_id")
    assert "OUT_00009" in initial_gold and "OUT_00006" not in initial_gold

    def spy_purchase_features(totals_df):
        recomputed_outlet_ids.update(row["outlet_id"] for row in totals_df.collect())
        return purchase_features(totals_df)

    initial_bronze_files = get_part_files(lake, "bronze")
    recomputed_outlet_ids = set()
    with patch.object(update, "purchase_features", spy_purchase_features):
        report = update.merge_delivery(delivery, lake)
    assert recomputed_outlet_ids == {f"OUT_0000{n}" for n in (1, 2, 5, 6)}
    assert initial_bronze_files < get_part_files(lake, "bronze")

    def assert_matches_sql(df, query_name):
        expected = run_sql(sql.build_statement(query_name), network)
        assert_same_table(
            df.select([f"`{name}`" for name in expected.column_names]), expected
        )

    for dataset, query_name in CLEAN_TABLES.items():
        silver_df = lake.read(tables.silver(dataset))
        quarantine_df = lake.read(tables.quarantine(dataset))
        assert_matches_sql(
            silver_df.where(silver_df[FAILURE_REASON_COL].isNull()).union(
                quarantine_df.dropna(subset=FAILURE_REASON_COL)
            ),
            query_name,
        )
        assert (
            read_bronze(lake, dataset).count()
            == silver_df.count() + quarantine_df.count()
        )
    assert_matches_sql(lake.read(tables.EXTERNAL_FEATURES), "external_features")
    assert_matches_sql(lake.read(tables.MODEL_READY), "feature_matrix")
    assert_matches_sql(lake.read(tables.ANALYSIS), "rule_based_potential")
    assert_matches_sql(report, "output_gate")
    expected_funnel = run_sql(
        f"{sql.build_statement('dq_summary')} WHERE dataset = 'transactions'", network
    )
    assert_same_table(
        lake.read_report(funnel_report_path(TRANSACTIONS)),
        expected_funnel.drop("dataset"),
    )

    updated_files = get_part_files(lake)
    assert main(["update", f"--input={network}", f"--lake={lake.root}"]) == 1
    assert get_part_files(lake) == updated_files


def test_transactions_only_update_does_not_read_existing_history(spark, lake, tmp_path):
    transaction = (
        9000,
        "OUT_00008",
        2025,
        12,
        "DIST_S_01",
        "SKU_01",
        70.0,
        900.0,
        LATE,
    )
    delivery = Inputs(
        spark,
        odd_tables.write(tmp_path / "delivery", {TRANSACTIONS.table: [transaction]}),
    )
    history_files = get_part_files(lake, tables.silver(TRANSACTIONS))
    for file in history_files:
        file.write_text("Spoilt for the test, so that opening it fails.")
    update.merge_delivery(delivery, lake)
    assert len(get_part_files(lake, tables.silver(TRANSACTIONS)) - history_files) == 1
    row = collect_by_key(lake.read(tables.MODEL_READY), "outlet_id")["OUT_00008"]
    assert (row.distributor_id, row.txn_total_volume_all) == ("DIST_S_01", 70.0)


def test_update_requires_completed_run_and_explain_requires_model(
    network, lake, tmp_path
):
    assert main(["update", f"--input={network}", f"--lake={tmp_path / 'nothing'}"]) == 2
    assert main(["explain", f"--lake={lake.root}"]) == 2


def test_update_scores_features_with_initial_model_and_centroids(spark):
    captured = {}

    def merge_without_training(delivery, lake):
        captured.setdefault("first_gold", lake.read(tables.MODEL_READY).toPandas())
        captured["lake"] = lake
        with patch.object(
            Estimator, "fit", side_effect=AssertionError("Trained again")
        ):
            update.merge_delivery(delivery, lake)

    ensemble = Learned(PeerSettings(groups=4, starts=1), SMALL_MODEL)
    input_dir = data_dir("sf0.01")
    with patch.object(operations, "merge_delivery", merge_without_training):
        result = operations.incremental_release(
            spark, input_dir, ensemble=ensemble
        ).toPandas()
    result, lake = result.set_index("outlet_id").sort_index(), captured["lake"]
    updated_gold_df = lake.read(tables.MODEL_READY)
    assert_same_table(
        updated_gold_df, run_sql(sql.build_statement("feature_matrix"), input_dir)
    )

    fitted_ensemble = model.load_ensemble(lake)
    initial_gold_pdf = captured["first_gold"]
    for predictions, gold_df in (
        (
            result.previous_prediction[~result.is_new],
            spark.createDataFrame(initial_gold_pdf),
        ),
        (result.ml_prediction, updated_gold_df),
    ):
        assert dict(predictions) == collect_by_key(
            fitted_ensemble.ceiling.predict(gold_df), "outlet_id", "ml_prediction"
        )
    assert (
        result.is_new.any() and result.previous_prediction[result.is_new].isna().all()
    )

    feature_cols = [scale.source for scale in fitted_ensemble.peers.scales.values()]
    initial_features = initial_gold_pdf[feature_cols].astype(float)
    updated_features = (
        updated_gold_df.orderBy("outlet_id").toPandas()[feature_cols].astype(float)
    )
    scaled_features = (
        (updated_features - initial_features.mean()) / initial_features.std(ddof=0)
    ).to_numpy()
    distances = np.linalg.norm(
        scaled_features[:, None] - np.array(fitted_ensemble.peers.centres), axis=2
    )
    assert result.peer_cluster.tolist() == distances.argmin(axis=1).tolist()
    upper_quartiles = result.groupby("peer_cluster").p95.transform("quantile", 0.75)
    assert np.allclose(
        result.m2_peer[result.p95 < upper_quartiles],
        upper_quartiles[result.p95 < upper_quartiles],
    )
    weighted_sum = sum(
        result[method] * np.choose(result.is_constrained, weights)
        for method, weights in METHOD_WEIGHTS.items()
    )
    assert np.allclose(result.raw_potential, weighted_sum)
    exported_predictions = collect_by_key(
        lake.read_csv(tables.PREDICTIONS), "outlet_id", PREDICTION_COLUMN
    )
    assert all(
        float(exported_predictions[outlet_id]) == liters
        for outlet_id, liters in result[PREDICTION_COLUMN].items()
    )

    assert main(["explain", f"--lake={lake.root}"]) == 0
    contributions_by_outlet = (
        lake.read(tables.CONTRIBUTIONS).toPandas().groupby("outlet_id")
    )
    reconstructed_predictions = (
        contributions_by_outlet.base_value.first()
        + contributions_by_outlet.contribution.sum()
    )
    assert np.allclose(reconstructed_predictions, result.ml_prediction)
