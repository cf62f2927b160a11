"""End-to-end tests of the batch stages, including CLI runs and recovery from interruptions."""

import csv
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from brimline.cleaning.raw_data import RawData
from brimline.cli import main
from brimline.estimation.ensemble import METHOD_WEIGHTS, PREDICTION_COLUMN, RuleBased
from brimline.plans.bronze import land_lines
from brimline.plans.run import Run
from brimline.plans.silver import build_silver, read_quarantine
from brimline.queries import sql
from brimline.sources.datasets import DATASETS, HOLIDAYS, SEASONALITY, TRANSACTIONS
from brimline.sources.inputs import Inputs
from brimline.sources.lake import (
    ANALYSIS,
    MODEL_READY,
    OUTLET_FEATURES,
    POI_COUNTS,
    PREDICTIONS,
    bronze_path,
)
from tests.support import assert_same_table, collect_by_key, run_sql


def command(*args, **paths):
    return main([*args, *[f"--{name}={path}" for name, path in paths.items()]])


def test_resumed_run_matches_uninterrupted_run(spark, odd_dir, lake):
    def interrupt_after_poi_counts(table):
        if table == POI_COUNTS:
            raise KeyboardInterrupt

    written_tables = []
    run = Run(
        Inputs(spark, odd_dir),
        replace(lake, on_written=written_tables.append),
        RuleBased(),
    )
    with pytest.raises(KeyboardInterrupt):
        replace(
            run, lake=replace(lake, on_written=interrupt_after_poi_counts)
        ).execute()
    assert collect_by_key(run.status(), "stage", "written_in_run")["external"] is None

    report_df = run.execute()
    assert not [
        table
        for table in written_tables
        if table.startswith(("bronze", "silver", "quarantine"))
    ]
    assert_same_table(
        lake.read(MODEL_READY), run_sql(sql.build_statement("feature_matrix"), odd_dir)
    )
    assert_same_table(
        lake.read(POI_COUNTS),
        run_sql(sql.build_statement("external_features"), odd_dir),
    )
    assert_same_table(
        report_df.drop("check_no"), run_sql(sql.build_statement("output_gate"), odd_dir)
    )
    assert "distributor_id" not in lake.read(OUTLET_FEATURES).columns


def test_trained_run_blends_methods_and_exits_1_on_failed_validation(
    odd_dir, lake, caplog
):
    assert (
        command("run", "--trees=2", "--peer-groups=3", input=odd_dir, lake=lake.root)
        == 1
    )
    assert "Check id_format failed" in caplog.text
    for title in (
        "Failures per check",
        "Training on",
        "Percentiles",
        "Re-injected 5",
        "First",
    ):
        assert title in caplog.text

    analysis = lake.read(ANALYSIS).join(lake.read(MODEL_READY), "outlet_id").collect()
    exported = collect_by_key(
        lake.read_csv(PREDICTIONS), "outlet_id", PREDICTION_COLUMN
    )
    assert (len(analysis), len(exported)) == (9, 14)
    for row in analysis:
        blend = sum(
            row[name] * METHOD_WEIGHTS[name][row.is_constrained]
            for name in METHOD_WEIGHTS
        )
        expected = max(
            blend * row.dist_seasonality_jan_encoded, row.txn_avg_monthly_volume
        )
        assert row[PREDICTION_COLUMN] == pytest.approx(expected, abs=0.005)
        assert row[PREDICTION_COLUMN] == float(exported[row.outlet_id])
        assert min(row.m2_peer, row.m4_ml_ceiling) >= row.txn_p95_monthly_volume


def test_csv_only_run_passes_output_validation(tmp_path, lake):
    outlets = [("OUT_00001", "Small", "Kiosk", 1), ("OUT_00002", "NA", "Kiosk", "2.0")]
    sales = [
        (f"OUT_0000{n % 2 + 1}", 2025, n, "DIST_W_02", "SKU_01", 90 * n, 5)
        for n in (1, 2, 3)
    ]
    files = {
        "outlet_master.csv": outlets * 2,
        "outlet_coordinates/west.csv": [
            ("OUT_00001", 7.0, 80.0),
            ("OUT_00002", 80.0, 7.001),
        ],
        "transactions_2025.csv": [*sales, ("OUT_00001", "last year")],
    }
    for dataset, (name, rows) in zip(DATASETS, files.items()):
        path = Path(tmp_path, "input", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("w", newline="") as file:
            csv.writer(file).writerows(
                [[field.header for field in dataset.fields], *rows]
            )

    assert (
        command(
            "--quiet", "run", "--rule-based", input=tmp_path / "input", lake=lake.root
        )
        == 0
    )
    outlet = collect_by_key(lake.read(MODEL_READY), "outlet_id")["OUT_00002"]
    assert (outlet.outlet_cooler_count, outlet.pop_outlets_500m, outlet.poi_total) == (
        2,
        1,
        0,
    )
    assert sorted(read_quarantine(lake).select("file_name", "line_no").collect()) == [
        ("outlet_master/outlet_master.csv", 4),
        ("outlet_master/outlet_master.csv", 5),
        ("transactions/transactions_2025.csv", 5),
    ]
    failures_df = lake.read_report("failures_per_check/transactions")
    assert collect_by_key(failures_df, "check_no", "rows_failed") == {
        1: 1
    } | dict.fromkeys(range(2, 10), 0)

    # An incremental update merges the late-arriving file and skips files already ingested.
    with Path(tmp_path, "input", "transactions_late.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [[field.header for field in TRANSACTIONS.fields], sales[0]]
        )
    assert command("--quiet", "update", input=tmp_path / "input", lake=lake.root) == 0
    totals = collect_by_key(lake.read(MODEL_READY), "outlet_id", "txn_total_volume_all")
    assert totals == {"OUT_00001": 180, "OUT_00002": 450}
    assert read_quarantine(lake).count() == 3

    # A rerun on an empty input directory fails before modifying the lake.
    paths_before = sorted(Path(lake.root).rglob("*"))
    (tmp_path / "nothing").mkdir()
    assert (
        command("run", "--rule-based", input=tmp_path / "nothing", lake=lake.root) == 2
    )
    assert sorted(Path(lake.root).rglob("*")) == paths_before


@pytest.mark.parametrize(
    ("stage", "table"),
    [
        ("external", "silver/outlet_coordinates"),
        ("model", MODEL_READY),
        ("gate", PREDICTIONS),
    ],
)
def test_stage_exits_2_on_missing_input(odd_dir, lake, caplog, stage, table):
    assert command("stage", stage, input=odd_dir, lake=lake.root) == 2
    assert f"{table} is missing" in caplog.text


def test_rerun_with_valid_data_clears_quarantine(odd_data, lake):
    build_silver(odd_data, lake, [HOLIDAYS])
    assert read_quarantine(lake, [HOLIDAYS]).count() > 0
    valid_df = odd_data.read(HOLIDAYS).where("row_id = 1")
    valid_data = RawData(lambda dataset: valid_df, odd_data.read_distributors)
    build_silver(valid_data, lake, [HOLIDAYS])
    assert read_quarantine(lake, [HOLIDAYS]).count() == 0


def test_bronze_table_is_cleared_when_dataset_is_no_longer_delivered(
    spark, odd_dir, lake, caplog
):
    lines_df = Inputs(spark, odd_dir).read("extract_lines")
    assert set(land_lines(lines_df, lake)) == {TRANSACTIONS, SEASONALITY}
    with caplog.at_level(logging.WARNING):
        land_lines(lines_df.where("file_name LIKE 'transactions/%'"), lake)
    assert "No files were delivered for seasonality" in caplog.text
    assert lake.read(bronze_path(SEASONALITY)).count() == 0


def test_query_command_saves_result(spark, odd_dir, tmp_path):
    assert (
        command("query", "holiday_features", input=odd_dir, save=tmp_path / "result")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).collect() == [(5, 2, 2, 1)]
