"""Streaming jobs match the batch results despite out-of-order rows and a failed micro-batch."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from brimline.cleaning.recipes import located
from brimline.queries import sql
from brimline.session import BROADCAST_BYTES
from brimline.sources.datasets import COORDINATES
from brimline.streaming import acquisition, transactions
from tests import odd_tables
from tests.odd_tables import VALID_LINE, HEADER
from tests.support import (
    assert_same_table,
    collect_by_key,
    run_sql,
    settings,
    shuffled_rows,
    stopping_before,
)


def poi_counts(folder, data):
    return acquisition.PoiCountJob(folder, located(data.recipe(COORDINATES).kept()))


# Reference SQL name -> (job factory, last table the job commits).
JOBS = {
    "clean_transactions": (transactions.TransactionRouter, "quarantine"),
    "monthly_rollup_with_lateness": (transactions.MonthlyRollup, "monthly"),
    "constraint_states": (transactions.ConstraintWatch, "constraints"),
    "daily_reject_rates": (transactions.RejectRates, "reject_rates"),
    "resent_transactions": (
        lambda folder, data: transactions.DuplicateDetector(folder),
        "repeats",
    ),
    "weather_cache": (
        lambda folder, data: acquisition.WeatherCache(folder),
        "seen_responses",
    ),
    "poi_radius_counts": (poi_counts, "elements"),
}


@pytest.mark.parametrize("result", JOBS)
def test_stream_matches_batch_after_out_of_order_rows_and_restart(
    odd_dir, odd_data, folder, result
):
    job_factory, last_table = JOBS[result]
    job = job_factory(folder / "job", odd_data)
    landing_dir = Path(folder.path, "landing")
    landing_dir.mkdir()
    rows = sorted(odd_tables.TABLES[job.table], key=lambda row: row[0], reverse=True)
    # Split between two duplicate rows or keys so that the earlier record arrives last.
    split_idx = max(
        n for n in range(1, len(rows)) if rows[n][1:-1] == rows[n - 1][1:-1]
    )

    pq.write_table(
        odd_tables.to_arrow_table(job.table, rows[:split_idx]),
        landing_dir / "first.parquet",
    )
    job.catch_up(str(landing_dir))
    pq.write_table(
        odd_tables.to_arrow_table(job.table, rows[split_idx:]),
        landing_dir / "second.parquet",
    )
    with stopping_before(last_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up(str(landing_dir))

    restarted_job = job_factory(folder / "job", odd_data)
    restarted_job.catch_up(str(landing_dir))
    expected = run_sql(sql.build_statement(result), odd_dir)
    assert_same_table(restarted_job.read().select(expected.column_names), expected)


def test_each_file_path_is_ingested_exactly_once(odd_data, folder):
    job = transactions.FileIntake(folder / "job", odd_data)

    def write_csv(name, *lines):
        (folder / name).write_text("\n".join([HEADER, *lines]))

    write_csv("landing/east/jan.csv", VALID_LINE, "", "broken", VALID_LINE)
    write_csv("landing/west/jan.csv", "", VALID_LINE)
    write_csv("landing/east/empty.csv")
    with stopping_before("ledger"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up((folder / "landing").path)
    job.catch_up((folder / "landing").path)
    write_csv("moved/east/jan.csv", VALID_LINE, "", "broken", VALID_LINE)
    write_csv("moved/b 1.csv", "broken")
    job.catch_up((folder / "moved").path)

    assert sorted(job.read().collect()) == [
        ("transactions/b 1.csv", 1, 0, 1, 0.0),
        ("transactions/east/jan.csv", 3, 2, 1, 25.0),
        ("transactions/west/jan.csv", 1, 1, 0, 12.5),
    ]
    assert collect_by_key(job.store.silver.read(), "line_no").keys() == {2, 3, 5}
    assert job.store.quarantine.read().count() == 2


def test_duplicate_detection_skips_unrelated_history_files(spark, folder):
    def create_transactions_df(*rows):
        values = [
            (row_id, "OUT_00001", 2024, month, "D", "S", volume, 1.0, None)
            for row_id, month, volume in rows
        ]
        return spark.createDataFrame(
            odd_tables.to_arrow_table("outlet_transactions", values)
        )

    job = transactions.DuplicateDetector(folder)
    job.apply(create_transactions_df((1, 1, 1.0), (2, 7, 2.0)), 0)
    unrelated_files = [
        *job.history.read().inputFiles(),
        *job.index.read([7]).inputFiles(),
    ]
    job.apply(create_transactions_df((3, 1, 3.0), (4, 2, 4.0)), 1)
    assert len(unrelated_files) == 3
    for file in unrelated_files:
        Path(urlparse(file).path).write_text(
            "Spoilt for the test, so that opening it fails."
        )
    job.apply(create_transactions_df((5, 1, 3.0), (6, 1, 6.0), (0, 1, 6.0)), 2)
    assert collect_by_key(job.read(), "row_id", "first_row_id") == {5: 3, 6: 0}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["large", "small"])
def test_duplicate_detection_shuffle_is_bounded_per_transaction(
    spark, folder, broadcast_bytes
):
    def create_transactions_df(start_id, num_rows):
        return spark.range(start_id, start_id + num_rows, numPartitions=2).selectExpr(
            *[
                "id AS row_id",
                "'OUT_00001' AS outlet_id",
                "2024 AS txn_year",
                "1 AS txn_month",
            ],
            *[
                "'D' AS distributor_id",
                "'S' AS sku_id",
                "double(id % 4990) AS volume_liters",
            ],
            "1d AS total_bill_value",
        )

    job = transactions.DuplicateDetector(folder)
    job.apply(create_transactions_df(0, 100), 0)
    with settings(spark, {BROADCAST_BYTES.setting: broadcast_bytes}):
        with shuffled_rows(spark) as shuffled_row_count:
            job.apply(create_transactions_df(100, 4_900), 1)
    assert collect_by_key(job.read(), "row_id", "first_row_id") == {
        4_990 + n: n for n in range(10)
    }
    # If even the duplicate fingerprints exceed the broadcast threshold, their joins also shuffle.
    assert shuffled_row_count() <= (1.2 if broadcast_bytes else 6) * 5_000
