"""Releases are immutable and exclude data received after their cutoff."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from brimline.cli import main
from brimline.plans.releases import ReleaseStore
from brimline.queries import operations, sql
from brimline.sources.datasets import TABLE_SCHEMAS
from brimline.sources.files import MissingTable
from tests.support import collect_by_key, data_dir, run_sql

CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def compute_expected_release(input_dir):
    """Return (basis, liters) by outlet and the valid transaction keys.

    Both are computed by running the reference SQL over all data in `input_dir`.
    """

    def fetch_rows(query_name):
        return run_sql(sql.build_statement(query_name), str(input_dir)).to_pylist()

    basis_by_outlet = {
        row["outlet_id"]: "constrained" if row["is_constrained"] else "unconstrained"
        for row in fetch_rows("constraint_flags")
    }
    release = {
        row["outlet_id"]: (
            basis_by_outlet.get(row["outlet_id"], "reinjected"),
            row["maximum_monthly_liters"],
        )
        for row in fetch_rows("complete_predictions")
    }
    return release, {
        (row["outlet_id"], row["row_id"]) for row in fetch_rows("kept_transactions")
    }


def test_previous_release_uses_only_data_received_before_cutoff(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(input_dir, f"{name}.parquet"))
        if "received_at" in table.column_names:
            received_at = table["received_at"].cast(pa.timestamp("us", "UTC"))
            table = table.filter(pc.less(received_at, CUTOFF))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    (previous, previous_keys), (current, current_keys) = compute_expected_release(
        tmp_path
    ), compute_expected_release(input_dir)
    new_txn_counts = Counter(outlet for outlet, _ in current_keys - previous_keys)

    actual = collect_by_key(
        operations.release_comparison(spark, input_dir), "outlet_id"
    )
    assert previous.keys() < actual.keys() == current.keys()
    for outlet, row in actual.items():
        (old_basis, old_liters), (new_basis, new_liters) = (
            previous.get(outlet, ("absent", None)),
            current[outlet],
        )
        delta = None if old_liters is None else new_liters - old_liters
        expected = [
            outlet,
            old_basis,
            new_basis,
            old_liters,
            new_liters,
            delta,
            new_txn_counts[outlet],
        ]
        assert list(row) == pytest.approx(expected, abs=0.011)


def test_release_files_are_unchanged_by_later_builds(odd_dir, folder):
    command = [
        "release",
        f"--input={odd_dir}",
        f"--store={folder.path}",
        "--as-of=2025-10-01",
    ]
    assert main(command) == 0
    files = ReleaseStore(folder).read(CUTOFF).inputFiles()
    assert main([*command, "--since=2025-10-01T02:00+02:00"]) == 0
    assert ReleaseStore(folder).read(CUTOFF).inputFiles() == files
    assert main([*command[:-1], "--as-of=2025-10-01T00:00:00.000001"]) == 0
    assert ReleaseStore(folder).read(CUTOFF).inputFiles() == files
    assert len(ReleaseStore(folder).table.read().inputFiles()) > len(files) > 0
    with pytest.raises(MissingTable):
        ReleaseStore(folder).read(datetime(2024, 1, 1, tzinfo=UTC))
