"""Round-trip tests for source files and stored tables."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from brimline.queries import ingestion, sql
from brimline.sources import delivery, versioned
from brimline.sources.files import Journal, MissingTable
from brimline.sources.inputs import Inputs
from brimline.sources.versioned import VersionedTable
from tests.support import assert_same_table, collect_by_key, data_dir, run_sql, settings


def create_key_value_df(spark, values):
    return spark.createDataFrame(list(values.items()), "key int, value long")


def test_line_numbers_are_preserved_across_file_splits(spark, folder):
    files = {
        "transactions/large file+100%.csv": [
            f"line {n}" if n % 7 else "" for n in range(1, 3001)
        ],
        "transactions/2025/small.csv": ["a,b", "é"],
        "notes/other.csv": ["x"],
    }
    for name, lines in files.items():
        path = Path(folder.path, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\r\n".join(lines).encode())
    Path(folder.path, "holiday_list_final.csv").write_text("loose\n")
    Path(folder.path, "transactions/ignored.txt").write_text("not CSV\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        actual = sorted(delivery.read_lines(folder).collect())
    files["holidays/holiday_list_final.csv"] = ["loose"]
    assert actual == sorted(
        (name, line_no, line)
        for name in files
        for line_no, line in enumerate(files[name], start=1)
    )


def test_no_lines_are_lost_when_split_size_changes_after_scan(spark, folder):
    lines = [f"line {line_no}" for line_no in range(1, 5001)]
    (folder / "transactions/large.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9_000}):
        lines_df = delivery.read_lines(folder)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        assert collect_by_key(lines_df, "line_no", "line_text") == dict(
            enumerate(lines, start=1)
        )


def test_duplicate_file_names_are_rejected(folder):
    for name in ("transactions_1.csv", "transactions/transactions_1.csv"):
        (folder / name).write_text(name)
    with pytest.raises(PySparkException, match="Two delivered files are named"):
        delivery.read_lines(folder)


@pytest.mark.parametrize("query", [ingestion.bronze_ingest, ingestion.csv_scan])
def test_ingesting_csv_files_matches_sql_over_stored_lines(spark, folder, query):
    lines_pdf = pd.read_parquet(
        Path(data_dir("sf0.01"), "extract_lines.parquet")
    ).drop_duplicates()
    for name, file_pdf in lines_pdf.groupby("file_name"):
        lines = dict(zip(file_pdf.line_no, file_pdf.line_text))
        (folder / name).write_text(
            "\n".join(lines.get(n + 1, "") for n in range(max(lines)))
        )
    expected = run_sql(sql.build_statement(query.__name__), data_dir("sf0.01"))
    assert_same_table(query(spark, folder.path), expected)


def test_csv_export_round_trips_malformed_ids(spark, lake):
    # Synthetic malformed IDs.
    rows = [("", "1"), (None, "2"), (' a,"b"\r\nc\\', "3"), ("#x", None), ("null", "5")]
    lake.write_csv("export", spark.createDataFrame(rows, "id string, value string"))
    assert set(lake.read_csv("export").collect()) == set(rows)


def test_partially_written_table_is_treated_as_missing(lake):
    (lake.folder("gold") / "part-0.parquet").write_text("cut short")
    assert not lake.has("gold")
    with pytest.raises(MissingTable, match="gold is missing"):
        lake.read("gold")


def test_missing_optional_inputs_use_defaults(spark, folder, caplog):
    reader = Inputs(spark, folder.path)
    assert len(reader.distributors()) == 10
    assert "No distributors table" in caplog.text
    assert reader.read_optional("poi_responses").count() == 0


def test_context_manager_deletes_only_folders_it_created(folder):
    with (folder / "new").created_for_block() as temp_folder:
        (temp_folder / "file").write_text("")
    assert not temp_folder.exists()
    with pytest.raises(FileExistsError), folder.created_for_block():
        pass
    assert folder.exists()


def test_journal_rejects_commit_from_stale_state(folder):
    journal = Journal(folder)
    journal.record({"step": "first"})
    stale_state = journal.latest()
    journal.record(stale_state | {"step": "second"})
    with pytest.raises(FileExistsError):
        journal.record(stale_state | {"step": "rival"})
    assert journal.latest()["step"] == "second"


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, folder):
        table = VersionedTable(folder, "key % 2")
        table.append(create_key_value_df(spark, {1: 10, 2: 20, 3: 30}), batch="first")
        return table

    def test_upsert_rewrites_only_affected_partitions(self, spark, table):
        even_files = table.read([0]).inputFiles()
        table.upsert(create_key_value_df(spark, {3: 31, 5: 50}), ["key"])
        assert collect_by_key(table.read(), "key", "value") == {
            1: 10,
            2: 20,
            3: 31,
            5: 50,
        }
        assert table.read([0]).inputFiles() == even_files
        assert [Path(path).name for path in table.superseded_folders()] == ["part=1"]

    def test_merge_is_idempotent_per_batch(self, spark, table):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("value").alias("value"))

        for batch_id in (7, 3, 7, "first"):
            table.merge(create_key_value_df(spark, {1: 1}), sum_by_key, batch_id)
        assert collect_by_key(table.read(), "key", "value") == {1: 12, 2: 20, 3: 30}

    def test_replace_can_empty_a_partition(self, spark, table):
        table.replace(
            ["key"],
            create_key_value_df(spark, {2: 0}),
            create_key_value_df(spark, {7: 70}),
        )
        assert collect_by_key(table.read(), "key", "value") == {1: 10, 3: 30, 7: 70}
        assert table.read([0]).count() == 0

    def test_failed_merge_preserves_previous_version(self, spark, table):
        def failing_merge(df):
            return df.withColumn("value", raise_error("disk full").cast("long"))

        with pytest.raises(PySparkException, match="disk full"):
            table.merge(create_key_value_df(spark, {1: 1}), failing_merge, batch=2)
        assert collect_by_key(table.read(), "key", "value") == {1: 10, 2: 20, 3: 30}
        assert not table.has_batch(2)

    def test_state_size_stays_bounded_across_batches(self, spark, table, monkeypatch):
        monkeypatch.setattr(versioned, "_FOLDERS_PER_VERSION", 3)
        for batch_id in (0, 1, 3, 4, 2, 5):
            table.append(
                create_key_value_df(spark, {10 + batch_id: batch_id}), batch_id
            )
        table.upsert(create_key_value_df(spark, {12: -1}), ["key"])
        state = Journal(table.folder / "versions").latest()
        assert state["batch_ranges"] == [[0, 5]] and len(state["folders"]) <= 3
        expected = (
            {1: 10, 2: 20, 3: 30}
            | {10 + batch_id: batch_id for batch_id in range(6)}
            | {12: -1}
        )
        assert collect_by_key(table.read(), "key", "value") == expected

    def test_read_before_first_write_raises(self, folder):
        with pytest.raises(MissingTable):
            VersionedTable(folder / "nothing").read()
