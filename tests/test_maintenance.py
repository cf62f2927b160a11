"""Test that compaction and rebucketing change a store's file layout but preserve its rows."""

from unittest.mock import patch

import pytest

from brimline.cli import main
from brimline.plans.incremental import FeatureTable
from brimline.plans.maintenance import maintain_store
from brimline.plans.transaction_store import TransactionStore
from brimline.queries import sql
from brimline.sources import versioned
from brimline.sources.datasets import TRANSACTIONS
from brimline.sources.files import Journal
from brimline.sources.versioned import VersionedTable, hash_bucket
from tests.support import Stopped, assert_same_table, run_sql, stopping_before


def ids(df):
    return sorted(row["id"] for row in df.collect())


def split_validated_transactions(data):
    splits = [
        data.read(TRANSACTIONS).where(f"row_id % 2 = {parity}") for parity in (0, 1)
    ]
    return [data.recipe(TRANSACTIONS, df).checked() for df in splits]


def test_compaction_merges_small_folders_and_skips_full_ones(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "_FOLDERS_PER_VERSION", 2)
    table = VersionedTable(folder, "id % 2")
    table.append(spark.range(10_000))
    large_files = set(table.read().inputFiles())
    for key in (10_000, 10_001, 10_002):
        table.append(spark.range(key, key + 1))

    assert table.compact(full_bytes=5_000) == 2
    assert (
        large_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 4
    )
    assert (table.compact(full_bytes=5_000), table.version) == (0, 5)
    table.append(spark.range(10_003, 10_005))
    assert ids(table.read([0])) == list(range(0, 10_005, 2))
    assert ids(table.read([1])) == list(range(1, 10_005, 2))


def test_batch_replay_is_idempotent_after_compaction(odd_dir, odd_data, folder):
    store = TransactionStore(folder)
    batches = split_validated_transactions(odd_data)
    for batch_id, batch in enumerate(batches):
        store.add(batch, batch_id)
    stats = maintain_store(folder, buckets=3)
    assert stats.keys() == {"silver", "quarantine"} and stats["silver"] == (2, 1, 2)
    store.add(batches[1], 1)
    expected = run_sql(sql.build_statement("clean_transactions"), odd_dir)
    assert_same_table(store.read().select(expected.column_names), expected)


def test_incremental_load_uses_new_bucket_count(odd_dir, odd_data, folder):
    table, (first_batch, second_batch) = FeatureTable(
        folder, buckets=1
    ), split_validated_transactions(odd_data)
    table.refresh(first_batch, 1)
    with stopping_before("totals"), pytest.raises(Stopped):
        maintain_store(folder, buckets=5)
    table.refresh(second_batch, 2)
    maintain_store(folder, buckets=5)

    assert table.features.rule == table.totals.rule == hash_bucket(5, "outlet_id")
    assert 1 < len(table.read().inputFiles()) <= 5
    expected = run_sql(sql.build_statement("transaction_features"), odd_dir)
    assert_same_table(table.read().select(expected.column_names), expected)


@pytest.mark.parametrize("buckets", [None, 3], ids=["compact", "rebucket"])
def test_maintenance_aborts_when_concurrent_append_commits_first(
    spark, folder, buckets
):
    table = VersionedTable(folder / "table", hash_bucket(1, "id"))
    original_record = Journal.record
    table.append(spark.range(1))
    table.append(spark.range(1, 2))

    def append_before_commit(journal, state):
        with patch.object(Journal, "record", original_record):
            table.append(spark.range(2, 3))
        original_record(journal, state)

    with patch.object(Journal, "record", append_before_commit), pytest.raises(
        FileExistsError
    ):
        maintain_store(folder, buckets=buckets)
    assert ids(table.read()) == [0, 1, 2]


def test_maintain_command_requires_store_and_only_rebuckets_hashed_tables(
    spark, folder
):
    with patch("brimline.cli.build_session", return_value=spark):
        assert main(["--quiet", "maintain", f"--store={folder.path}"]) == 2
        table = VersionedTable(folder / "table", "id % 2")
        table.append(spark.range(0))
        assert (
            main(["--quiet", "maintain", f"--store={folder.path}", "--buckets=4"]) == 0
        )
    assert (table.rule, table.version) == ("id % 2", 1)
    with pytest.raises(ValueError, match="cannot have 4 buckets"):
        table.rebucket(4)
