"""Test that repeated, corrected or interrupted incremental loads store each row exactly once."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from brimline.cleaning.raw_data import RawData
from brimline.cleaning.recipes import located
from brimline.enrichment.density import compute_outlet_density
from brimline.operators.quality import FAILURE_REASON_COL, apply_checks
from brimline.plans.incremental import DensityTable, FeatureTable, MonthlyTable
from brimline.plans.partitioning import bucket_count
from brimline.plans.transaction_store import TransactionStore, load_delivery
from brimline.queries import sql
from brimline.session import OUTLETS_PER_BUCKET
from brimline.sources.datasets import COORDINATES, OUTLETS, TABLE_SCHEMAS, TRANSACTIONS
from brimline.sources.versioned import VersionedTable
from tests.odd_tables import VALID_LINE, HEADER
from tests.support import (
    Stopped,
    assert_same_table,
    collect_by_key,
    counting_fact_rows,
    run_sql,
    settings,
    stopping_before,
)


def make_delivery_lines(spark, **files):
    lines = [
        (f"transactions/{name}.csv", line_no, line)
        for name, data in files.items()
        for line_no, line in enumerate([HEADER, *data], start=1)
    ]
    return spark.createDataFrame(lines, TABLE_SCHEMAS["extract_lines"])


@contextmanager
def sparing(share, *tables):
    """Assert that the block leaves at least ``share`` of each table's files unread and intact."""
    initial_files = [set(table.read().inputFiles()) for table in tables]
    read_files = set()
    original_read = VersionedTable.read

    def read_and_track(table, partitions=None):
        df = original_read(table, partitions)
        read_files.update(df.inputFiles())
        return df

    with patch.object(VersionedTable, "read", read_and_track):
        yield
    for table, files in zip(tables, initial_files):
        assert (
            len((files - read_files) & set(table.read().inputFiles()))
            >= share * len(files)
            > 0
        )


@pytest.fixture(scope="module")
def no_roster(odd_data):
    def read(dataset):
        return (
            odd_data.read(dataset).limit(0)
            if dataset == OUTLETS
            else odd_data.read(dataset)
        )

    return RawData(read, odd_data.read_distributors)


def test_reloading_file_replaces_its_silver_and_quarantine_rows(
    spark, odd_data, folder
):
    first_df = make_delivery_lines(
        spark, fixed=["broken", VALID_LINE], emptied=[VALID_LINE], kept=["broken"]
    )
    store = load_delivery(first_df, odd_data, folder)
    second_df = make_delivery_lines(
        spark, fixed=[VALID_LINE], emptied=[], new=[VALID_LINE]
    )
    with sparing(0.5, store.quarantine):
        load_delivery(second_df, odd_data, folder)

    assert collect_by_key(store.silver.read(), "file_name", "line_no") == {
        "transactions/fixed.csv": 2,
        "transactions/new.csv": 2,
    }
    assert collect_by_key(store.quarantine.read(), "file_name", "field_values") == {
        "transactions/kept.csv": ["broken"]
    }


def test_reload_after_quarantine_replay_creates_no_duplicates(
    spark, odd_data, no_roster, folder
):
    lines_df = make_delivery_lines(
        spark, a=[VALID_LINE], b=[VALID_LINE], c=[VALID_LINE]
    )
    load_delivery(lines_df, no_roster, folder)
    TransactionStore(folder).replay_unknown_outlets(odd_data)
    assert (
        list(
            collect_by_key(
                TransactionStore(folder).read(), "file_name", FAILURE_REASON_COL
            ).values()
        )
        == [None] * 3
    )
    assert load_delivery(lines_df, odd_data, folder).read().count() == 3


def test_replay_recovers_from_crash_and_is_idempotent(
    odd_dir, odd_data, no_roster, folder
):
    store = TransactionStore(folder)
    store.add(no_roster.recipe(TRANSACTIONS).checked(), batch=1)
    other_quarantine_files = set(store.quarantine.read([0]).inputFiles())
    with stopping_before("quarantine"), pytest.raises(Stopped):
        store.replay_unknown_outlets(odd_data)
    with sparing(1.0, store.silver):
        store.replay_unknown_outlets(odd_data)
    assert other_quarantine_files <= set(store.quarantine.read().inputFiles())
    expected = run_sql(sql.build_statement("clean_transactions"), odd_dir)
    assert_same_table(store.read().select(expected.column_names), expected)

    files_before = sorted(store.read().inputFiles())
    store.replay_unknown_outlets(odd_data)
    assert sorted(store.read().inputFiles()) == files_before


def test_refresh_recovers_from_crash_and_is_idempotent(odd_dir, odd_data, folder):
    table = FeatureTable(folder, buckets=8)
    raw_df = odd_data.read(TRANSACTIONS)
    batch_dfs = [raw_df.where(f"row_id % 2 = {parity}") for parity in (0, 1)]
    first_batch, second_batch = (
        odd_data.recipe(TRANSACTIONS, df).checked() for df in batch_dfs
    )
    table.refresh(first_batch, 1)
    with stopping_before("features"), pytest.raises(Stopped):
        table.refresh(second_batch, 2)
    table.refresh(second_batch, 2)
    table.refresh(second_batch, 2)
    expected = run_sql(sql.build_statement("transaction_features"), odd_dir)
    assert_same_table(table.read().select(expected.column_names), expected)


@pytest.mark.parametrize(
    "take_in",
    [
        lambda folder, checked: TransactionStore(folder).add(checked, 1),
        lambda folder, checked: MonthlyTable(folder).merge(checked, 1),
        lambda folder, checked: FeatureTable(folder, buckets=8).refresh(checked, 1),
    ],
    ids=["store", "months", "features"],
)
def test_load_scans_input_once_without_caching(spark, odd_data, folder, take_in):
    no_caching = patch.object(
        type(spark.range(0)), "persist", side_effect=AssertionError
    )
    with no_caching, counting_fact_rows(spark) as rows_read:
        take_in(folder, odd_data.recipe(TRANSACTIONS).checked())
    checked = odd_data.recipe(TRANSACTIONS).checked()
    assert rows_read.value == checked.rows.count()
    quarantine_df = VersionedTable(folder / "quarantine").read()
    assert_same_table(quarantine_df[checked.failed.columns], checked.failed)


def test_reloaded_outlets_are_not_double_counted(odd_dir, odd_data, folder):
    table = DensityTable(folder, buckets=8)
    outlets_df = located(odd_data.recipe(COORDINATES).kept())
    table.add(outlets_df.where("outlet_id = 'OUT_00003'"), 1)
    with stopping_before("ids"), pytest.raises(Stopped):
        table.add(outlets_df, 2)
    table.add(outlets_df, 3)
    expected = run_sql(sql.build_statement("neighbor_counts"), odd_dir)
    assert_same_table(table.read().select(expected.column_names), expected)
    assert table.read().where("last_load = 3").count() == 0


def test_small_batch_skips_most_feature_table_files(spark, folder):
    def make_purchases(num_outlets, month):
        values = f"2025, {month}, 'DIST_W_01', 'SKU_01', 10D, 20D".split(", ")
        df = spark.range(num_outlets).selectExpr(
            "id", "format_string('OUT_%05d', id)", *values
        )
        return apply_checks(df.toDF("row_id", *TRANSACTIONS.columns), [])

    with settings(spark, {OUTLETS_PER_BUCKET.setting: 100}):
        table = FeatureTable(folder, bucket_count(spark.range(10_000)))
    table.refresh(make_purchases(10_000, month=1), 1)
    with sparing(0.7, table.features, table.totals, table.history.silver):
        table.refresh(make_purchases(30, month=2), 2)
    counts_df = table.read().groupBy("txn_months_active").count()
    assert collect_by_key(counts_df, "txn_months_active", "count") == {1: 9_970, 2: 30}


def test_small_batch_skips_most_density_table_files(spark, folder):
    # A grid of 100 outlets per row, spaced about 1 km apart and spanning the antimeridian.
    grid_df = spark.range(5_030).selectExpr(
        "string(id) AS outlet_id",
        "7D + (id DIV 100) * 0.0093 AS latitude",
        "pmod(359.9D + id % 100 * 0.0093, 360) - 180 AS longitude",
    )
    table = DensityTable(folder, buckets=60)
    table.add(grid_df.where("outlet_id < 5000"), 1)
    with sparing(0.6, table.counts):
        table.add(grid_df.where("outlet_id >= 5000"), 2)
    expected = compute_outlet_density(grid_df)
    assert_same_table(table.read().select(expected.columns), expected)
