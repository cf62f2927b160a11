"""Streaming jobs for transactions. The outlet roster and distributors are static reference data."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    make_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from brimline.cleaning.raw_data import RawData
from brimline.estimation.rules import with_rule_estimates
from brimline.features.history import (
    LAST_MONTH_INDEX,
    MONTH_INDEX_EXPR,
    compute_history_features,
    finalize_monthly_totals,
    merge_totals,
    aggregate_monthly_totals,
)
from brimline.features.matrix import ATTRIBUTE_COLUMNS, encode_attributes
from brimline.functions.dates import utc_date
from brimline.operators.frames import materialize
from brimline.operators.lookup import Lookup
from brimline.operators.quality import CHECK_NO_COL, Checked, find_duplicate_keys
from brimline.operators.repair import nans_to_null
from brimline.plans.partitioning import bucket_count
from brimline.plans.transaction_store import TransactionStore, validate_records
from brimline.session import computed_once, run_concurrently
from brimline.sources import delivery
from brimline.sources.datasets import OUTLETS, TRANSACTIONS
from brimline.sources.files import Folder
from brimline.sources.versioned import VersionedTable, hash_bucket
from brimline.streaming.job import StreamJob

# An accounting month closes at the start of this day of the following month.
MONTH_CLOSE_DAY = 16
# The quarter index of an unvalidated row, or 0 if it falls outside the history window.
_TXN_QUARTER_EXPR = f"if({MONTH_INDEX_EXPR} BETWEEN 1 AND {LAST_MONTH_INDEX}, ceil({MONTH_INDEX_EXPR} / 3), 0)"
_BATCH_QUARTER_PARTITION_EXPR = (
    f"batch * {LAST_MONTH_INDEX // 3 + 1} + {_TXN_QUARTER_EXPR}"
)
_FINGERPRINT_BYTES = 24


class ValidatingStreamJob(StreamJob):
    """Base job that validates transactions against the outlet roster and distributors in ``data``."""

    table = TRANSACTIONS.table

    def __init__(self, folder: Folder, data: RawData) -> None:
        super().__init__(folder)
        self.data = data

    def check(self, df: DataFrame) -> Checked:
        return self.data.recipe(TRANSACTIONS, df).checked()

    def clean(self, df: DataFrame) -> DataFrame:
        return self.data.recipe(TRANSACTIONS, df).kept()


class TransactionRouter(ValidatingStreamJob):
    """Routes each incoming transaction to the silver or quarantine table."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        TransactionStore(self.folder).add(self.check(batch_df), batch_id)

    def read(self) -> DataFrame:
        return TransactionStore(self.folder).read()


class FileIntake(ValidatingStreamJob):
    """Ingests and cleans transaction CSV files, recording per-file metrics in a ledger.

    Files are identified by their path relative to the landing folder. A redelivered path is
    skipped, even if the landing folder has since moved.
    """

    def __init__(self, folder: Folder, data: RawData) -> None:
        super().__init__(folder, data)
        self.store = TransactionStore(folder)
        self.ledger = VersionedTable(folder / "ledger")

    def source(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        raw_df = delivery.with_file_metadata(
            reader.options(**delivery.CSV_READ_OPTIONS).text(landing_path)
        )
        relative_path = delivery.relative_path(Folder(self.folder.spark, landing_path))
        return raw_df.withColumn("path", relative_path)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.ledger.has_batch(batch_id):
            return
        lines = delivery.number_lines(
            batch_df, concat(lit(f"{TRANSACTIONS.name}/"), "path")
        )
        if self.ledger.exists():
            lines = Lookup.of_keys(self.ledger.read(), "file_name").join(lines, "anti")
        validation = validate_records(delivery.split_records(lines), self.data)
        validation = replace(validation, rows=materialize(validation.rows))
        self.store.add(validation, batch_id)

        is_valid = col(CHECK_NO_COL).isNull()
        file_metrics = validation.rows.groupBy("file_name").agg(
            count("*").alias("data_lines"),
            count_if(is_valid).alias("clean_rows"),
            count_if(~is_valid).alias("rejected_rows"),
            F.sum(when(is_valid, col("volume_liters")).otherwise(0.0)).alias(
                "clean_liters"
            ),
        )
        self.ledger.append(file_metrics, batch_id)

    def read(self) -> DataFrame:
        return self.ledger.read()


class MonthlyRollup(ValidatingStreamJob):
    """Maintains monthly totals per outlet, tracking rows and volume received after month close."""

    def __init__(self, folder: Folder, data: RawData) -> None:
        super().__init__(folder, data)
        self.totals = VersionedTable(folder / "monthly", MONTH_INDEX_EXPR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        close_date = add_months(
            make_date("txn_year", "txn_month", lit(MONTH_CLOSE_DAY)), 1
        )
        is_late = utc_date(col("received_at")) >= close_date
        late_columns = {
            "late_rows": is_late.cast("long"),
            "late_liters": when(is_late, col("volume_liters")).otherwise(0.0),
        }
        late_aggs = {name: F.sum(name) for name in late_columns}
        totals = aggregate_monthly_totals(
            self.clean(batch_df).withColumns(late_columns), extra=late_aggs
        )
        self.totals.merge(totals, partial(merge_totals, extra=late_aggs), batch_id)

    def read(self) -> DataFrame:
        return finalize_monthly_totals(self.totals.read())


class ConstraintWatch(ValidatingStreamJob):
    """Maintains the constraint flag and two rule-based ceiling estimates per outlet with purchases."""

    def __init__(self, folder: Folder, data: RawData) -> None:
        super().__init__(folder, data)
        buckets = bucket_count(data.outlet_ids.table)
        self.totals = VersionedTable(
            folder / "monthly", hash_bucket(buckets, "outlet_id")
        )
        self.watch = VersionedTable(
            folder / "constraints", hash_bucket(buckets, "outlet_id")
        )

    @computed_once
    def attributes(self) -> DataFrame:
        outlets = encode_attributes(self.data.recipe(OUTLETS).kept())
        return materialize(outlets.select("outlet_id", *ATTRIBUTE_COLUMNS))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals, buckets = self.totals.stage(
            aggregate_monthly_totals(self.clean(batch_df))
        )
        _, affected_outlets, attributes = run_concurrently(
            self.folder.spark,
            lambda: self.totals.merge(totals, merge_totals, batch_id),
            lambda: Lookup.of_keys(totals, "outlet_id"),
            lambda: self.attributes,
        )
        history = compute_history_features(
            finalize_monthly_totals(
                affected_outlets.join(self.totals.read(buckets), "semi")
            )
        )
        features = history.join(
            affected_outlets.join(attributes, "semi"), "outlet_id"
        ).fillna(0)
        estimates = with_rule_estimates(features).select(
            "outlet_id",
            col("txn_months_active").alias("months_active"),
            "is_constrained",
            "m1_quantile",
            "m3_uplift",
        )
        self.watch.upsert(estimates, ["outlet_id"], batch_id)

    def read(self) -> DataFrame:
        return self.watch.read()


class RejectRates(ValidatingStreamJob):
    """Tracks each distributor's daily reject rate to detect broken feeds."""

    def __init__(self, folder: Folder, data: RawData) -> None:
        super().__init__(folder, data)
        self.rates = VersionedTable(folder / "reject_rates", "year(received_day)")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_known_distributor = col("distributor_id").isin(list(self.data.distributors))
        row_counts = self.check(batch_df).rows.select(
            utc_date(col("received_at")).alias("received_day"),
            when(is_known_distributor, col("distributor_id"))
            .otherwise("unknown")
            .alias("distributor_id"),
            lit(1).alias("total_rows"),
            col(CHECK_NO_COL).isNotNull().cast("int").alias("rejected_rows"),
        )
        self.rates.merge(
            _compute_daily_reject_rates(row_counts),
            _compute_daily_reject_rates,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.rates.read()


class DuplicateDetector(StreamJob):
    """Detects duplicate raw transactions, regardless of arrival delay or order.

    The history is partitioned by batch and quarter, and a narrow index maps fingerprints to those
    partitions. Duplicates share a year and month, so each batch probes the index only for its own
    quarters and reads only the history partitions that contain a match.
    """

    table = TRANSACTIONS.table

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.history = VersionedTable(
            folder / "history", _BATCH_QUARTER_PARTITION_EXPR, rebalance=False
        )
        self.index = VersionedTable(folder / "fingerprints", "quarter", rebalance=False)
        self.repeats = VersionedTable(folder / "repeats", _TXN_QUARTER_EXPR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        content_columns = TRANSACTIONS.columns
        metadata_columns = {
            "fingerprint": xxhash64(*content_columns),
            "batch": lit(batch_id).cast("long"),
        }
        batch_df = nans_to_null(batch_df, ["volume_liters", "total_bill_value"])
        batch_df = batch_df.select("row_id", *content_columns).withColumns(
            metadata_columns
        )
        self._remember(batch_df, batch_id)
        # Find candidates by fingerprint, then compare full values to rule out hash collisions.
        candidates = self._with_shared_fingerprint(batch_df)
        first_row_id = col("repeat")["first"]
        duplicates = (
            find_duplicate_keys(candidates, content_columns, ["row_id"])
            .join(candidates, "inner")
            .where(col("row_id") > first_row_id)
            .select(
                "row_id", first_row_id.alias("first_row_id"), "txn_year", "txn_month"
            )
        )
        self.repeats.upsert(duplicates, ["row_id"], batch_id)

    def read(self) -> DataFrame:
        return self.repeats.read().select("row_id", "first_row_id")

    def _remember(self, batch_df: DataFrame, batch_id: int) -> None:
        index_exprs = [
            "fingerprint",
            f"{_TXN_QUARTER_EXPR} AS quarter",
            f"{self.history.rule} AS place",
        ]
        if self.history.exists() and not self.index.exists():
            # One-time backfill for stores created before the index was introduced.
            self.index.append(self.history.read().selectExpr(*index_exprs))
        self.index.append(batch_df.selectExpr(*index_exprs), batch_id)
        self.history.append(batch_df, batch_id)

    def _with_shared_fingerprint(self, batch_df: DataFrame) -> DataFrame:
        """Return stored rows with a duplicated fingerprint that may occur in ``batch_df``."""
        row_count, quarters, batch_partitions = batch_df.selectExpr(
            "count(*)",
            f"collect_set({_TXN_QUARTER_EXPR})",
            f"collect_set({self.history.rule})",
        ).first()
        index_df = self.index.read(quarters)
        # Prefilter the index with a broadcast join for small batches. For large ones, the join
        # would take more shuffles than the aggregation below.
        batch_keys = Lookup.of_stored(
            batch_df[["fingerprint"]], row_count * _FINGERPRINT_BYTES, "fingerprint"
        )
        if batch_keys.fits_broadcast:
            index_df = materialize(batch_keys.join(index_df, "semi"))
        counts = index_df.groupBy("fingerprint").agg(
            count("*").alias("copies"),
            bool_or(col("place").isin(batch_partitions)).alias("new"),
        )
        duplicate_keys = Lookup.of(
            counts.where("new AND copies > 1")[["fingerprint"]], "fingerprint"
        )
        (partitions,) = (
            duplicate_keys.join(index_df, "semi").agg(collect_set("place")).first()
        )
        return materialize(
            duplicate_keys.join(self.history.read(set(partitions)), "semi")
        )


def _compute_daily_reject_rates(counts: DataFrame) -> DataFrame:
    return counts.groupBy("received_day", "distributor_id").agg(
        F.sum("total_rows").alias("total_rows"),
        F.sum("rejected_rows").alias("rejected_rows"),
        (F.sum("rejected_rows") / F.sum("total_rows")).alias("reject_rate"),
    )
