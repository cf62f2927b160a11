"""Incrementally loaded silver and quarantine tables for transactions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from brimline.cleaning.raw_data import RawData
from brimline.cleaning.recipes import get_file_order_columns
from brimline.operators.frames import materialize, materialize_with_metrics
from brimline.operators.quality import (
    FAILURE_REASON_COL,
    REJECTED_AT_COL,
    SOURCE_DATASET_COL,
    Checked,
    InSet,
)
from brimline.plans.partitioning import FILE_PARTITION_EXPR
from brimline.sources import delivery
from brimline.sources.datasets import TRANSACTIONS
from brimline.sources.files import Folder
from brimline.sources.versioned import StagedWrite, VersionedTable, split

# For rows parsed from text, these columns are stored only in the quarantine table.
_RAW_TEXT_COLUMNS = ("dataset", "header", "field_values", "malformed")
# Rows rejected for an unknown outlet get their own partition, so a replay reads only those rows.
_UNKNOWN_OUTLET_REASON = InSet("outlet_id", ()).reason
_IS_UNKNOWN_OUTLET = f"{FAILURE_REASON_COL} <=> '{_UNKNOWN_OUTLET_REASON}'"
_QUARANTINE_PARTITION_EXPR = f"int({_IS_UNKNOWN_OUTLET})"


@dataclass(frozen=True)
class TransactionStore:
    """Stores each ingested transaction in exactly one of ``silver`` and ``quarantine``."""

    folder: Folder
    partition: str | None = None

    @property
    def silver(self) -> VersionedTable:
        return VersionedTable(self.folder / "silver", self.partition)

    @property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(
            self.folder / "quarantine", self.partition or _QUARANTINE_PARTITION_EXPR
        )

    def add(self, validation: Checked, batch: int | str) -> DataFrame:
        """Append a validated batch in one pass, and return its valid rows.

        Idempotent: retrying a batch, for example after an interruption, creates no duplicates.
        """
        if self.silver.has_batch(batch):
            self.quarantine.append(validation.rejects(TRANSACTIONS.name), batch)
            return validation.passed.drop(*_RAW_TEXT_COLUMNS)
        staged_valid, staged_rejected = self._drafts(validation)
        self.silver.append(staged_valid, batch)
        self.quarantine.append(staged_rejected, batch)
        return staged_valid.read()

    def replace_files(self, files: DataFrame, validation: Checked) -> None:
        """Replace all rows loaded from ``files`` with the rows in ``validation``."""
        self._finish_replay()
        staged_valid, staged_rejected = self._drafts(validation)
        self.silver.replace(["file_name"], files, staged_valid)
        self.quarantine.replace(["file_name"], files, staged_rejected)

    def read(self) -> DataFrame:
        """Return the union of silver and quarantine. Valid rows have a null failure reason."""
        return self.silver.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )

    def replay_unknown_outlets(self, raw_data: RawData) -> DataFrame:
        """Revalidate rows rejected for an unknown outlet against the roster in ``raw_data``.

        Rows that pass move to silver, and rows that now fail a later check get its failure reason.
        Returns the replayed rows. Replays are idempotent, and a retry completes an interrupted one.
        """
        self._finish_replay()
        metadata_columns = (FAILURE_REASON_COL, SOURCE_DATASET_COL, REJECTED_AT_COL)
        is_unknown_outlet = expr(_IS_UNKNOWN_OUTLET)
        partitions = [1] if self.quarantine.rule == _QUARANTINE_PARTITION_EXPR else None
        pending_df = (
            self.quarantine.read(partitions)
            .where(is_unknown_outlet)
            .drop(*metadata_columns)
        )
        validation = raw_data.recipe(TRANSACTIONS, pending_df).checked()
        replayed_df, metrics = materialize_with_metrics(
            validation.rows, changes=count_if(~is_unknown_outlet)
        )
        if metrics["changes"]:
            replay_no = lit(self._replays.version + 1)
            self._replays.append(
                replayed_df.where(~is_unknown_outlet).withColumn("replay_no", replay_no)
            )
            self._finish_replay()
        return replayed_df

    def _drafts(self, validation: Checked) -> list[StagedWrite]:
        df = validation.stamped(TRANSACTIONS.name)
        is_rejected = col(FAILURE_REASON_COL).isNotNull()
        raw_text = {
            name: when(is_rejected, col(name))
            for name in _RAW_TEXT_COLUMNS
            if name in df.columns
        }
        targets = [
            (self.silver, validation.passed.drop(*_RAW_TEXT_COLUMNS).columns),
            (self.quarantine, validation.rejects(TRANSACTIONS.name).columns),
        ]
        return split(df.withColumns(raw_text), is_rejected.cast("int"), targets)

    @property
    def _replays(self) -> VersionedTable:
        return VersionedTable(self.folder / "replays", "replay_no")

    def _finish_replay(self) -> None:
        """Apply the last logged replay to both tables as a named batch, without reading silver."""
        replay_no = self._replays.version
        batch = f"replay {replay_no}"
        if replay_no and not self.quarantine.has_batch(batch):
            validation = Checked(
                self._replays.read([replay_no]).drop("replay_no"), checks=[]
            )
            self.silver.append(validation.passed.drop(*_RAW_TEXT_COLUMNS), batch)
            previous_df = validation.rows.withColumn(
                FAILURE_REASON_COL, lit(_UNKNOWN_OUTLET_REASON)
            )
            rejected_df = validation.rejects(TRANSACTIONS.name)
            self.quarantine.replace(
                get_file_order_columns(previous_df), previous_df, rejected_df, batch
            )


def validate_records(records: DataFrame, raw_data: RawData) -> Checked:
    """Cast text records to the transaction schema and validate them."""
    return raw_data.recipe(
        TRANSACTIONS, delivery.cast_records(records, TRANSACTIONS)
    ).checked()


def load_delivery(
    lines: DataFrame, raw_data: RawData, folder: Folder
) -> TransactionStore:
    """Load the transaction files of a delivery through bronze into silver and quarantine.

    New files are appended. Reloading a file replaces its existing rows, which reads and
    rewrites only that file's partition.
    """
    store = TransactionStore(folder, FILE_PARTITION_EXPR)
    bronze = VersionedTable(folder / "bronze", store.partition)
    lines = delivery.filter_dataset_lines(lines, TRANSACTIONS)
    files = lines.select("file_name").distinct()
    if bronze.exists():
        files, affected_partitions = bronze.stage(files)
        reloaded_files = materialize(
            files.intersect(
                bronze.read(affected_partitions).select("file_name").distinct()
            )
        )
    else:
        reloaded_files = files.limit(0)

    # Write bronze first: a retry of an interrupted load uses it to find the files to replace.
    records = materialize(delivery.split_records(lines))
    bronze.replace(["file_name"], reloaded_files, records)
    store.replace_files(reloaded_files, validate_records(records, raw_data))
    return store
