"""Store and compare releases: point-in-time snapshots of the rule-based predictions."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, zeroifnull

from brimline.cleaning.raw_data import RawData
from brimline.estimation.ensemble import (
    PREDICTION_COLUMN,
    RuleBased,
    estimate,
    impute_missing_predictions,
)
from brimline.features.matrix import FeatureBuilder
from brimline.operators.frames import materialize
from brimline.sources.datasets import OUTLETS
from brimline.sources.files import Folder, MissingTable
from brimline.sources.versioned import VersionedTable

_CUTOFF_PARTITION_EXPR = "unix_micros(cutoff)"


class ReleaseStore:
    """Table with one row per release and listed outlet. Each release is an immutable partition."""

    def __init__(self, folder: Folder) -> None:
        self.table = VersionedTable(folder / "releases", _CUTOFF_PARTITION_EXPR)

    def build(self, raw_data: RawData, cutoff: datetime) -> None:
        """Write a release from the rows received before ``cutoff``, unless it already exists."""
        if self.table.has_batch(_format_release_name(cutoff)):
            return
        snapshot = raw_data.as_of(cutoff)
        builder = FeatureBuilder.from_raw(snapshot, store_totals=True)
        row_counts = builder.totals.groupBy("outlet_id").agg(
            F.sum("month_rows").alias("clean_rows")
        )
        potential = materialize(
            estimate(builder.seasonal, RuleBased())
            .select("outlet_id", PREDICTION_COLUMN, "is_constrained")
            .join(row_counts, "outlet_id", "left")
        )
        constraint_status = when(col("is_constrained"), "constrained").otherwise(
            "unconstrained"
        )
        release = impute_missing_predictions(potential, snapshot.read(OUTLETS)).select(
            lit(cutoff).alias("cutoff"),
            "outlet_id",
            when(col("reinjected"), "reinjected")
            .otherwise(constraint_status)
            .alias("basis"),
            col(PREDICTION_COLUMN).alias("liters"),
            zeroifnull("clean_rows").alias("clean_rows"),
        )
        self.table.append(release, _format_release_name(cutoff))

    def read(self, cutoff: datetime) -> DataFrame:
        if not self.table.has_batch(_format_release_name(cutoff)):
            raise MissingTable(
                f"No release as of {_format_release_name(cutoff)} in {self.table.folder.path}"
            )
        since_epoch = cutoff.astimezone(UTC) - datetime.fromtimestamp(0, UTC)
        partitions = (
            [since_epoch // timedelta(microseconds=1)]
            if self.table.rule == _CUTOFF_PARTITION_EXPR
            else None
        )
        return self.table.read(partitions).where(col("cutoff") == cutoff)

    def compare(self, previous_cutoff: datetime, current_cutoff: datetime) -> DataFrame:
        """Return each outlet's change in potential and its number of new clean transactions."""

        def read_as_struct(alias: str, cutoff: datetime) -> DataFrame:
            return self.read(cutoff).select("outlet_id", struct("*").alias(alias))

        joined_df = read_as_struct("old", previous_cutoff).join(
            read_as_struct("new", current_cutoff), "outlet_id", "full"
        )
        # An outlet keeps all its earlier clean rows unless it was removed from the clean outlets.
        row_count_delta = zeroifnull("new.clean_rows") - zeroifnull("old.clean_rows")
        return joined_df.select(
            "outlet_id",
            coalesce("old.basis", lit("absent")).alias("previous_basis"),
            coalesce("new.basis", lit("absent")).alias("current_basis"),
            col("old.liters").alias("previous_liters"),
            col("new.liters").alias("current_liters"),
            (col("new.liters") - col("old.liters")).alias("change_liters"),
            greatest(row_count_delta, lit(0)).alias("new_rows"),
        )


def _format_release_name(cutoff: datetime) -> str:
    return cutoff.astimezone(UTC).isoformat()
