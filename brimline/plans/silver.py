"""The silver stage: validates raw rows and routes each to a clean or a quarantine table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.types import StructType

from brimline.cleaning.raw_data import RawData
from brimline.operators.frames import explode_records, observed, union_all
from brimline.operators.quality import (
    FAILURE_REASON_COL,
    REJECTED_AT_COL,
    SOURCE_DATASET_COL,
    Checked,
)
from brimline.sources.datasets import DATASETS, Dataset
from brimline.sources.lake import LakeTransaction, Lake, quarantine, silver

# Columns common to all quarantine tables. A row has either a row_id or a file name and line number.
_REJECT_SCHEMA = (
    f"{SOURCE_DATASET_COL} string, row_id long, file_name string, line_no long, "
    f"{FAILURE_REASON_COL} string, {REJECTED_AT_COL} timestamp"
)


class RoutingResult(NamedTuple):
    """The valid and rejected rows written by ``route_rows``, and the failure counts per check."""

    kept: DataFrame
    rejects: DataFrame
    funnel: DataFrame


def build_silver(
    raw_data: RawData, lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Overwrite each dataset's clean table, quarantine table (even if empty) and failure counts.

    All outputs are committed together, so a failure leaves the previous, consistent versions.
    Returns the union of both stored tables per dataset; clean rows have a null failure reason.
    """
    with lake.change() as lake_txn:

        def write_dataset(dataset: Dataset, validation: Checked) -> StructType:
            routed = route_rows(validation, dataset, lake_txn)
            lake_txn.report(funnel_report_path(dataset), routed.funnel)
            return routed.rejects.schema

        schemas = raw_data.map_checked(write_dataset, datasets)
    return {
        dataset: lake.read(silver(dataset), schema).union(
            lake.read(quarantine(dataset), schema)
        )
        for dataset, schema in zip(datasets, schemas)
    }


def route_rows(
    validation: Checked,
    dataset: Dataset,
    lake_txn: LakeTransaction,
    *,
    append: bool = False,
) -> RoutingResult:
    """Write each row to the clean or the quarantine table, counting failures during the write.

    The two tables are the partitions of a single write, so the rows are read and validated once
    without caching. The rejection metadata columns are null in the clean table.
    """
    df, get_metrics = observed(
        validation.stamped(dataset.name), **validation.survivor_counts()
    )
    tables = [silver(dataset), quarantine(dataset)]
    table_index = col(FAILURE_REASON_COL).isNotNull().cast("int")
    valid_df, rejected_df = lake_txn.split(df, tables, table_index, append=append)
    return RoutingResult(
        valid_df,
        rejected_df,
        validation.funnel(get_metrics(valid_df.union(rejected_df))),
    )


def funnel_report_path(dataset: Dataset) -> str:
    return f"failures_per_check/{dataset.name}"


def read_silver(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read the data columns of a dataset's silver table."""
    return lake.read(silver(dataset), dataset.clean_schema)


def read_quarantine(lake: Lake, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Union the quarantine tables' common columns. The stored tables also have the data columns."""
    return union_all(
        lake.read(quarantine(dataset), _REJECT_SCHEMA) for dataset in datasets
    )


def reconcile_row_counts(raw_data: RawData, lake: Lake) -> DataFrame:
    """Return the input, clean and rejected row counts per dataset and in total."""
    readers = {
        "input_rows": raw_data.read,
        "clean_rows": lambda dataset: read_silver(lake, dataset),
        "rejected_rows": lambda dataset: read_quarantine(lake, [dataset]),
    }
    tagged_df = union_all(
        read(dataset).select(lit(dataset.name).alias("source"), lit(side).alias("side"))
        for dataset in DATASETS
        for side, read in readers.items()
    )
    counts = tagged_df.groupBy("source", "side").count()

    def build_summary(name: str, condition: Column) -> dict[str, Column | str]:
        count_exprs = {
            side: when(condition & (col("side") == side), col("count"))
            for side in readers
        }
        return {"dataset": name} | {
            side: zeroifnull(F.sum(expr)) for side, expr in count_exprs.items()
        }

    summaries = [
        build_summary(dataset.name, col("source") == dataset.name)
        for dataset in DATASETS
    ]
    return counts.select(
        explode_records([*summaries, build_summary("total", lit(True))])
    )
