"""Audit reports on the rows repaired or rejected during cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, when

from brimline.cleaning.raw_data import RawData
from brimline.cleaning.recipes import (
    NON_NEGATIVE_VOLUME,
    OUTLET_REPAIRS,
    get_file_order_columns,
    has_swapped_coordinates,
    build_positive_volume_check,
)
from brimline.operators.frames import explode_records, union_all
from brimline.operators.quality import FAILURE_REASON_COL, Checked
from brimline.session import run_concurrently
from brimline.sources.datasets import COORDINATES, OUTLETS, Dataset


def summarize_check_results(data: RawData) -> DataFrame:
    """Return the evaluated, failed and passed row counts per dataset and check."""

    def summarize_dataset(dataset: Dataset, result: Checked) -> DataFrame:
        return result.funnel().select(lit(dataset.name).alias("dataset"), "*")

    return union_all(data.map_checked(summarize_dataset))


def build_repair_log(data: RawData) -> DataFrame:
    """Return one row per repair that changed an outlet or coordinate row, including rejected rows."""
    return union_all(
        run_concurrently(
            data.spark,
            lambda: _get_outlet_repairs(data),
            lambda: _get_coordinate_swaps(data),
        )
    )


def summarize_returns_by_month(transactions: Checked) -> DataFrame:
    """Aggregate valid volume, returns and zero-volume (ghost) rows per distributor and month."""
    is_valid = col(FAILURE_REASON_COL).isNull()
    is_return = col(FAILURE_REASON_COL) == NON_NEGATIVE_VOLUME.reason
    is_zero_volume = col(FAILURE_REASON_COL) == build_positive_volume_check().reason

    def sum_liters_if(condition: Column) -> Column:
        return F.sum(when(condition, F.abs("liters")).otherwise(0.0))

    group_keys = ["distributor_id", "txn_year", "txn_month"]
    return (
        transactions.rows.groupBy(*group_keys, FAILURE_REASON_COL)
        .agg(F.sum("volume_liters").alias("liters"), count("*").alias("size"))
        .groupBy(*group_keys)
        .agg(
            sum_liters_if(is_valid).alias("gross_liters"),
            sum_liters_if(is_return).alias("returned_liters"),
            F.sum(when(is_return, col("size")).otherwise(0)).alias("return_rows"),
            F.sum(when(is_zero_volume, col("size")).otherwise(0)).alias("ghost_rows"),
        )
        .where("gross_liters > 0 OR return_rows > 0 OR ghost_rows > 0")
        .withColumn("return_rate", try_divide("returned_liters", "gross_liters"))
    )


def _get_outlet_repairs(data: RawData) -> DataFrame:
    raw_df = data.read(OUTLETS)
    exprs = {repair.column: col("raw")[repair.column] for repair in OUTLET_REPAIRS}
    result = data.recipe(OUTLETS, raw_df.withColumn("raw", struct(*exprs))).checked()

    steps = []
    for name, column, fix in OUTLET_REPAIRS:
        steps.append((name, exprs[column], fix(exprs[column])))
        exprs[column] = steps[-1][2]
    steps.append(("impute_size", exprs["outlet_size"], col("outlet_size")))
    return _explode_repair_steps(OUTLETS, result.rows, steps).where(
        "NOT old_value <=> new_value"
    )


def _get_coordinate_swaps(data: RawData) -> DataFrame:
    raw_df = data.read(COORDINATES).withColumn("swapped", has_swapped_coordinates())
    swapped_df = data.recipe(COORDINATES, raw_df).checked().rows.where("swapped")
    null_string = lit(None).cast("string")
    return _explode_repair_steps(
        COORDINATES, swapped_df, [("swap", null_string, null_string)]
    )


def _explode_repair_steps(
    dataset: Dataset, df: DataFrame, steps: list[tuple[str, Column, Column]]
) -> DataFrame:
    return df.select(
        lit(dataset.name).alias("dataset"),
        *get_file_order_columns(df),
        explode_records(
            dict(zip(("repair_name", "old_value", "new_value"), step)) for step in steps
        ),
        col(FAILURE_REASON_COL).isNotNull().alias("rejected"),
    )
