"""Data cleaning and imputation. These transformations never add or drop rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from brimline.functions.numbers import nan_to_null
from brimline.functions.text import strip
from brimline.operators.frames import explode_records, evaluate_once
from brimline.operators.lookup import Lookup
from brimline.operators.quantiles import column_medians


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim Unicode whitespace from the string columns in ``columns``."""
    trimmed_cols = {name: strip(col(name)) for name in _text_columns(df, columns)}
    return evaluate_once(df, trimmed_cols) if trimmed_cols else df


def find_padded_cells(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return the cells that ``strip_columns`` would change, with their raw and trimmed values."""
    cells = [
        {"column_name": name, "raw_value": col(name), "trimmed_value": strip(col(name))}
        for name in _text_columns(df, columns)
    ]
    return df.select(key, explode_records(cells)).where(
        col("raw_value") != col("trimmed_value")
    )


def count_padded_cells(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the cells returned by ``find_padded_cells`` per column, plus a ``total`` row."""
    counts = {name: count_if(col("column_name") == name) for name in columns}
    counts["total"] = count("*")
    return cells.select(
        explode_records({"column_name": name, "cells": n} for name, n in counts.items())
    )


def nans_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in ``columns``."""
    return df.withColumns({name: nan_to_null(col(name)) for name in columns})


def swap_where(
    df: DataFrame, condition: Column, left_col: str, right_col: str
) -> DataFrame:
    """Swap the values of two columns in the rows that match ``condition``."""
    return df.withColumns(
        {
            left_col: when(condition, col(right_col)).otherwise(col(left_col)),
            right_col: when(condition, col(left_col)).otherwise(col(right_col)),
        }
    )


def mode_by_group(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent non-null value per group. Ties go to the smallest value.

    Counting first keeps per-group state constant; ``mode`` would buffer every distinct value.
    """
    counts = df.where(col(column).isNotNull()).groupBy(*by, column).count()
    most_frequent = F.min(struct((-col("count")).alias("rarity"), column))
    return counts.groupBy(*by).agg(most_frequent[column].alias(column))


def impute_group_mode(
    df: DataFrame, column: str, group_col: str, among: Column | None = None
) -> DataFrame:
    """Fill nulls with the mode of the row's group. Rows with a null group key are not filled.

    If ``among`` is given, only matching rows contribute to the mode and are filled.
    """
    among = lit(True) if among is None else among
    modes = mode_by_group(df.where(among), column, [group_col]).withColumnRenamed(
        column, "_mode"
    )
    imputed_value = coalesce(column, when(among, col("_mode")))
    return (
        Lookup.of(modes, group_col)
        .join(df)
        .withColumn(column, imputed_value)
        .drop("_mode")
    )


def impute_mode(df: DataFrame, column: str, default: Any) -> DataFrame:
    """Fill nulls with the column's mode, or with ``default`` if all values are null."""
    mode = mode_by_group(df, column).first()[column]
    return df.withColumn(
        column, coalesce(column, lit(default if mode is None else mode))
    )


def impute_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its exact median. The columns are cast to double."""
    medians = column_medians(df, columns)
    return df.withColumns(
        {
            name: coalesce(col(name).cast("double"), lit(medians[name]))
            for name in columns
        }
    )


def impute_zeros(df: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0 and missing booleans with false."""
    return df.fillna(0).fillna(False)


def _text_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] == "string"]
