"""Standalone data quality checks and profiles for diagnosing problems in the raw tables.

These queries return the violations. Use ``apply_checks`` with the same checks to get the valid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, isnull, lit, signum

from brimline.cleaning import recipes
from brimline.operators import quality
from brimline.operators.frames import materialize, union_all
from brimline.operators.lookup import Lookup
from brimline.operators.profile import approximate_fences, profile_columns
from brimline.operators.quality import (
    CHECK_NO_COL,
    FAILURE_REASON_COL,
    apply_checks,
    find_invalid_cells,
)
from brimline.operators.repair import (
    count_padded_cells,
    nans_to_null,
    find_padded_cells,
    strip_columns,
)
from brimline.queries.network import OutletNetwork
from brimline.session import run_concurrently
from brimline.sources.datasets import COORDINATES, OUTLETS, TRANSACTIONS
from brimline.sources.inputs import Inputs
from brimline.sources.lake import Lake

# An outlet is expected to have one row per month and product.
PURCHASE_KEY = ["outlet_id", "txn_year", "txn_month", "sku_id"]
AMOUNT_COLUMNS = ["volume_liters", "total_bill_value"]


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with duplicate purchase keys, flagging those keep-first and keep-last reject."""
    raw_df = _read_transactions(spark, data_dir)
    check = quality.Unique(PURCHASE_KEY, ["row_id"])
    duplicate_stats = col("repeat")
    row_id = col("row_id")
    duplicates_df = quality.find_duplicate_keys(raw_df, check.keys, check.order).join(
        raw_df, "inner"
    )
    return duplicates_df.select(
        row_id,
        duplicate_stats["copies"].alias("copies"),
        (row_id != duplicate_stats["first"]).alias("fails_keep_first"),
        (row_id != duplicate_stats["last"]).alias("fails_keep_last"),
        lit(check.reason).alias(FAILURE_REASON_COL),
    )


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with missing required values, listing all affected columns."""
    checked = apply_checks(
        _read_transactions(spark, data_dir), [quality.Required(TRANSACTIONS.columns)]
    )
    return checked.failed.select("row_id", FAILURE_REASON_COL)


def dq_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlet and distributor ids with no match in the raw roster or distributor lookup."""
    raw = OutletNetwork(spark, data_dir).raw
    checks = [
        quality.InSet("outlet_id", Lookup.of_keys(raw.read(OUTLETS), "outlet_id")),
        quality.InSet("distributor_id", raw.distributors),
    ]
    return find_invalid_cells(raw.read(TRANSACTIONS), checks, "row_id")


def dq_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range years, months and volumes."""
    checks = [
        recipes.YEAR_IN_RANGE,
        recipes.MONTH_IN_RANGE,
        recipes.NON_NEGATIVE_VOLUME,
    ]
    return find_invalid_cells(_read_transactions(spark, data_dir), checks, "row_id")


def dq_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed outlet and SKU ids."""
    checks = [recipes.OUTLET_ID_FORMAT, recipes.SKU_ID_FORMAT]
    return find_invalid_cells(_read_transactions(spark, data_dir), checks, "row_id")


def dq_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volumes more than three interquartile ranges beyond the exact quartiles."""
    raw_df = _read_transactions(spark, data_dir)
    fences = quality.NoOutliers("volume_liters").fences(raw_df)
    return apply_checks(raw_df, [fences]).failed.select(
        "row_id",
        "volume_liters",
        lit(fences.lower).cast("double").alias("lower_fence"),
        lit(fences.upper).cast("double").alias("upper_fence"),
        FAILURE_REASON_COL,
    )


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where volume and bill value differ in sign, or either is null or NaN."""
    df = nans_to_null(_read_transactions(spark, data_dir), AMOUNT_COLUMNS)
    same_sign = signum("volume_liters") == signum("total_bill_value")
    check = quality.Satisfies(same_sign, "Volume and bill differ in sign")
    return apply_checks(df, [check]).failed.select(
        "row_id", *AMOUNT_COLUMNS, FAILURE_REASON_COL
    )


def dq_trim(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Trim whitespace from the id columns, write the table and return the changed cells."""
    lake = lake or OutletNetwork(spark, data_dir).scratch_lake()
    raw_df = _read_transactions(spark, data_dir)
    id_columns = recipes.TRANSACTION_ID_COLUMNS
    _, padded_cells = run_concurrently(
        spark,
        lambda: lake.write("trimmed/transactions", strip_columns(raw_df, id_columns)),
        lambda: lake.write(
            "trimmed/cells", find_padded_cells(raw_df, id_columns, "row_id")
        ),
    )
    lake.report("trimmed_cells", count_padded_cells(padded_cells, id_columns))
    return padded_cells


def dq_strict_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's outcome after the standard checks, then duplicate and outlier checks."""
    standard_result = OutletNetwork(spark, data_dir).raw.recipe(TRANSACTIONS).checked()
    # The strict checks take several passes, so materialize the few columns they need.
    tagged_df = materialize(
        standard_result.rows.select(
            "row_id", *PURCHASE_KEY, "volume_liters", CHECK_NO_COL
        )
    )
    invalid_df = tagged_df.dropna(subset=CHECK_NO_COL).select(
        "row_id", lit("invalid").alias("outcome")
    )

    strict_checks = [
        quality.Unique(PURCHASE_KEY, ["row_id"]),
        quality.NoOutliers("volume_liters"),
    ]
    strict_result = apply_checks(
        tagged_df.where(isnull(CHECK_NO_COL)).drop(CHECK_NO_COL), strict_checks
    )
    check_kinds = lit([check.kind for check in strict_checks])
    outcome = coalesce(get(check_kinds, col(CHECK_NO_COL) - 1), lit("kept"))
    return invalid_df.unionByName(
        strict_result.rows.select("row_id", outcome.alias("outcome"))
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier fences for volumes and bill values from approximate quartiles."""
    return approximate_fences(_read_transactions(spark, data_dir), AMOUNT_COLUMNS)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, ranges and distinct counts of the three large tables, one scan each."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        profile_columns(inputs.read(dataset.table), dataset.columns).select(
            lit(dataset.table).alias("table_name"), "*"
        )
        for dataset in (TRANSACTIONS, OUTLETS, COORDINATES)
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read(TRANSACTIONS.table)
