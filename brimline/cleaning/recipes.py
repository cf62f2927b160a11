"""Repairs and ordered validation checks for each dataset.

Check order affects the output, because the first failed check sets a row's failure reason.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, initcap

from brimline.functions.categories import recode
from brimline.functions.dates import parse_utc_timestamp
from brimline.functions.numbers import nan_to_null
from brimline.functions.text import strip
from brimline.operators.frames import evaluate_once
from brimline.operators.lookup import Lookup
from brimline.operators.quality import (
    CHECK_NO_COL,
    Check,
    Checked,
    InRange,
    InSet,
    MatchesRegex,
    Required,
    Satisfies,
    Unique,
    apply_checks,
    filter_valid_rows,
)
from brimline.operators.repair import (
    impute_group_mode,
    nans_to_null,
    strip_columns,
    swap_where,
)
from brimline.sources.datasets import HOLIDAYS, SEASONALITY, TRANSACTIONS

# ID formats and the year range of the purchase history.
OUTLET_ID_PATTERN = r"OUT_\d{5,}"
SKU_ID_PATTERN = r"SKU_\d{2}"
FIRST_YEAR, LAST_YEAR = 2023, 2025
# Known misspellings of outlet types.
OUTLET_TYPE_FIXES = {"Bakry": "Bakery", "Grocry": "Grocery"}
# Bounding box of the sales territory. A latitude above 50 must be a swapped longitude.
LATITUDE_BOUNDS = (5.9, 9.9)
LONGITUDE_BOUNDS = (79.4, 82.0)
SWAPPED_LATITUDE_THRESHOLD = 50

TRANSACTION_ID_COLUMNS = ("outlet_id", "distributor_id", "sku_id")
OUTLET_ID_FORMAT = MatchesRegex("outlet_id", OUTLET_ID_PATTERN)
SKU_ID_FORMAT = MatchesRegex("sku_id", SKU_ID_PATTERN)
YEAR_IN_RANGE = InRange("txn_year", FIRST_YEAR, LAST_YEAR)
MONTH_IN_RANGE = InRange("txn_month", 1, 12)
NON_NEGATIVE_VOLUME = InRange("volume_liters", low=0)


class Repair(NamedTuple):
    """A named fix to one column."""

    name: str
    column: str
    fix: Callable[[Column], Column]


OUTLET_REPAIRS = (
    Repair("trim_id", "outlet_id", strip),
    Repair("trim_size", "outlet_size", strip),
    Repair("trim_type", "outlet_type", strip),
    Repair("fix_type", "outlet_type", lambda value: recode(value, OUTLET_TYPE_FIXES)),
    Repair("size_case", "outlet_size", initcap),
)


@dataclass(frozen=True)
class CleaningSpec:
    """A dataset's repaired rows and the checks that they must pass."""

    rows: DataFrame
    checks: Sequence[Check]

    def checked(self) -> Checked:
        """Validate all rows, tagging each with its first failed check, if any."""
        return apply_checks(self.rows, self.checks)

    def kept(self) -> DataFrame:
        """Return only the valid rows. Cheaper than ``checked``."""
        return filter_valid_rows(self.rows, self.checks)


class OutletCleaningSpec(CleaningSpec):
    """Cleaning spec that imputes missing sizes of valid outlets with the mode per outlet type."""

    def checked(self) -> Checked:
        result = super().checked()
        is_valid = col(CHECK_NO_COL).isNull()
        imputed_df = impute_group_mode(
            result.rows, "outlet_size", "outlet_type", among=is_valid
        )
        return replace(result, rows=imputed_df)

    def kept(self) -> DataFrame:
        return impute_group_mode(super().kept(), "outlet_size", "outlet_type")

    def kept_ids(self) -> Lookup:
        """Return the valid outlet IDs for referential integrity checks in other datasets."""
        return Lookup.of(super().kept().select("outlet_id"), "outlet_id")


def get_file_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a raw row and define its order in the source."""
    return ["row_id"] if "row_id" in df.columns else ["file_name", "line_no"]


def has_swapped_coordinates() -> Column:
    return nan_to_null(col("latitude")) > SWAPPED_LATITUDE_THRESHOLD


def build_outlet_spec(raw_df: DataFrame) -> OutletCleaningSpec:
    """Fix whitespace, typos and case, keep the first row per ID, and validate ID and cooler count."""
    repair_exprs: dict[str, Column] = {}
    for _, column, fix in OUTLET_REPAIRS:
        repair_exprs[column] = fix(repair_exprs.get(column, col(column)))
    checks = [
        Unique(["outlet_id"], get_file_order_columns(raw_df)),
        OUTLET_ID_FORMAT,
        InRange("cooler_count", 0, 20),
    ]
    return OutletCleaningSpec(raw_df.withColumns(repair_exprs), checks)


def build_coordinate_spec(raw_df: DataFrame, outlet_ids: Lookup) -> CleaningSpec:
    """Fix swapped coordinates and keep the first row per known outlet if it is within bounds."""
    df = nans_to_null(raw_df, ["latitude", "longitude"])
    df = swap_where(df, has_swapped_coordinates(), "latitude", "longitude")
    at_origin = col("latitude").eqNullSafe(0) & col("longitude").eqNullSafe(0)
    checks = [
        Unique(["outlet_id"], get_file_order_columns(raw_df)),
        InSet("outlet_id", outlet_ids),
        Satisfies(~at_origin, "Zero coordinates (0,0)"),
        InRange("latitude", *LATITUDE_BOUNDS),
        InRange("longitude", *LONGITUDE_BOUNDS),
    ]
    return CleaningSpec(df, checks)


def located(coordinates: DataFrame) -> DataFrame:
    """Return the cleaned coordinate rows with non-null outlet ID, latitude and longitude."""
    return coordinates.select("outlet_id", "latitude", "longitude").dropna()


def build_positive_volume_check() -> Satisfies:
    return Satisfies(col("volume_liters") > 0, "Zero volume (ghost entry)")


def build_transaction_spec(
    raw_df: DataFrame, outlet_ids: Lookup | None, distributors: Collection[str]
) -> CleaningSpec:
    """Keep complete, well-formed purchases by known outlets from known distributors.

    Duplicates and outliers are retained: an unusually large month is the best evidence of an
    outlet's ceiling. If ``outlet_ids`` is None, the roster check is left to the caller, who can
    then aggregate per outlet first to avoid shuffling individual transactions.
    """
    df = nans_to_null(
        strip_columns(raw_df, TRANSACTION_ID_COLUMNS),
        ["volume_liters", "total_bill_value"],
    )
    checks = [
        Required(TRANSACTIONS.columns),
        OUTLET_ID_FORMAT,
        SKU_ID_FORMAT,
        *([] if outlet_ids is None else [InSet("outlet_id", outlet_ids)]),
        InSet("distributor_id", distributors),
        YEAR_IN_RANGE,
        MONTH_IN_RANGE,
        NON_NEGATIVE_VOLUME,
        build_positive_volume_check(),
    ]
    return CleaningSpec(df, checks)


def build_seasonality_spec(
    raw_df: DataFrame, distributors: Collection[str]
) -> CleaningSpec:
    """Keep complete seasonality rows for known distributors, up to one year past the history."""
    checks = [
        Required(SEASONALITY.columns),
        InSet("distributor_id", distributors),
        InRange("season_year", FIRST_YEAR, LAST_YEAR + 1),
        InRange("season_month", 1, 12),
    ]
    return CleaningSpec(
        strip_columns(raw_df, ["distributor_id", "seasonality_index"]), checks
    )


def build_holiday_spec(raw_df: DataFrame) -> CleaningSpec:
    """Parse dates before deduplicating, so duplicates are detected across date formats."""
    df = evaluate_once(
        raw_df, {"holiday_date": parse_utc_timestamp(col("holiday_date"))}
    )
    return CleaningSpec(
        df,
        [
            Required(HOLIDAYS.columns),
            Unique(HOLIDAYS.columns, get_file_order_columns(raw_df)),
        ],
    )
