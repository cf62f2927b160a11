"""Calendar features: distributor seasonality ratings and holiday counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    rint,
    try_divide,
    year,
)

from brimline.functions.categories import encode
from brimline.functions.dates import utc_date
from brimline.operators.lookup import Lookup
from brimline.operators.repair import mode_by_group

JANUARY = 1
# Monthly volume multiplier for each seasonality rating.
SEASONALITY_FACTORS = {"Favorable": 1.15, "Moderate": 1.0, "Un-Favorable": 0.85}
JANUARY_FACTOR_COLUMN = "dist_seasonality_jan_encoded"
HOLIDAY_COLUMNS = ["cal_holidays_jan", "cal_poya_days_jan"]


def get_seasonal_factor(rating: Column) -> Column:
    """Map a rating to its seasonal factor, defaulting to 1.0 for unknown or null ratings."""
    return encode(rating, SEASONALITY_FACTORS, default=1.0)


def get_most_common_ratings(seasonality_df: DataFrame, *period_columns: str) -> Lookup:
    """Return a lookup of the most frequent ``seasonality_index`` per distributor and period."""
    keys = ["distributor_id", *period_columns]
    return Lookup.of(mode_by_group(seasonality_df, "seasonality_index", keys), *keys)


def get_january_ratings(seasonality_df: DataFrame) -> dict[str, str]:
    """Return each distributor's most frequent January rating across all years of the cleaned table."""
    january_df = seasonality_df.where(col("season_month") == JANUARY)
    return dict(
        mode_by_group(january_df, "seasonality_index", ["distributor_id"]).collect()
    )


def with_january_factor(outlets_df: DataFrame, ratings: Mapping[str, str]) -> DataFrame:
    """Add the distributor's January rating (``jan_label``) and its seasonal factor to each outlet."""
    label = encode(col("distributor_id"), ratings, default=None).cast("string")
    labelled_df = outlets_df.withColumn("jan_label", label)
    return labelled_df.withColumn(
        JANUARY_FACTOR_COLUMN, get_seasonal_factor(col("jan_label"))
    )


def with_month_ratings(monthly_df: DataFrame, seasonality_df: DataFrame) -> DataFrame:
    """Add ``seasonality_index`` by joining on distributor, year and month."""
    ratings = get_most_common_ratings(seasonality_df, "season_year", "season_month")
    return ratings.join(monthly_df, on=["distributor_id", "txn_year", "txn_month"])


def summarize_january_holidays(holidays_df: DataFrame) -> DataFrame:
    """Return one row with the rounded average number of holiday entries and Poya days per January."""
    holiday_date = utc_date(col("holiday_date"))
    year_count = count_distinct(year(holiday_date))

    def average_per_year(entry_count: Column) -> Column:
        return coalesce(rint(try_divide(entry_count, year_count)).cast("int"), lit(0))

    return holidays_df.where(month(holiday_date) == JANUARY).agg(
        count("*").alias("jan_rows"),
        year_count.alias("jan_years"),
        average_per_year(count("*")).alias("cal_holidays_jan"),
        average_per_year(count_if(col("holiday_type") == "Poya Day")).alias(
            "cal_poya_days_jan"
        ),
    )
