"""Features derived from an outlet's purchase history.

Only observed months are included: a month without purchases is missing rather than zero.
Transactions are partially aggregated by outlet and month before the first shuffle, so high-volume
outlets cause no skew and downstream steps process at most 36 months per outlet.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    lit,
    min_by,
    regr_slope,
    sort_array,
    stddev_samp,
    struct,
    substring,
    when,
    xxhash64,
)

from brimline.cleaning.recipes import FIRST_YEAR, LAST_YEAR
from brimline.functions.numbers import sorted_quantile, total

MONTH_KEY = ("outlet_id", "txn_year", "txn_month")
# 1-based month index, relative to the start of the history.
MONTH_INDEX_EXPR = f"((bigint(txn_year) - {FIRST_YEAR}) * 12 + txn_month)"
LAST_MONTH_INDEX = (LAST_YEAR - FIRST_YEAR + 1) * 12
# Growth compares the last and first six months of the full date range, not the outlet's own range.
PERIOD_MONTHS = 6
MIN_TREND_MONTHS = 3

LEVEL_COLUMNS = [
    "txn_total_volume_all",
    "txn_avg_monthly_volume",
    "txn_median_monthly_volume",
    "txn_max_monthly_volume",
    "txn_min_monthly_volume",
    "txn_std_monthly_volume",
    "txn_cv_monthly_volume",
    "txn_p90_monthly_volume",
    "txn_p95_monthly_volume",
    "txn_months_active",
    "txn_avg_monthly_bill",
    "txn_max_monthly_bill",
    "txn_avg_sku_diversity",
    "txn_revenue_per_liter",
]
MOMENTUM_COLUMNS = [
    "txn_volume_trend_slope",
    "txn_recent_6m_avg",
    "txn_early_6m_avg",
    "txn_growth_ratio",
]
# The early average is only an input to the growth ratio, so it is excluded from the features.
HISTORY_COLUMNS = [
    name for name in LEVEL_COLUMNS + MOMENTUM_COLUMNS if name != "txn_early_6m_avg"
]

# A cleaned SKU ID ends in two digits, so a month's SKU set fits in two bitmasks. Unlike a distinct
# count, bitmasks need no extra shuffle and can be merged across incremental loads.
_SKU_MASK_COLUMNS = ("skus_00_49", "skus_50_99")
_SKUS_PER_MASK = 50
_MAIN_DISTRIBUTOR_COLUMNS = ("distributor_id", "txn_rows")


def aggregate_monthly_totals(
    transactions: DataFrame,
    by: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate cleaned transactions into mergeable totals per outlet and month.

    ``extra`` maps output column names to additional aggregate expressions.
    """
    sku_number = substring("sku_id", -2, 2).try_cast("int")
    sku_bit = call_function(
        "shiftleft", lit(1).cast("long"), sku_number % _SKUS_PER_MASK
    )
    sku_masks = {
        name: when(floor(sku_number / _SKUS_PER_MASK) == mask_index, sku_bit).otherwise(
            0
        )
        for mask_index, name in enumerate(_SKU_MASK_COLUMNS)
    }
    amounts = {
        "monthly_volume": col("volume_liters"),
        "monthly_bill": col("total_bill_value"),
    }
    return merge_totals(transactions.withColumns(sku_masks | amounts), by, extra)


def merge_totals(
    totals: DataFrame, by: Sequence[str] = (), extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Merge partial results of ``aggregate_monthly_totals`` by outlet and month."""
    return totals.groupBy(*MONTH_KEY, *by).agg(
        F.sum("monthly_volume").alias("monthly_volume"),
        F.sum("monthly_bill").alias("monthly_bill"),
        *[bit_or(name).alias(name) for name in _SKU_MASK_COLUMNS],
        *[agg_expr.alias(name) for name, agg_expr in (extra or {}).items()],
    )


def finalize_monthly_totals(totals: DataFrame) -> DataFrame:
    """Convert mergeable totals to the monthly table, adding ``time_idx`` and ``sku_count``."""
    amounts = ["monthly_volume", "monthly_bill"]
    return totals.select(
        *MONTH_KEY,
        expr(MONTH_INDEX_EXPR).cast("int").alias("time_idx"),
        *amounts,
        total(map(bit_count, _SKU_MASK_COLUMNS)).cast("long").alias("sku_count"),
        *[
            name
            for name in totals.columns
            if name not in (*MONTH_KEY, *amounts, *_SKU_MASK_COLUMNS)
        ],
    )


def build_monthly_history(transactions: DataFrame) -> DataFrame:
    """Return one row per outlet and month with purchases."""
    return finalize_monthly_totals(aggregate_monthly_totals(transactions))


def compute_history_features(
    monthly_df: DataFrame, by: Sequence[str] = (), last_month: int = LAST_MONTH_INDEX
) -> DataFrame:
    """Compute level, dispersion and momentum features per outlet in a single aggregation.

    ``by`` lists pass-through columns that are constant per outlet. The result also includes the
    sorted monthly ``volumes`` array.
    """
    return monthly_df.groupBy("outlet_id", *by).agg(
        *_build_history_aggs(count("*"), last_month)
    )


def _build_history_aggs(month_count: Column, last_month: int) -> list[Column]:
    """Build the history feature aggregates, given an expression counting an outlet's months."""
    volume = col("monthly_volume")
    month = col("time_idx")
    mean = avg(volume)
    stddev = stddev_samp(volume)
    sorted_volumes = sort_array(collect_list(volume))
    recent_avg = coalesce(avg(when(month > last_month - PERIOD_MONTHS, volume)), mean)
    early_avg = coalesce(avg(when(month <= PERIOD_MONTHS, volume)), mean)
    slope = when(month_count >= MIN_TREND_MONTHS, regr_slope(volume, month)).otherwise(
        0.0
    )
    features = {
        "volumes": sorted_volumes,
        "txn_total_volume_all": F.sum(volume),
        "txn_avg_monthly_volume": mean,
        "txn_median_monthly_volume": sorted_quantile(sorted_volumes, 0.5),
        "txn_max_monthly_volume": F.max(volume),
        "txn_min_monthly_volume": F.min(volume),
        "txn_std_monthly_volume": stddev,
        "txn_cv_monthly_volume": when(mean > 0, stddev / mean),
        "txn_p90_monthly_volume": sorted_quantile(sorted_volumes, 0.9),
        "txn_p95_monthly_volume": sorted_quantile(sorted_volumes, 0.95),
        "txn_months_active": month_count,
        "txn_avg_monthly_bill": avg("monthly_bill"),
        "txn_max_monthly_bill": F.max("monthly_bill"),
        "txn_avg_sku_diversity": avg("sku_count"),
        "txn_revenue_per_liter": when(mean > 0, avg("monthly_bill") / mean).otherwise(
            0.0
        ),
        "txn_volume_trend_slope": slope,
        "txn_recent_6m_avg": recent_avg,
        "txn_early_6m_avg": early_avg,
        "txn_growth_ratio": when(early_avg > 0, recent_avg / early_avg).otherwise(1.0),
    }
    return [feature.alias(name) for name, feature in features.items()]


def find_main_distributors(transactions: DataFrame) -> DataFrame:
    """Return each outlet's most frequent distributor and its transaction count, ``txn_rows``.

    Ties are broken by the lowest distributor ID.
    """
    counts_df = transactions.groupBy("outlet_id", "distributor_id").count()
    main_distributor = min_by("distributor_id", struct(-col("count"), "distributor_id"))
    return counts_df.groupBy("outlet_id").agg(
        main_distributor.alias("distributor_id"), F.max("count").alias("txn_rows")
    )


def distributor_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate monthly totals per distributor, the only input ``purchase_features`` needs."""
    return aggregate_monthly_totals(
        transactions, ["distributor_id"], {"month_rows": count("*")}
    )


def merge_distributor_totals(totals: DataFrame) -> DataFrame:
    return merge_totals(totals, ["distributor_id"], {"month_rows": F.sum("month_rows")})


def build_monthly_history_with_distributor(totals: DataFrame) -> DataFrame:
    """Build the monthly table from ``distributor_totals``, adding the main distributor columns."""
    window = Window.partitionBy("outlet_id").orderBy(desc("txn_rows"), "distributor_id")
    txn_count = F.sum("month_rows").over(
        Window.partitionBy("outlet_id", "distributor_id")
    )
    # Repartition once so both windows and any later per-outlet aggregation reuse the same shuffle.
    ranked_df = (
        totals.repartition("outlet_id")
        .withColumn("txn_rows", txn_count)
        .withColumns(
            {name: first(name).over(window) for name in _MAIN_DISTRIBUTOR_COLUMNS}
        )
    )
    extra_aggs = {"month_rows": F.sum("month_rows")}
    return finalize_monthly_totals(
        merge_totals(ranked_df, _MAIN_DISTRIBUTOR_COLUMNS, extra_aggs)
    )


def purchase_features(totals: DataFrame) -> DataFrame:
    """Compute each outlet's history features and main distributor from ``distributor_totals``.

    Each row is exploded into a month row and a distributor row. A single aggregation computes
    both grouping sets, which avoids sorting the months in a window.
    """
    monthly_cols = (
        "txn_year",
        "txn_month",
        "monthly_volume",
        "monthly_bill",
        *_SKU_MASK_COLUMNS,
    )
    is_month = col("_is_month")
    exploded_df = (
        totals.repartition("outlet_id")
        .withColumn("_is_month", explode(array(lit(True), lit(False))))
        .withColumns({name: when(is_month, col(name)) for name in monthly_cols})
        .withColumn("distributor_id", when(~is_month, col("distributor_id")))
    )
    merged_df = merge_totals(
        exploded_df, ["_is_month", "distributor_id"], {"txn_rows": F.sum("month_rows")}
    )
    sort_key = struct((-col("txn_rows")).alias("rarity"), "distributor_id")
    main_distributor = F.min(when(~is_month, sort_key))
    # Groups are sorted by key prefix. Outlet IDs share a prefix, so lead with their hash instead.
    by_outlet = finalize_monthly_totals(merged_df).groupBy(
        xxhash64("outlet_id").alias("_hash"), "outlet_id"
    )
    features_df = by_outlet.agg(
        main_distributor["distributor_id"].alias("distributor_id"),
        (-main_distributor["rarity"]).alias("txn_rows"),
        *_build_history_aggs(count_if(is_month), LAST_MONTH_INDEX),
    )
    return features_df.drop("_hash", "volumes")
