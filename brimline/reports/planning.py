"""Reports for the sales force and for supply planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    lit,
    row_number,
    sequence,
)

from brimline.estimation.ensemble import PREDICTION_COLUMN, compute_seasonal_prediction
from brimline.features.calendar import get_seasonal_factor, get_most_common_ratings
from brimline.features.history import LAST_MONTH_INDEX
from brimline.operators.frames import explode_records
from brimline.operators.profile import distinct_sketch


def find_purchase_gaps(
    monthly_df: DataFrame, last_month: int = LAST_MONTH_INDEX
) -> DataFrame:
    """Find runs of inactive months after a purchase and estimate the missed volume.

    The estimate uses the outlet's mean monthly volume. ``monthly_df`` must include each outlet's
    primary ``distributor_id``. ``resumed`` is false for a gap that lasts to the end of the history.
    """
    outlet_window = Window.partitionBy("outlet_id")
    gap_start = col("time_idx") + 1
    next_active_month = lead("time_idx").over(outlet_window.orderBy("time_idx"))
    gap_months = coalesce(next_active_month, lit(last_month + 1)) - gap_start
    return monthly_df.select(
        "outlet_id",
        gap_start.alias("gap_start"),
        gap_months.alias("gap_months"),
        next_active_month.isNotNull().alias("resumed"),
        "distributor_id",
        (gap_months * avg("monthly_volume").over(outlet_window)).alias("missed_liters"),
    ).where("gap_months > 0")


def rank_headroom(
    potential: DataFrame, top_n: int = 20, min_headroom_liters: float = 1.0
) -> DataFrame:
    """Return each distributor's top active outlets by untapped volume.

    Spark keeps only ``top_n`` rows per distributor in each task before the shuffle, which avoids
    sorting all of a distributor's outlets in a single partition.
    """
    rank_window = Window.partitionBy("distributor_id").orderBy(
        desc("headroom_liters"), "outlet_id"
    )
    metric_columns = [
        "is_constrained",
        PREDICTION_COLUMN,
        "recent_liters",
        "headroom_liters",
    ]
    return (
        potential.withColumnRenamed("txn_recent_6m_avg", "recent_liters")
        .withColumn("headroom_liters", col(PREDICTION_COLUMN) - col("recent_liters"))
        .where(
            (col("txn_months_active") > 0)
            & (col("headroom_liters") >= min_headroom_liters)
        )
        .withColumn("headroom_rank", row_number().over(rank_window))
        .where(col("headroom_rank") <= top_n)
        .select("distributor_id", "outlet_id", "headroom_rank", *metric_columns)
    )


def territory_totals(potential: DataFrame) -> DataFrame:
    """Roll up potential and recent volume to distributor, province and network level."""
    aggregates = {
        "outlets": count("*"),
        "constrained_outlets": count_if("is_constrained"),
        "potential_liters": F.sum(PREDICTION_COLUMN),
        "recent_liters": F.sum("txn_recent_6m_avg"),
    }
    territories = explode_records(
        [
            {"territory_level": "distributor", "territory": col("distributor_id")},
            {"territory_level": "province", "territory": col("province")},
            {"territory_level": "network", "territory": "all"},
        ]
    )
    return (
        potential.groupBy("distributor_id", "province")
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(territories, *aggregates)
        .groupBy("territory_level", "territory")
        .agg(*[F.sum(name).alias(name) for name in aggregates])
    )


def project_monthly_potential(
    potential: DataFrame, seasonality: DataFrame
) -> DataFrame:
    """Project outlet potential for each calendar month from the distributor's most common rating."""
    monthly_df = potential.withColumn(
        "target_month", explode(sequence(lit(1), lit(12)))
    )
    factor = get_seasonal_factor(col("seasonality_index"))
    return (
        get_most_common_ratings(seasonality, "season_month")
        .join(monthly_df, on=["distributor_id", "target_month"])
        .withColumns(
            {"factor": factor, PREDICTION_COLUMN: compute_seasonal_prediction(factor)}
        )
        .select("outlet_id", "target_month", "factor", PREDICTION_COLUMN)
    )


def estimate_active_outlets(transactions: DataFrame) -> DataFrame:
    """Estimate each distributor's distinct active outlets per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    year = col("txn_year").cast("string")
    periods = array(format_string("%s-%02d", year, "txn_month"), year, lit("all"))
    return (
        transactions.groupBy("distributor_id", "txn_year", "txn_month")
        .agg(
            count("*").alias("txn_rows"),
            distinct_sketch(col("outlet_id")).alias("outlets"),
        )
        .withColumn("period_label", explode(periods))
        .groupBy("distributor_id", "period_label")
        .agg(
            F.sum("txn_rows").alias("txn_rows"),
            hll_sketch_estimate(hll_union_agg("outlets")).alias("active_outlets"),
        )
    )
