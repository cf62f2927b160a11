"""Summary statistics for sanity-checking predictions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    floor,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from brimline.estimation.ensemble import METHOD_WEIGHTS, PREDICTION_COLUMN
from brimline.estimation.rules import MAX_VOLUME_COLUMN, AVG_VOLUME_COLUMN
from brimline.features.calendar import JANUARY_FACTOR_COLUMN
from brimline.operators.frames import explode_records, empty_frame
from brimline.operators.quantiles import (
    approximate_quantiles,
    column_medians,
    column_quantiles,
    exact_quantiles,
)

PERCENTILES = (5, 10, 25, 50, 75, 90, 95, 99)
# Treat volumes within this tolerance as equal, to allow for floating-point error.
LITER_TOLERANCE = 1e-6

_HISTOGRAM_SCHEMA = (
    "bin_no int, bin_low double, bin_high double, outlets long, density double"
)


def reaches_level(volume_column: str, threshold_column: str) -> Column:
    return col(volume_column) >= col(threshold_column) - LITER_TOLERANCE


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` rows, ordered by outlet id."""
    return df.orderBy("outlet_id").limit(num_rows)


def summarize_predictions(potential: DataFrame) -> DataFrame:
    """Return one row of summary statistics and the shares reaching the historical mean and max."""
    (median,) = column_quantiles(potential, PREDICTION_COLUMN, [0.5])
    return potential.agg(
        F.count("*").alias("outlets"),
        count_if(col(PREDICTION_COLUMN) <= 0).alias("non_positive"),
        F.min(PREDICTION_COLUMN).alias("min_liters"),
        F.max(PREDICTION_COLUMN).alias("max_liters"),
        avg(PREDICTION_COLUMN).alias("mean_liters"),
        lit(median).cast("double").alias("median_liters"),
        stddev_samp(PREDICTION_COLUMN).alias("std_liters"),
        avg(reaches_level(PREDICTION_COLUMN, AVG_VOLUME_COLUMN).cast("int")).alias(
            "share_above_avg"
        ),
        avg(reaches_level(PREDICTION_COLUMN, MAX_VOLUME_COLUMN).cast("int")).alias(
            "share_above_max"
        ),
    )


def mean_by_size(potential: DataFrame) -> DataFrame:
    """Return the mean prediction per outlet size, and whether it exceeds the next smaller size's."""
    size_stats = potential.groupBy("outlet_size_encoded").agg(
        F.count("*").alias("outlets"), avg(PREDICTION_COLUMN).alias("mean_liters")
    )
    sorted_stats = size_stats.agg(sort_array(collect_list(struct("*"))).alias("ladder"))
    previous_mean = get("ladder", col("step") - 1)["mean_liters"]
    return sorted_stats.select(
        "ladder", posexplode("ladder").alias("step", "size")
    ).select(
        "size.*", (col("size.mean_liters") > previous_mean).alias("above_previous")
    )


def percentiles(potential: DataFrame) -> DataFrame:
    """Compute exact percentiles of the predictions."""
    quantiles_df = exact_quantiles(
        potential, PREDICTION_COLUMN, [p / 100 for p in PERCENTILES]
    )
    return quantiles_df.select(_percentile_rows())


def percentiles_by_territory(potential: DataFrame) -> DataFrame:
    """Compute approximate percentiles per distributor and overall (``all``) in one pass."""
    exploded_df = potential.withColumn(
        "territory", explode(array(lit("all"), "distributor_id"))
    )
    quantiles_df = approximate_quantiles(
        exploded_df, PREDICTION_COLUMN, [p / 100 for p in PERCENTILES], ["territory"]
    )
    percentiles_df = quantiles_df.select(
        "territory", col("value_count").alias("outlets"), _percentile_rows()
    )
    return percentiles_df.select("territory", "percentile_no", "outlets", "liters")


def histogram(potential: DataFrame, bins: int = 50) -> DataFrame:
    """Build an equal-width histogram with a Gaussian KDE at each bin midpoint (Scott's rule)."""
    value = col(PREDICTION_COLUMN)
    bin_no = col("bin_no")
    count, min_value, max_value, stddev = potential.agg(
        F.count(value), F.min(value), F.max(value), stddev_samp(value)
    ).first()
    if min_value == max_value:
        return empty_frame(potential.sparkSession, _HISTOGRAM_SCHEMA)

    bin_width = (max_value - min_value) / bins
    bandwidth = stddev * count**-0.2
    assigned_bin = least(floor((value - min_value) / bin_width) + 1, lit(bins))
    kernel = exp(
        -(((min_value + (bin_no - 0.5) * bin_width - value) / bandwidth) ** 2) / 2
    )
    return (
        potential.where(value.isNotNull())
        .select(value, explode(sequence(lit(1), lit(bins))).alias("bin_no"))
        .groupBy("bin_no")
        .agg(
            (min_value + (bin_no - 1) * bin_width).alias("bin_low"),
            (min_value + bin_no * bin_width).alias("bin_high"),
            count_if(assigned_bin == bin_no).alias("outlets"),
            (avg(kernel) / (bandwidth * math.sqrt(2 * math.pi))).alias("density"),
        )
    )


def compare_methods(estimates: DataFrame) -> DataFrame:
    """Compute the mean and median of each of the four ceiling estimates."""
    medians = column_medians(estimates, list(METHOD_WEIGHTS))
    return estimates.select(
        explode_records(
            {
                "method_name": method,
                "outlets": F.count("*"),
                "mean_liters": avg(method),
                "median_liters": lit(median).cast("double"),
            }
            for method, median in medians.items()
        )
    )


def summarize_constraints(estimates: DataFrame) -> DataFrame:
    """Return one row with constrained and unconstrained counts and the mean constrained uplift."""
    is_constrained = col("is_constrained")
    return estimates.agg(
        F.count("*").alias("outlets"),
        count_if(is_constrained).alias("constrained_outlets"),
        count_if(~is_constrained).alias("training_outlets"),
        avg(is_constrained.cast("int")).alias("constrained_share"),
        avg(when(is_constrained, col("uplift"))).alias("mean_uplift"),
    )


def count_outlets_by_factor(outlets: DataFrame) -> DataFrame:
    """Count outlets by January seasonality factor."""
    percent = (
        F.round(col(JANUARY_FACTOR_COLUMN) * 100).cast("int").alias("factor_percent")
    )
    return outlets.groupBy(percent).agg(F.count("*").alias("outlets"))


def _percentile_rows() -> Column:
    return explode_records(
        {"percentile_no": percentile, "liters": col("quantiles")[index]}
        for index, percentile in enumerate(PERCENTILES)
    )
