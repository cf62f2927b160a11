"""Reports that validate the estimators' assumptions against actual outlet purchases."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullifzero,
    try_divide,
    when,
)

from brimline.estimation.boosting import select_feature_columns
from brimline.estimation.censored import detect_volume_cap
from brimline.estimation.rules import (
    AVG_VOLUME_COLUMN,
    P95_VOLUME_COLUMN,
    ConstraintRule,
    compute_capacity_ceiling,
    has_history,
    with_rule_estimates,
)
from brimline.features.calendar import get_seasonal_factor, with_month_ratings
from brimline.features.history import LAST_MONTH_INDEX, compute_history_features
from brimline.features.matrix import encode_attributes
from brimline.operators.frames import explode_records
from brimline.operators.running import with_running_totals
from brimline.reports.diagnostics import reaches_level


def sweep_thresholds(
    features: DataFrame,
    cv_percents: Sequence[int] = (20, 30, 40),
    top_percents: Sequence[int] = (85, 90, 95),
) -> DataFrame:
    """Compute constrained outlet counts and total volume per threshold pair in a single pass."""
    metrics = []
    for cv_percent, top_percent in product(cv_percents, top_percents):
        rule = ConstraintRule(cv_percent / 100, top_percent / 100)
        low_cv = rule.low_variation()
        flat_top = rule.flat_top()
        liters = when(low_cv | flat_top, col("if_constrained")).otherwise(
            col("if_free")
        )
        metrics.append(
            {
                "cv_percent": cv_percent,
                "top_percent": top_percent,
                "constrained_outlets": count_if(low_cv | flat_top),
                "low_cv_only": count_if(low_cv & ~flat_top),
                "flat_top_only": count_if(flat_top & ~low_cv),
                "total_m3_liters": coalesce(F.sum(liters), lit(0.0)),
            }
        )
    ceilings = {
        "if_constrained": compute_capacity_ceiling(lit(True)),
        "if_free": compute_capacity_ceiling(lit(False)),
    }
    return features.withColumns(ceilings).select(explode_records(metrics))


def backtest_ceilings(
    monthly_df: DataFrame, outlets: DataFrame, cutoff_month: int = LAST_MONTH_INDEX - 12
) -> DataFrame:
    """Estimate ceilings up to the cutoff month and count how often later months exceed them."""
    is_training = col("time_idx") <= cutoff_month
    history = compute_history_features(
        monthly_df.where(is_training), last_month=cutoff_month
    )
    features = history.join(encode_attributes(outlets), "outlet_id").fillna(0)
    holdout_df = monthly_df.where(~is_training).join(
        with_rule_estimates(features), "outlet_id"
    )
    ceilings = {
        "mean": AVG_VOLUME_COLUMN,
        "p95": P95_VOLUME_COLUMN,
        "m1_quantile": "m1_quantile",
        "m3_uplift": "m3_uplift",
    }
    return holdout_df.select(
        explode_records(
            {
                "method_name": name,
                "outlets": count_distinct("outlet_id"),
                "outlet_months": count("*"),
                "exceeded_months": count_if(~reaches_level(ceiling, "monthly_volume")),
                "mean_utilisation": avg(try_divide("monthly_volume", ceiling)),
            }
            for name, ceiling in ceilings.items()
        )
    )


def check_constraint_signals(monthly_df: DataFrame) -> DataFrame:
    """Count outlets with a detected volume cap for each combination of the two constraint signals.

    Stable and capped outlets both have low variation, but only capped outlets have a plateau.
    """
    rule = ConstraintRule()
    history = compute_history_features(monthly_df).fillna(0).where(has_history())
    is_capped = detect_volume_cap(col("volumes")).isNotNull()
    signals = [
        rule.low_variation().alias("low_variation"),
        rule.flat_top().alias("flat_top"),
    ]
    return history.groupBy(*signals).agg(
        count("*").alias("outlets"),
        count_if(is_capped).alias("outlets_with_plateau"),
        avg(is_capped.cast("int")).alias("plateau_share"),
    )


def check_seasonal_factors(monthly_df: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Compare the assumed and observed seasonal factors for each seasonality rating.

    ``monthly_df`` must include each outlet's primary ``distributor_id``.
    """
    avg_volume = avg("monthly_volume").over(Window.partitionBy("outlet_id"))
    ratios = monthly_df.withColumn("ratio", col("monthly_volume") / avg_volume)
    return (
        with_month_ratings(ratios, seasonality)
        .dropna(subset="seasonality_index")
        .groupBy("seasonality_index")
        .agg(count("*").alias("outlet_months"), avg("ratio").alias("observed_factor"))
        .withColumn("assumed_factor", get_seasonal_factor(col("seasonality_index")))
    )


def measure_training_shift(features: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Measure covariate shift between training and constrained outlets for each model feature.

    Returns the size and mean of both groups, their exact Kolmogorov-Smirnov distance, and the
    number of constrained outlets outside the training range. Values within ``tolerance`` are
    treated as equal. Statistics that are undefined for an empty group are null.
    """
    is_constrained = ConstraintRule().constrained()
    cols = select_feature_columns(features)
    groups = {"training": ~is_constrained, "constrained": is_constrained}
    unpivoted_df = features.select(
        *[condition.alias(name) for name, condition in groups.items()],
        explode_records(
            {"feature": name, "value": col(name).cast("double")} for name in cols
        ),
    )
    counts = unpivoted_df.groupBy("feature", "value").agg(
        *[count_if(g).alias(g) for g in groups]
    )

    # Evaluate both empirical CDFs at zero-weight points just above each value.
    value = col("value")
    points = explode_records(
        [
            {"value": value, "is_reading": False}
            | {group: col(group) for group in groups},
            {"value": value + tolerance, "is_reading": True} | dict.fromkeys(groups, 0),
        ]
    )
    points_df = (
        counts.select("feature", points)
        .groupBy("feature", "value")
        .agg(
            bool_or("is_reading").alias("is_reading"),
            *[F.sum(g).alias(g) for g in groups],
        )
    )
    cumulative_df = with_running_totals(points_df, ["feature"], "value", list(groups))
    training_value = when(col("training") > 0, value)
    bounds = F.min(training_value).alias("low"), F.max(training_value).alias("high")
    training_ranges = cumulative_df.groupBy("feature").agg(*bounds)

    cdfs = [try_divide(f"{group}_so_far", f"{group}_total") for group in groups]
    out_of_range = ~value.between(col("low") - tolerance, col("high") + tolerance)
    metrics_df = (
        cumulative_df.join(broadcast(training_ranges), "feature")
        .groupBy("feature")
        .agg(
            *[F.sum(group).alias(f"{group}_outlets") for group in groups],
            *[
                try_divide(F.sum(value * col(g)), F.sum(g)).alias(f"{g}_mean")
                for g in groups
            ],
            F.max(when(col("is_reading"), F.abs(cdfs[0] - cdfs[1]))).alias(
                "ks_distance"
            ),
            F.sum(out_of_range.cast("long") * nullifzero("constrained")).alias(
                "outside_range"
            ),
        )
    )
    names_df = features.sparkSession.range(1).select(
        explode(lit(cols)).alias("feature")
    )
    return names_df.join(metrics_df, "feature", "left").fillna(
        0, [f"{g}_outlets" for g in groups]
    )
