"""Evaluate ceiling estimates against ground truth by simulating caps on unconstrained outlets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least

from brimline.estimation.boosting import is_unconstrained
from brimline.estimation.ensemble import METHOD_WEIGHTS
from brimline.estimation.rules import P95_VOLUME_COLUMN
from brimline.features.history import HISTORY_COLUMNS, compute_history_features
from brimline.operators.frames import explode_records

_MIN_TEST_MONTHS = 12


def simulate_caps(
    features: DataFrame, monthly_df: DataFrame, sample_filter: Column
) -> DataFrame:
    """Recompute features with the sampled unconstrained outlets capped at their median monthly volume.

    Adds ``tested``, which also requires 12 active months, and ``true_p95``, the p95 before capping.
    """
    is_tested = (
        sample_filter
        & is_unconstrained()
        & (col("txn_months_active") >= _MIN_TEST_MONTHS)
    )
    flagged_df = features.withColumns(
        {"tested": is_tested, "true_p95": col(P95_VOLUME_COLUMN)}
    )
    caps_df = flagged_df.where("tested").selectExpr(
        "outlet_id", "txn_median_monthly_volume AS cap"
    )

    capped_volume = least("monthly_volume", "cap")
    prorated_bill = col("monthly_bill") * (capped_volume / col("monthly_volume"))
    capped_columns = {"monthly_volume": capped_volume, "monthly_bill": prorated_bill}
    capped_monthly_df = monthly_df.join(caps_df, "outlet_id").withColumns(
        capped_columns
    )
    history_df = (
        compute_history_features(capped_monthly_df)
        .select("outlet_id", *HISTORY_COLUMNS)
        .fillna(0)
    )
    capped_features = flagged_df.drop(*HISTORY_COLUMNS).join(history_df, "outlet_id")
    return flagged_df.where("NOT tested").unionByName(capped_features)


def recovery_errors(potential_df: DataFrame) -> DataFrame:
    """Compute the mean error and MAE of each ceiling and of the blend on the tested outlets."""
    errors = {
        name: col(name) - col("true_p95") for name in (*METHOD_WEIGHTS, "raw_potential")
    }
    return potential_df.where("tested").select(
        explode_records(
            {
                "estimate": name,
                "outlets": count("*"),
                "mean_error": avg(error),
                "mean_absolute_error": avg(F.abs(error)),
            }
            for name, error in errors.items()
        )
    )
