"""Rule-based ceiling estimates from an outlet's own history and capacity.

Observed volume is the minimum of true demand and a cap on credit, stock or delivery. These rules
detect such caps heuristically. They expect missing numeric features to be filled with 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from brimline.functions.numbers import clip

P95_VOLUME_COLUMN = "txn_p95_monthly_volume"
MAX_VOLUME_COLUMN = "txn_max_monthly_volume"
AVG_VOLUME_COLUMN = "txn_avg_monthly_volume"

# Percentiles and low-variation checks are unreliable with fewer months of history.
MIN_HISTORY_MONTHS = 6
# Growth ratios above GROWTH_FROM raise the ceiling; those above GROWTH_UP_TO are clipped as unreliable.
GROWTH_FROM, GROWTH_UP_TO = 1.1, 2.0
# A typical constrained outlet gets BASE_UPLIFT; it scales with size and coolers, within UPLIFT_BOUNDS.
TYPICAL_SIZE, TYPICAL_COOLERS = 2.5, 2
BASE_UPLIFT = 0.15
UPLIFT_BOUNDS = (1.05, 1.50)


@dataclass(frozen=True)
class ConstraintRule:
    """Flags an outlet as constrained if its monthly volume has low variation or a p95 near its max."""

    cv_below: float = 0.3
    top_ratio_above: float = 0.9

    def low_variation(self) -> Column:
        return has_history() & (col("txn_cv_monthly_volume") < self.cv_below)

    def flat_top(self) -> Column:
        return has_history() & (compute_p95_to_max_ratio() > self.top_ratio_above)

    def constrained(self) -> Column:
        return self.low_variation() | self.flat_top()


def has_history() -> Column:
    return col("txn_months_active") >= MIN_HISTORY_MONTHS


def compute_p95_to_max_ratio() -> Column:
    """Return the ratio of p95 to maximum monthly volume, or 0 if undefined."""
    return coalesce(try_divide(P95_VOLUME_COLUMN, MAX_VOLUME_COLUMN), lit(0.0))


def compute_quantile_ceiling() -> Column:
    """Return the greater of peak volume and the recent six-month average, scaled up for growth."""
    peak_volume = when(has_history(), col(P95_VOLUME_COLUMN)).otherwise(
        col(MAX_VOLUME_COLUMN)
    )
    growth_ratio = col("txn_growth_ratio")
    growth_factor = when(
        growth_ratio > GROWTH_FROM, sqrt(least(growth_ratio, lit(GROWTH_UP_TO)))
    ).otherwise(1.0)
    return greatest(peak_volume, "txn_recent_6m_avg") * growth_factor


def compute_uplift_factor() -> Column:
    """Return the volume multiplier for a constrained outlet, based on its size and cooler count."""
    size_ratio = col("outlet_size_encoded") / TYPICAL_SIZE
    cooler_ratio = (col("outlet_cooler_count") + 1) / (TYPICAL_COOLERS + 1)
    return clip(1 + size_ratio * cooler_ratio * BASE_UPLIFT, *UPLIFT_BOUNDS)


def compute_capacity_ceiling(is_constrained: Column) -> Column:
    """Return the p95 volume, uplifted if constrained and floored at the maximum monthly volume."""
    return greatest(
        col(P95_VOLUME_COLUMN)
        * when(is_constrained, compute_uplift_factor()).otherwise(1.0),
        MAX_VOLUME_COLUMN,
    )


def with_rule_estimates(
    features: DataFrame, rule: ConstraintRule = ConstraintRule()
) -> DataFrame:
    """Add ``is_constrained``, ``uplift`` and the ceilings ``m1_quantile`` and ``m3_uplift``."""
    return features.withColumns(
        {
            "is_constrained": rule.constrained(),
            "uplift": compute_uplift_factor(),
            "m1_quantile": compute_quantile_ceiling(),
            "m3_uplift": compute_capacity_ceiling(rule.constrained()),
        }
    )
