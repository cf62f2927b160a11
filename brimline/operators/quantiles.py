"""Exact and approximate quantiles, computed globally or per group.

Both ignore null and NaN, and return the ``by`` columns plus a ``quantiles`` array in the same
order as the probabilities. Without ``by``, the result always has exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    floor,
    greatest,
    isnan,
    least,
    lit,
    percentile,
    percentile_approx,
    when,
)

from brimline.functions.numbers import interpolate
from brimline.operators.frames import materialize_with_count, materialize_with_metrics
from brimline.operators.lookup import Lookup
from brimline.operators.running import with_running_totals
from brimline.session import QUANTILE_BUFFER

# An approximate quantile has a relative rank error of at most 1/SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
_BRACKET_MARGIN = 4 / SKETCH_ACCURACY


def approximate_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute approximate quantiles and ``value_count`` in one pass using a mergeable sketch."""
    sketch = percentile_approx("_value", list(probabilities), SKETCH_ACCURACY)
    values = _non_missing_values(rows, column, by)
    return values.groupBy(*by).agg(
        sketch.alias("quantiles"), count("*").alias("value_count")
    )


def exact_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles for groups of any size.

    Spark's ``percentile`` buffers a whole group in one task, so it is only used on inputs known to
    be small. Larger inputs are first reduced to narrow brackets that a sketch guarantees to contain
    the quantiles. If the result is still too large, it falls back to distributed ranking.
    ``rows`` is scanned twice.
    """
    values = _non_missing_values(rows, column, by)
    probs = list(probabilities)
    buffer_limit = QUANTILE_BUFFER.get(rows.sparkSession)
    bracket_probs = [
        min(max(probability + margin, 0.0), 1.0)
        for probability in sorted(probs)
        for margin in (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ]
    brackets, metrics = materialize_with_metrics(
        approximate_quantiles(rows, column, bracket_probs, by),
        values=F.sum("value_count"),
    )
    if (metrics["values"] or 0) <= buffer_limit:
        return values.groupBy(*by).agg(percentile("_value", probs).alias("quantiles"))

    weighted_df, num_rows = materialize_with_count(
        _count_clamped_values(values, brackets, len(probs), by)
    )
    if num_rows <= buffer_limit:
        weighted_percentile = percentile("_value", probs, col("_weight"))
        return weighted_df.groupBy(*by).agg(weighted_percentile.alias("quantiles"))

    first_rank = col("_weight_so_far") - col("_weight")
    quantile_exprs = []
    for probability in probs:
        target_rank = (col("_weight_total") - 1) * probability
        lower = F.max(when(first_rank <= floor(target_rank), col("_value")))
        upper = F.max(when(first_rank <= ceil(target_rank), col("_value")))
        quantile_exprs.append(interpolate(lower, upper, F.max(target_rank)))
    ranked_df = with_running_totals(weighted_df, by, "_value", ["_weight"])
    return ranked_df.groupBy(*by).agg(array(*quantile_exprs).alias("quantiles"))


def column_quantiles(
    rows: DataFrame, column: str, probabilities: Sequence[float], *, exact: bool = True
) -> list[float | None]:
    """Collect a column's quantiles into a list. All are ``None`` if the column has no values."""
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    return quantile_fn(rows, column, probabilities).first()["quantiles"] or [
        None
    ] * len(probabilities)


def column_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, computed in one batch."""
    numeric_df = rows.select(*[col(name).cast("double") for name in columns])
    unpivoted_df = numeric_df.unpivot([], list(columns), "name", "value")
    medians = exact_quantiles(unpivoted_df, "value", [0.5], by=["name"]).collect()
    return dict.fromkeys(columns) | {
        row["name"]: row["quantiles"][0] for row in medians
    }


def _non_missing_values(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    value = col(column).cast("double")
    return rows.where(value.isNotNull() & ~isnan(value)).select(
        *by, value.alias("_value")
    )


def _count_clamped_values(
    values: DataFrame, brackets: DataFrame, num_brackets: int, by: Sequence[str]
) -> DataFrame:
    """Count each distinct value after clamping those outside all brackets to a bracket boundary.

    Clamping preserves the order and the values at the target ranks, so the quantiles are unchanged,
    while all but about 0.1% of the values per bracket are combined before the shuffle.
    """
    # Skip small groups, where the margin would be narrower than the gap between adjacent ranks.
    brackets = brackets.select(
        *by,
        when(col("value_count") > SKETCH_ACCURACY, col("quantiles")).alias("_edges"),
    )
    if by:
        values = Lookup.of(
            brackets.dropna(subset="_edges"), *by, nulls_match=True
        ).join(values)
    else:
        values = values.withColumn(
            "_edges", lit(brackets.first()[0]).cast("array<double>")
        )
    value, bounds = col("_value"), col("_edges")
    capped_values = [
        when(value >= bounds[i], least(value, bounds[i + 1]))
        for i in range(0, 2 * num_brackets, 2)
    ]
    clamped_value = coalesce(greatest(bounds[0], *capped_values), value).alias("_value")
    return values.groupBy(*by, clamped_value).agg(count("*").alias("_weight"))
