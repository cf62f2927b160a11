"""Single-pass column profiling for large datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from brimline.functions.numbers import nan_to_null
from brimline.operators.frames import explode_records
from brimline.operators.quality import WithinFences
from brimline.operators.quantiles import SKETCH_ACCURACY

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch of the distinct non-null values of any column type."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count, numeric min and max, and approximate distinct count."""
    null_double = lit(None).cast("double")
    profiles = []
    for name in columns:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        value = nan_to_null(col(name).cast("double")) if is_numeric else col(name)
        profiles.append(
            {
                "column_name": name,
                "total_rows": count("*"),
                "null_rows": count_if(value.isNull()),
                "min_value": F.min(value) if is_numeric else null_double,
                "max_value": F.max(value) if is_numeric else null_double,
                "distinct_values": hll_sketch_estimate(distinct_sketch(value)),
            }
        )
    return df.select(explode_records(profiles))


def approximate_fences(
    df: DataFrame, columns: Sequence[str], factor: float = 3.0
) -> DataFrame:
    """Return IQR fences from approximate quartiles and the exact count of values outside them."""
    values = {name: nan_to_null(col(name).cast("double")) for name in columns}
    quartiles = df.agg(
        *[
            percentile_approx(value, [0.25, 0.75], SKETCH_ACCURACY)
            for value in values.values()
        ]
    ).first()

    reports = []
    for name, column_quartiles in zip(columns, quartiles):
        q1, q3 = column_quartiles or (None, None)
        fences = WithinFences.around(name, q1, q3, factor)
        stats = {
            "q1": q1,
            "q3": q3,
            "lower_fence": fences.lower,
            "upper_fence": fences.upper,
        }
        stats = {label: lit(stat).cast("double") for label, stat in stats.items()}
        within_fences = values[name].between(stats["lower_fence"], stats["upper_fence"])
        reports.append(
            {
                "column_name": name,
                "value_count": count(values[name]),
                **stats,
                "outliers": count_if(~within_fences),
            }
        )
    return df.select(explode_records(reports))
