"""The release gate: checks that a predictions file must pass before downstream use."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from brimline.cleaning.recipes import OUTLET_ID_PATTERN
from brimline.estimation.ensemble import PREDICTION_COLUMN
from brimline.estimation.rules import AVG_VOLUME_COLUMN
from brimline.functions.numbers import nan_to_null
from brimline.functions.text import matches
from brimline.operators.frames import explode_records
from brimline.reports.diagnostics import reaches_level

REQUIRED_COLUMNS = ("outlet_id", PREDICTION_COLUMN)


class GateFailure(RuntimeError):
    """Raised when the predictions fail a gate check and must not be released."""


@dataclass(frozen=True)
class GateThresholds:
    """Plausibility thresholds, in litres per month or as a fraction of outlets."""

    max_below: float = 50_000
    mean_above: float = 50
    share_above_history: float = 0.95


def audit_predictions(
    predictions: DataFrame,
    expected_rows: int,
    history: DataFrame | None = None,
    thresholds: GateThresholds = GateThresholds(),
) -> DataFrame:
    """Return one row per gate check, with its ``observed`` value and ``passed`` flag.

    Extra columns are allowed. ``history`` holds each outlet's mean monthly volume; if omitted, the
    ``above_history`` check is skipped. A check fails if its observed value is null.
    """
    missing_columns = [
        name for name in REQUIRED_COLUMNS if name not in predictions.columns
    ]
    outlet_stats = _aggregate_by_outlet(predictions, missing_columns)

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    row_count = col("listed")
    outlet_id = col("outlet_id")
    checks: dict[str, tuple[Column, Callable[[Column], Column]]] = {
        "row_count": (sum_or_zero(row_count), lambda x: x == expected_rows),
        "required_columns": (lit(len(missing_columns)), lambda x: x == 0),
        "unique_ids": (sum_or_zero(row_count - 1), lambda x: x == 0),
        "no_nulls": (sum_or_zero("nulls"), lambda x: x == 0),
        "min_positive": (F.min("least"), lambda x: x > 0),
        "max_plausible": (F.max("most"), lambda x: x < thresholds.max_below),
        "mean_plausible": (
            try_divide(F.sum("liters"), F.sum("values")),
            lambda x: x > thresholds.mean_above,
        ),
        "id_format": (
            sum_or_zero(when(~matches(outlet_id, OUTLET_ID_PATTERN), row_count)),
            lambda x: x == 0,
        ),
    }
    if history is not None:
        outlet_stats = outlet_stats.join(
            history.select("outlet_id", AVG_VOLUME_COLUMN), "outlet_id", "full"
        )
        share = try_divide(
            count_if(reaches_level("least", AVG_VOLUME_COLUMN)),
            count(AVG_VOLUME_COLUMN),
        )
        checks["above_history"] = (share, lambda x: x >= thresholds.share_above_history)

    return outlet_stats.select(
        explode_records(
            {
                "check_no": check_no,
                "check_name": name,
                "observed": observed.cast("double"),
                "passed": predicate(observed).eqNullSafe(True),
            }
            for check_no, (name, (observed, predicate)) in enumerate(
                checks.items(), start=1
            )
        )
    )


def enforce_gate(report: DataFrame) -> None:
    """Raise ``GateFailure`` for the first failed check in an audit report, if any."""
    failure = report.where(~col("passed")).orderBy("check_no").first()
    if failure:
        raise GateFailure(
            f"Check {failure['check_name']} failed: observed {failure['observed']}"
        )


def _aggregate_by_outlet(
    predictions: DataFrame, missing_columns: list[str]
) -> DataFrame:
    """Pre-aggregate by outlet id so that a heavily duplicated id cannot skew the audit."""
    df = predictions.withColumns(
        {name: lit(None).cast("string") for name in missing_columns}
    )
    df = df.withColumn(
        PREDICTION_COLUMN, nan_to_null(col(PREDICTION_COLUMN).try_cast("double"))
    )
    null_flags = [
        col(f"`{name}`").isNull().cast("long") for name in predictions.columns
    ]
    return df.groupBy("outlet_id").agg(
        count("*").alias("listed"),
        F.sum(sum(null_flags, lit(0))).alias("nulls"),
        F.min(PREDICTION_COLUMN).alias("least"),
        F.max(PREDICTION_COLUMN).alias("most"),
        F.sum(PREDICTION_COLUMN).alias("liters"),
        count(PREDICTION_COLUMN).alias("values"),
    )
