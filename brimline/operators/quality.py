"""Data quality checks that record a failure reason for every rejected row.

``apply_checks`` runs checks in order and records each row's first failure in one reason column.
Cross-row checks only consider rows that passed the earlier checks. ``filter_valid_rows`` returns
the same valid rows more cheaply when the rejected rows are not needed.
"""

from __future__ import annotations

import operator
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, ClassVar, Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    get,
    isnan,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from brimline.functions.text import is_missing_text, matches
from brimline.operators.frames import (
    explode_records,
    evaluate_once,
    literal_row,
    materialize,
)
from brimline.operators.lookup import Lookup
from brimline.operators.quantiles import column_quantiles

FAILURE_REASON_COL = "dq_failure_reason"
SOURCE_DATASET_COL = "dq_source_dataset"
REJECTED_AT_COL = "dq_timestamp"
CHECK_NO_COL = "dq_check_no"


class CheckResult(NamedTuple):
    """The input rows with any temporary columns, a non-null failure flag and the failure reason."""

    rows: DataFrame
    failed: Column
    reason: Column | str


class Check(ABC):
    """A validation rule that each row either passes or fails."""

    kind: ClassVar[str]

    @abstractmethod
    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        """Evaluate the check on ``df``.

        ``passed_so_far`` marks rows that passed earlier checks. ``temp_col`` is an unused column
        name for intermediate results.
        """

    def survivors(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass this check."""
        result = self.evaluate(df, lit(True), "_helper")
        return result.rows.where(~result.failed).drop("_helper")


@dataclass(frozen=True)
class Required(Check):
    """The columns must not be null, NaN, blank or the string ``nan``."""

    columns: Sequence[str]
    kind = "missing"

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        missing = {name: _is_missing(df.schema[name]) for name in self.columns}
        missing_names = concat_ws(
            ", ",
            *[when(is_missing, repr(name)) for name, is_missing in missing.items()],
        )
        reason = concat(lit("Null/empty in: ["), missing_names, lit("]"))
        return CheckResult(df, reduce(operator.or_, missing.values()), reason)


@dataclass(frozen=True)
class MatchesRegex(Check):
    """The value, cast to a string, must fully match a Java regular expression. Null fails."""

    column: str
    pattern: str
    kind = "format"

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        failed = ~matches(col(self.column).cast("string"), self.pattern)
        return CheckResult(
            df, failed, f"Format violation: {self.column} !~ {self.pattern}"
        )


@dataclass(frozen=True)
class InRange(Check):
    """The value must lie within inclusive bounds, each optional. Null and NaN pass."""

    column: str
    low: float | None = None
    high: float | None = None
    kind = "range"

    @property
    def reason(self) -> str:
        return f"Range violation: {self.column} not in [{self.low}, {self.high}]"

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        failed = _is_out_of_range(df.schema[self.column], self.low, self.high)
        return CheckResult(df, failed, self.reason)


@dataclass(frozen=True)
class Satisfies(Check):
    """A cross-column predicate must be true. A null result fails."""

    rule: Column
    message: str
    kind = "consistency"

    @property
    def reason(self) -> str:
        return f"Consistency: {self.message}"

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        return CheckResult(df, ~self.rule.eqNullSafe(True), self.reason)

    def survivors(self, df: DataFrame) -> DataFrame:
        return df.where(self.rule)


@dataclass(frozen=True)
class InSet(Check):
    """The value must be in the given collection or be a key of a ``Lookup.of_keys``. Null fails."""

    column: str
    values: Lookup | Collection[Any]
    kind = "referential"

    @property
    def reason(self) -> str:
        return f"Referential integrity: invalid {self.column}"

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        value = col(self.column)
        if not isinstance(self.values, Lookup):
            return CheckResult(
                df, ~value.isin(list(self.values)).eqNullSafe(True), self.reason
            )
        if self.values.fits_broadcast:
            flagged_df = self.values.mark(df, temp_col, on=[self.column])
            return CheckResult(flagged_df, ~col(temp_col), self.reason)
        # The valid key set is too large to broadcast. The data contains far fewer invalid keys,
        # and if those can be broadcast, the input rows still avoid a shuffle.
        valid_keys = self.values.table.select(*self.values.keys).toDF(self.column)
        counts = materialize(df.groupBy(value).count())
        invalid_keys = Lookup.of(
            counts.join(valid_keys, self.column, "anti"), self.column, nulls_match=True
        )
        flagged_df = replace(invalid_keys, key_counts=counts).mark(df, temp_col)
        return CheckResult(flagged_df, col(temp_col), self.reason)

    def survivors(self, df: DataFrame) -> DataFrame:
        if isinstance(self.values, Lookup) and self.values.fits_broadcast:
            return self.values.join(df, "semi", on=[self.column])
        return super().survivors(df)


@dataclass(frozen=True)
class Unique(Check):
    """Rows must be unique on ``keys``. Null keys compare equal.

    DataFrames are unordered, so ``order`` names sort columns, unique per row, that determine which
    duplicate is first. ``keep`` retains the first duplicate, the last or none.
    """

    keys: Sequence[str]
    order: Sequence[str]
    keep: Literal["first", "last", "none"] = "first"
    kind = "duplicate"

    def __post_init__(self) -> None:
        if self.keep not in ("first", "last", "none"):
            raise ValueError(
                f"keep must be 'first', 'last' or 'none', not {self.keep!r}"
            )

    @property
    def reason(self) -> str:
        return f"Duplicate on key: {list(self.keys)}"

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        duplicates = find_duplicate_keys(
            df.where(passed_so_far), self.keys, self.order, temp_col
        )
        failed = col(temp_col).isNotNull()
        if self.keep != "none":
            failed &= _sort_key(self.order) != col(temp_col)[self.keep]
        return CheckResult(duplicates.join(df), failed, self.reason)

    def survivors(self, df: DataFrame) -> DataFrame:
        agg_fn = max_by if self.keep == "last" else min_by
        non_key_cols = [name for name in df.columns if name not in self.keys]
        deduplicated_df = df.groupBy(*self.keys).agg(
            count("*").alias("_copies"),
            *[agg_fn(name, _sort_key(self.order)).alias(name) for name in non_key_cols],
        )
        if self.keep == "none":
            deduplicated_df = deduplicated_df.where(col("_copies") == 1)
        return deduplicated_df.select(*df.columns)


@dataclass(frozen=True)
class WithinFences(Check):
    """The value must lie within precomputed, inclusive outlier fences. Null and NaN pass."""

    column: str
    lower: float | None
    upper: float | None
    kind = "outlier"

    @classmethod
    def around(
        cls, column: str, q1: float | None, q3: float | None, factor: float
    ) -> WithinFences:
        """Build fences ``factor`` IQRs beyond the quartiles, or unbounded if either is missing."""
        if q1 is None or q3 is None:
            return cls(column, None, None)
        return cls(column, q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        bounds_text = ", ".join(
            "None" if x is None else f"{x:.2f}" for x in (self.lower, self.upper)
        )
        failed = _is_out_of_range(df.schema[self.column], self.lower, self.upper)
        return CheckResult(
            df, failed, f"IQR outlier: {self.column} outside [{bounds_text}]"
        )


@dataclass(frozen=True)
class NoOutliers(Check):
    """The value must lie within IQR fences computed from the rows that passed earlier checks."""

    column: str
    factor: float = 3.0
    exact: bool = True
    kind = "outlier"

    def fences(self, df: DataFrame) -> WithinFences:
        q1, q3 = column_quantiles(df, self.column, [0.25, 0.75], exact=self.exact)
        return WithinFences.around(self.column, q1, q3, self.factor)

    def evaluate(
        self, df: DataFrame, passed_so_far: Column, temp_col: str
    ) -> CheckResult:
        # The quartiles take two passes, so materialize to avoid recomputing earlier checks.
        values = materialize(df.where(passed_so_far).select(self.column))
        return self.fences(values).evaluate(df, passed_so_far, temp_col)


@dataclass(frozen=True)
class Checked:
    """All input rows, annotated with the number and reason of their first failed check."""

    rows: DataFrame
    checks: Sequence[Check]

    @property
    def passed(self) -> DataFrame:
        return self.rows.where(col(CHECK_NO_COL).isNull()).drop(
            CHECK_NO_COL, FAILURE_REASON_COL
        )

    @property
    def failed(self) -> DataFrame:
        return self.rows.where(col(CHECK_NO_COL).isNotNull()).drop(CHECK_NO_COL)

    def rejects(self, dataset: str) -> DataFrame:
        """Return the failed rows in quarantine format, with source dataset and rejection time."""
        return (
            self.stamped(dataset)
            .where(col(CHECK_NO_COL).isNotNull())
            .drop(CHECK_NO_COL)
        )

    def stamped(self, dataset: str) -> DataFrame:
        """Return all rows, with source dataset and rejection time set on the failed ones."""
        audit_cols = {
            SOURCE_DATASET_COL: lit(dataset),
            REJECTED_AT_COL: current_timestamp(),
        }
        failed = col(CHECK_NO_COL).isNotNull()
        return self.rows.withColumns(
            {name: when(failed, x) for name, x in audit_cols.items()}
        )

    def survivor_counts(self) -> dict[str, Column]:
        """Return aggregate expressions counting input rows and valid rows after each check."""
        first_failure = coalesce(CHECK_NO_COL, lit(len(self.checks) + 1))
        return {
            f"after_{n}": count_if(first_failure > n)
            for n in range(len(self.checks) + 1)
        }

    def funnel(self, precomputed_counts: Mapping[str, int] | None = None) -> DataFrame:
        """Return the input, failed and passed row counts for each check.

        Scans the data once, unless ``precomputed_counts`` supplies the ``survivor_counts`` values.
        """
        if precomputed_counts is None:
            counts = self.rows.agg(
                *[n.alias(name) for name, n in self.survivor_counts().items()]
            )
        else:
            values = {
                name: lit(n).cast("long") for name, n in precomputed_counts.items()
            }
            counts = literal_row(self.rows.sparkSession, **values)
        return counts.select(
            explode_records(
                {
                    "check_no": number,
                    "check_kind": check.kind,
                    "rows_in": col(f"after_{number - 1}"),
                    "rows_failed": col(f"after_{number - 1}") - col(f"after_{number}"),
                    "rows_passed": col(f"after_{number}"),
                }
                for number, check in enumerate(self.checks, start=1)
            )
        )


def apply_checks(df: DataFrame, checks: Sequence[Check]) -> Checked:
    """Run ``checks`` in order and tag each row with its first failure. No row is dropped."""
    columns, passed_so_far = df.columns, lit(True)
    check_no = when(lit(False), lit(None).cast("int"))
    reasons = [lit(None).cast("string")]
    for number, check in enumerate(checks, start=1):
        df, failed, reason = check.evaluate(df, passed_so_far, f"_check_{number}")
        check_no = check_no.when(failed, number)
        passed_so_far = passed_so_far & ~failed
        reasons.append(lit(reason))
    # Evaluate the checks once per row, and build the reason string only for failed rows.
    reason = when(col(CHECK_NO_COL).isNotNull(), get(array(*reasons), CHECK_NO_COL))
    checked_df = evaluate_once(df, {CHECK_NO_COL: check_no})
    return Checked(
        checked_df.select(*columns, CHECK_NO_COL, reason.alias(FAILURE_REASON_COL)),
        checks,
    )


def filter_valid_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that pass all ``checks``, using filters that allow predicate pushdown."""
    for check in checks:
        df = check.survivors(df)
    return df


def aggregate_valid_rows(
    df: DataFrame,
    checks: Sequence[Check],
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Collection[str],
) -> DataFrame:
    """Apply ``aggregate`` to the valid rows. Its grouping columns must include ``keys``.

    A check on a grouping key has the same result for the whole group, so it is deferred until after
    aggregation. Nothing is deferred if there is a cross-row check, which must only see rows that
    passed the earlier checks.
    """
    all_row_level = not any(isinstance(check, (Unique, NoOutliers)) for check in checks)
    pre_agg_checks, post_agg_checks = [], []
    for check in checks:
        is_key_check = isinstance(check, (MatchesRegex, InSet)) and check.column in keys
        (post_agg_checks if all_row_level and is_key_check else pre_agg_checks).append(
            check
        )
    aggregated_df = aggregate(filter_valid_rows(df, pre_agg_checks))
    return filter_valid_rows(
        evaluate_once(aggregated_df, {key: col(key) for key in keys}), post_agg_checks
    )


def find_invalid_cells(
    df: DataFrame,
    checks: Sequence[MatchesRegex | InRange | InSet | WithinFences],
    key: str,
) -> DataFrame:
    """Validate columns independently in one pass and return every cell that fails its check."""
    cells = []
    for number, check in enumerate(checks):
        df, failed, reason = check.evaluate(df, lit(True), f"_check_{number}")
        cell = {"column_name": check.column, "bad_value": col(check.column)}
        cells.append(cell | {FAILURE_REASON_COL: when(failed, reason)})
    invalid_df = df.where(
        coalesce(*[cell[FAILURE_REASON_COL] for cell in cells]).isNotNull()
    )
    return invalid_df.select(key, explode_records(cells)).where(
        col(FAILURE_REASON_COL).isNotNull()
    )


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str = "repeat",
) -> Lookup:
    """Return a lookup of duplicate keys, each with a struct of ``copies``, ``first`` and ``last``.

    Partial aggregation reduces a hot key before the shuffle; a window would sort it in one task.
    """
    sort_key = _sort_key(order_cols)
    summary = struct(
        count("*").alias("copies"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    duplicates = (
        df.groupBy(*keys)
        .agg(summary.alias(output_col))
        .where(col(output_col)["copies"] > 1)
    )
    lookup = Lookup.of(duplicates, *keys, nulls_match=True)
    counts = lookup.table.select(*keys, col(output_col)["copies"].alias("count"))
    return replace(lookup, key_counts=counts)


def _sort_key(order_cols: Sequence[str]) -> Column:
    return col(order_cols[0]) if len(order_cols) == 1 else struct(*order_cols)


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def _is_missing(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, StringType):
        return is_missing_text(value)
    return value.isNull() | isnan(value) if _is_floating(field) else value.isNull()


def _is_out_of_range(
    field: StructField, low: float | None, high: float | None
) -> Column:
    value = col(field.name)
    below = lit(False) if low is None else value < low
    above = lit(False) if high is None else value > high
    return ~_is_missing(field) & (below | above)
