"""A skew-resistant equi-join that broadcasts small lookup tables and otherwise salts hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from brimline.operators.frames import materialize_with_count, materialize_with_metrics
from brimline.session import BROADCAST_BYTES, ROWS_PER_KEY

# Salt only the most frequent keys, so that the list is small enough to broadcast. Any other key
# accounts for under 1/100,000 of the rows and is joined without salting.
_MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 16
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with few rows per key, for joining to potentially skewed data.

    If the table fits within ``spark.brimline.broadcastBytes``, it is broadcast and the input is not
    shuffled. Otherwise both sides are shuffled, and each hot key is salted in proportion to its
    row count. Build it once and reuse it across joins.

    Detecting hot keys takes an extra pass over the input, unless ``key_counts`` provides the keys
    and their ``count`` in the input.
    """

    table: DataFrame
    keys: tuple[str, ...]
    fits_broadcast: bool
    nulls_match: bool = False
    key_counts: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, *keys: str, nulls_match: bool = False) -> Lookup:
        """Materialize ``df`` and estimate its size. ``nulls_match`` enables null-safe joins."""
        materialized_df, metrics = materialize_with_metrics(
            df, size=estimate_total_bytes(df)
        )
        return replace(
            cls.of_stored(materialized_df, metrics["size"], *keys),
            nulls_match=nulls_match,
        )

    @classmethod
    def of_stored(cls, df: DataFrame, size_bytes: int, *keys: str) -> Lookup:
        """Wrap a DataFrame of known size that is cheap to read, without running a Spark job."""
        return cls(df, keys, size_bytes <= BROADCAST_BYTES.get(df.sparkSession))

    @classmethod
    def of_keys(cls, df: DataFrame, *keys: str) -> Lookup:
        """Build a lookup of the distinct keys in ``df`` for membership tests."""
        return cls.of(df.select(*keys).distinct(), *keys)

    def where(self, condition: Column | str) -> Lookup:
        """Filter the lookup, re-estimating its size only if it was too large to broadcast."""
        filtered_df = self.table.where(condition)
        if self.fits_broadcast:
            return replace(self, table=filtered_df)
        return Lookup.of(filtered_df, *self.keys, nulls_match=self.nulls_match)

    def mark(
        self, df: DataFrame, flag_col: str, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a flag for whether each row's key is in the lookup. Lookup keys must be unique."""
        flag_lookup = replace(
            self, table=self.table.select(*self.keys, lit(True).alias(flag_col))
        )
        return flag_lookup.join(df, on=on).withColumn(
            flag_col, col(flag_col).isNotNull()
        )

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        on: Sequence[str] | None = None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table with a ``left``, ``inner``, ``semi`` or ``anti`` join.

        ``on`` names the join keys in ``df`` if they differ from those of the lookup, and
        ``condition`` is an additional join predicate.
        """
        left_keys = list(on or self.keys)
        right_keys = [f"_key_{i}" for i in range(len(left_keys))]
        lookup_df = self.table.withColumnsRenamed(
            dict(zip(self.keys, right_keys, strict=True))
        )
        join_conditions = [
            col(a).eqNullSafe(col(b)) if self.nulls_match else col(a) == col(b)
            for a, b in zip(left_keys, right_keys)
        ]
        join_conditions += [] if condition is None else [condition]
        if self.fits_broadcast:
            return df.join(broadcast(lookup_df), join_conditions, how).drop(*right_keys)
        if self.key_counts is None:
            counts_df = df.groupBy(_key_hash(left_keys)).count()
        else:
            counts_df = self.key_counts.select(_key_hash(self.keys), "count")
        return _salted_join(
            df, lookup_df, counts_df, left_keys, right_keys, join_conditions, how
        ).drop(*right_keys)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    return expr(f"coalesce(sum({_row_bytes_sql(df.schema)}), 0)")


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    counts_df: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    join_conditions: list[Column],
    how: str,
) -> DataFrame:
    """Join with each hot key split into salt buckets and its lookup rows replicated to each."""
    rows_per_key = ROWS_PER_KEY.get(df.sparkSession)
    hot_keys_df, hot_key_count = materialize_with_count(
        counts_df.where(col("count") > rows_per_key)
        .groupBy("_key_hash")
        .agg(ceil(F.sum("count") / rows_per_key).alias("_slices"))
        .orderBy(desc("_slices"))
        .limit(_MAX_SALTED_KEYS)
    )
    if not hot_key_count:
        return df.join(lookup_df.hint("merge"), join_conditions, how)

    num_buckets = coalesce("_slices", lit(1))
    # The salt is independent of row order, so it is stable across task retries. It includes the
    # partition ID so that duplicate rows from different partitions are still spread across buckets.
    hashable_cols = [
        field.name for field in df.schema if "map<" not in field.dataType.simpleString()
    ]
    salt = pmod(xxhash64(*hashable_cols, spark_partition_id()), num_buckets)
    # Equal keys of different types, such as int and long, would hash differently.
    cast_right_keys = [
        col(b).try_cast(dict(df.dtypes)[a]) for a, b in zip(left_keys, right_keys)
    ]
    salted_df = (
        df.select("*", _key_hash(left_keys))
        .join(broadcast(hot_keys_df), "_key_hash", "left")
        .select(*df.columns, salt.alias("_row_slice"))
    )
    replicated_df = (
        lookup_df.select("*", _key_hash(cast_right_keys))
        .join(broadcast(hot_keys_df), "_key_hash", "left")
        .select(
            *lookup_df.columns,
            explode(sequence(lit(0), num_buckets - 1)).alias("_table_slice"),
        )
    )
    salt_condition = col("_row_slice") == col("_table_slice")
    joined_df = salted_df.join(
        replicated_df.hint("merge"), [*join_conditions, salt_condition], how
    )
    return joined_df.drop("_row_slice", "_table_slice")


def _key_hash(keys: Sequence[str | Column]) -> Column:
    return xxhash64(*keys).alias("_key_hash")


def _row_bytes_sql(schema: StructType, prefix: str = "") -> str:
    """Return SQL that estimates the in-memory size of one row in bytes."""
    terms = [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema)}L"]
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_bytes_sql(field.dataType, f"{field_path}."))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({field_path}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType)):
            entry_overhead = f"{2 * _FIELD_BYTES} * size({field_path})"
            terms.append(
                f"coalesce(octet_length(string({field_path})) + {entry_overhead}, 0)"
            )
    return " + ".join(terms)
