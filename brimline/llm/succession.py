"""Pair each document with the next one without sorting the corpus in a single partition."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    lag,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from brimline.llm.runtime import text_or_empty

_RANGES_PER_TASK = 16


def with_next_document(
    documents: DataFrame,
    derived_columns: Mapping[str, Column],
    salt: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the derived columns, plus the next document's in ``next``.

    Documents are ordered by descending id with nulls last, wrapping around from the last to the
    first. Ties are broken by text hash, so the result does not depend on input row order. A single
    document is paired with itself, and null text is treated as empty. Other columns are ignored,
    and empty input produces no rows.

    ``derived_columns`` are computed once per document, after the only shuffle. ``salt`` is a
    deterministic number that differs between identical rows, so that large groups of duplicates
    can be split across tasks.
    """
    text = text_or_empty()
    salt = lit(0) if salt is None else salt
    sort_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        salt.cast("long").alias("spread"),
    )
    with_ranges = _partition_by_range(
        documents.select(sort_key.alias("place"), text.alias("text"))
    )
    range_window = Window.partitionBy("range").orderBy(desc("borrowed"), "place")
    return (
        with_ranges.repartition("range")
        .withColumns({"doc_id": col("place.doc_id"), **derived_columns})
        .withColumn(
            "next", lag(struct("doc_id", "text", *derived_columns)).over(range_window)
        )
        .where(~col("borrowed"))
        .select("doc_id", "text", *derived_columns, "next")
    )


def _partition_by_range(df: DataFrame) -> DataFrame:
    """Assign rows to ranges of the sort key ``place``, copying each range's last row to the next.

    The upper bounds are a hash-based sample of the sort keys, plus the maximum key.
    """
    num_buckets = _RANGES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_hash = xxhash64("place")
    bucket_samples = df.groupBy(pmod(key_hash, lit(num_buckets))).agg(
        min_by("place", key_hash), F.max("place")
    )
    boundary_keys = array_append(collect_list("drawn"), F.max("highest"))
    sorted_bounds = bucket_samples.toDF("lot", "drawn", "highest").select(
        sort_array(array_distinct(boundary_keys))
    )
    upper_bounds = [
        bound.asDict() for bound in sorted_bounds.first()[0] if bound is not None
    ]
    bounds_array = from_json(
        lit(json.dumps(upper_bounds)), sorted_bounds.schema[0].dataType
    )

    def binary_search_step(index: Column, stride: Column) -> Column:
        is_below = get(bounds_array, index + stride - 1) < col("place")
        return when(is_below, index + stride).otherwise(index)

    strides = lit(
        [1 << bit for bit in reversed(range(len(upper_bounds).bit_length() + 1))]
    )
    is_boundary = get(bounds_array, col("home")) == col("place")
    copy_flags = when(is_boundary, lit([False, True])).otherwise(lit([False]))
    return (
        df.withColumn("home", aggregate(strides, lit(0), binary_search_step))
        .withColumn("borrowed", explode(copy_flags))
        .withColumn(
            "range",
            (col("home") + col("borrowed").cast("int")) % max(len(upper_bounds), 1),
        )
        .drop("home")
    )
