"""Streaming jobs over stored API responses, so long-running acquisitions can stop and resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    exists,
    inline,
    lit,
    struct,
)

from brimline.enrichment.poi import POI_COLUMNS, RADIUS_KM, count_nearby
from brimline.enrichment.weather import (
    build_first_valid_response_aggs,
    summarize_responses,
)
from brimline.operators.frames import materialize
from brimline.plans.partitioning import (
    bucket_count,
    spatial_partition_expr,
    read_nearby_cells,
)
from brimline.sources.files import Folder
from brimline.sources.responses import (
    CELL_KEY,
    ELEMENT_KEY,
    deduplicate_elements,
    parse_map_responses,
)
from brimline.sources.versioned import VersionedTable, hash_bucket
from brimline.streaming.job import StreamJob

_LOCATION_COLUMNS = ("outlet_id", "latitude", "longitude")


class PoiCountJob(StreamJob):
    """Maintains points of interest (POIs) and nearby POI counts for each outlet with coordinates.

    The spatial search covers only a batch's changes and the areas around them. A new element counts
    as +1, and a stored record superseded by one from an earlier request counts as -1.
    """

    table = "poi_responses"

    def __init__(self, folder: Folder, outlets: DataFrame) -> None:
        super().__init__(folder)
        self.outlets = outlets.select(*_LOCATION_COLUMNS)
        buckets = bucket_count(outlets)
        self.elements = VersionedTable(
            folder / "elements", hash_bucket(buckets, *ELEMENT_KEY)
        )
        self.counts = VersionedTable(folder / "counts", spatial_partition_expr(buckets))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.elements.has_batch(batch_id):
            return
        changes = self._changes(deduplicate_elements(parse_map_responses(batch_df)))
        outlets, needs_update = self.outlets, lit(True)
        if self.counts.exists():
            locations = changes.selectExpr("lat AS latitude", "lon AS longitude")
            outlets = materialize(
                read_nearby_cells(self.counts, locations, RADIUS_KM).select(
                    *_LOCATION_COLUMNS
                )
            )
            needs_update = exists(array(*POI_COLUMNS), lambda delta: delta != 0)
        count_deltas = count_nearby(outlets, changes, weight=col("sign")).where(
            needs_update
        )
        # Commit counts first: until the elements are committed, a retry computes the same changes.
        self.counts.merge(
            outlets.join(count_deltas, "outlet_id"), _sum_poi_counts, batch_id
        )
        self.elements.upsert(
            changes.where("sign = 1").drop("sign"), ELEMENT_KEY, batch_id
        )

    def read(self) -> DataFrame:
        return self.counts.read().select("outlet_id", *POI_COLUMNS)

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        incoming_df, buckets = self.elements.stage(incoming_df)
        if not self.elements.exists():
            return incoming_df.withColumn("sign", lit(1))

        def to_signed_struct(df: DataFrame, name: str, sign: int) -> DataFrame:
            fields = [
                column for column in incoming_df.columns if column not in ELEMENT_KEY
            ]
            record = struct(*fields, lit(sign).alias("sign"))
            return df.select(*ELEMENT_KEY, record.alias(name))

        # Response and position are the leading struct fields, so the earlier record sorts first.
        return materialize(
            to_signed_struct(incoming_df, "new", 1)
            .join(
                to_signed_struct(self.elements.read(buckets), "old", -1),
                list(ELEMENT_KEY),
                "left",
            )
            .where("old IS NULL OR new < old")
            .select(*ELEMENT_KEY, inline(array_compact(array("new", "old"))))
        )


class WeatherCache(StreamJob):
    """Maintains the weather data and ``attempts`` count for each grid cell."""

    table = "weather_responses"

    def __init__(self, folder: Folder, buckets: int = 4) -> None:
        super().__init__(folder)
        self.seen = VersionedTable(folder / "seen_responses")
        self.cells = VersionedTable(folder / "cells", hash_bucket(buckets, *CELL_KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.has_batch(batch_id):
            return
        responses = summarize_responses(batch_df).distinct()
        if self.seen.exists():
            responses = responses.join(self.seen.read(), "response_id", "anti")
        responses = materialize(responses).withColumn("attempts", lit(1))
        # Commit cells first: until the ids are committed, a retry finds the same new responses.
        self.cells.merge(
            _merge_responses_by_cell(responses), _merge_responses_by_cell, batch_id
        )
        self.seen.append(responses.select("response_id"), batch_id)

    def read(self) -> DataFrame:
        return self.cells.read().drop("usable")


def _sum_poi_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_LOCATION_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in POI_COLUMNS]
    )


def _merge_responses_by_cell(answers: DataFrame) -> DataFrame:
    return answers.groupBy(*CELL_KEY).agg(
        F.sum("attempts").alias("attempts"),
        bool_or("usable").alias("usable"),
        *build_first_valid_response_aggs(),
    )
