"""Reader for input tables, each stored as a file or directory named ``<table>.parquet``."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from brimline.operators.frames import empty_frame
from brimline.sources.datasets import TABLE_SCHEMAS
from brimline.sources.delivery import read_lines
from brimline.sources.files import Folder

log = logging.getLogger(__name__)

# Fallback distributor-to-province mapping, used when the input has no distributors table.
DEFAULT_DISTRIBUTORS = {
    "DIST_W_01": "Western",
    "DIST_W_02": "Western",
    "DIST_W_03": "Western",
    "DIST_C_01": "Central",
    "DIST_C_02": "Central",
    "DIST_C_03": "Central",
    "DIST_NW_01": "North-Western",
    "DIST_NW_02": "North-Western",
    "DIST_S_01": "Southern",
    "DIST_S_02": "Southern",
}
MAX_DISTRIBUTORS = 5_000


@dataclass(frozen=True)
class Inputs:
    """Reads input tables with explicit schemas to avoid schema inference jobs.

    ``since`` and ``before`` filter tables with a ``received_at`` column to one delivery window.
    """

    spark: SparkSession
    path: str
    since: datetime | None = None
    before: datetime | None = None

    def __str__(self) -> str:
        bounds = {"since": self.since, "before": self.before}
        return " ".join(
            [self.path, *(f"{name} {ts}" for name, ts in bounds.items() if ts)]
        )

    def has(self, table: str) -> bool:
        return self._location(table).exists()

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self._location(table).path
        )
        if self.since and "received_at" in df.columns:
            df = df.where(df["received_at"] >= self.since)
        if self.before and "received_at" in df.columns:
            df = df.where(df["received_at"] < self.before)
        return df

    def read_optional(self, table: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        if self.has(table):
            return self.read(table)
        log.warning("No %s table in %s; going on without it", table, self.path)
        return empty_frame(self.spark, TABLE_SCHEMAS[table])

    def delivered_lines(self) -> DataFrame:
        """Read raw lines from ``extract_lines`` if it exists, otherwise from the CSV files.

        Rows from ``extract_lines`` are deduplicated.
        """
        if self.has("extract_lines"):
            return self.read("extract_lines").distinct()
        return read_lines(Folder(self.spark, self.path))

    def distributors(self) -> dict[str, str]:
        """Map valid distributor IDs to provinces. Small enough to inline in plans as literals."""
        if not self.has("distributors"):
            log.warning(
                "No distributors table in %s; purchases from any but %s will be quarantined",
                self.path,
                ", ".join(DEFAULT_DISTRIBUTORS),
            )
            return DEFAULT_DISTRIBUTORS
        rows = (
            self.read("distributors")
            .dropna(subset="distributor_id")
            .take(MAX_DISTRIBUTORS + 1)
        )
        if len(rows) > MAX_DISTRIBUTORS:
            raise ValueError(
                f"{self.path} lists more than {MAX_DISTRIBUTORS} distributors"
            )
        return dict(rows)

    def _location(self, table: str) -> Folder:
        return Folder(self.spark, self.path) / f"{table}.parquet"
