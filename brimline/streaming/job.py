"""Base class for all streaming jobs.

Late rows must never be dropped, so there is no watermark to expire state. Jobs therefore keep
their state in their output tables instead of duplicating it in a state store. Each table tracks
its committed micro-batches, so a batch replayed after a restart is applied exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from brimline.sources.datasets import TABLE_SCHEMAS
from brimline.sources.files import Folder


class StreamJob(ABC):
    """Streams files from a landing folder, storing its tables and checkpoint under ``folder``."""

    # Name of the input table, which arrives as Parquet files.
    table: ClassVar[str]

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def source(self, reader: DataStreamReader, landing_path: str) -> DataFrame:
        return reader.schema(TABLE_SCHEMAS[self.table]).parquet(landing_path)

    def start(
        self,
        landing_path: str,
        *,
        every: str | None = None,
        files_per_batch: int = 1_000,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"5 minutes"``.

        Without an interval, process all available files and stop.
        """
        reader = self.folder.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source(reader, landing_path)
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_path: str, files_per_batch: int = 1_000) -> None:
        """Process all files that arrived since the last run, then stop."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()
