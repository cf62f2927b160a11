"""Output storage for the batch stages. Each table is a plain directory that any reader can open.

Tables are never written in place. A transaction writes to its own staging directory, commits by
atomically recording a manifest of renames, and then applies them. A failure before the commit
leaves existing tables unchanged. After the commit, the next client to access the lake completes
any pending renames. Replaced data is archived, never deleted.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brimline.operators.lookup import Lookup
from brimline.sources.datasets import Dataset
from brimline.sources.files import Folder, MissingTable

log = logging.getLogger(__name__)

DISTRIBUTORS = "bronze/distributors"
MAP_ELEMENTS = "external/map_elements"
WEATHER_CELLS = "external/weather_cells"
POI_COUNTS = "external/poi_counts"
EXTERNAL_FEATURES = "external/features"
MONTHLY_TOTALS = "gold/monthly_totals"
MODEL_READY = "gold/model_ready"
OUTLET_FEATURES = "gold/outlet_features"
ANALYSIS = "gold/potential_analysis"
ENSEMBLE = "models/ensemble"
PREDICTIONS = "output/predictions"
SCORES = "output/scores"
CONTRIBUTIONS = "output/contributions"
GATE_REPORT = "output/gate_report"

_CHANGES, _PUBLISHING = "_changes", "_publishing"
_RENAMES, _FINISHED = "renames.json", "_SUCCESS"
_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
_rename_lock = threading.Lock()


def bronze_path(dataset: Dataset) -> str:
    return f"bronze/{dataset.name}"


def silver(dataset: Dataset) -> str:
    return f"silver/{dataset.name}"


def quarantine(dataset: Dataset) -> str:
    return f"quarantine/{dataset.name}"


@dataclass(frozen=True)
class Lake:
    """Parquet tables and CSV exports under one root, addressed by their relative path.

    ``on_written`` is called with the name of each committed table, e.g. to update a catalog.
    Each table supports only one writer at a time.
    """

    spark: SparkSession
    root: str
    on_written: Callable[[str], None] = lambda name: None

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.root) / name

    def has(self, name: str) -> bool:
        """Return whether the table exists and is fully written."""
        return bool(self._parts(name))

    def paths(self, name: str) -> list[str]:
        """Return the paths containing the table's data."""
        parts = self._parts(name)
        if not parts:
            raise MissingTable(
                f"{name} is missing under {self.root}; run the stage that writes it"
            )
        return [self.folder(part).path for part in parts]

    def size_bytes(self, name: str) -> int:
        return sum(self.folder(part).size_bytes() for part in self._parts(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*self.paths(name))

    def read_report(self, name: str) -> DataFrame:
        return self.read(f"reports/{name}")

    def read_csv(self, name: str) -> DataFrame:
        """Read a CSV export as strings, taking column names from its header."""
        # Override nullValue, since quoted empty strings are read as null by default.
        reader = self.spark.read.options(**_CSV_DIALECT, multiLine=True, nullValue="\0")
        return reader.csv(self.paths(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table, even if ``df`` is empty, and read it back."""
        self.store(name, lambda folder: df.write.parquet(folder.path))
        return self.read(name, df.schema)

    def report(self, name: str, df: DataFrame) -> None:
        """Overwrite a small report under ``reports/`` and log all of its rows."""
        report_df = self.write(f"reports/{name}", df)
        if log.isEnabledFor(logging.INFO):
            title = name.replace("_", " ").capitalize()
            log.info("%s\n%s", title, report_df.toPandas().to_string(index=False))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite a directory of CSV part files, each with a header."""
        writer = df.write.options(
            **_CSV_DIALECT,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        self.store(name, lambda folder: writer.csv(folder.path))

    def store(self, name: str, write_fn: Callable[[Folder], None]) -> None:
        """Overwrite a directory with the output that ``write_fn`` writes to a staging path."""
        with self.change() as txn:
            txn.store(name, write_fn)

    @contextmanager
    def change(self) -> Iterator[LakeTransaction]:
        """Open a transaction whose writes are committed together unless the block raises.

        DataFrames that read a modified table become invalid once the block exits.
        """
        txn = LakeTransaction(self.spark, self.root)
        yield txn
        self.folder(f"{txn.home}/{_RENAMES}").write_text(json.dumps(txn.renames()))
        # The transaction is committed as soon as this marker exists.
        (self.folder(_PUBLISHING) / txn.name).write_text("")
        self._finish_publishing()
        for name in txn.edits:
            self.on_written(name)

    def superseded_folders(self) -> list[str]:
        """List directories of replaced or uncommitted data, oldest first.

        They are safe to delete when no job is writing.
        """
        self._finish_publishing()
        return [
            (self.folder(_CHANGES) / name).path
            for name in self.folder(_CHANGES).children()
        ]

    def _parts(self, name: str) -> list[str]:
        self._finish_publishing()
        return [name] if (self.folder(name) / _FINISHED).exists() else []

    def _finish_publishing(self) -> None:
        with _rename_lock:
            for txn_id in self.folder(_PUBLISHING).children():
                renames = json.loads(
                    self.folder(f"{_CHANGES}/{txn_id}/{_RENAMES}").read_text()
                )
                marker_rename = (
                    f"{_PUBLISHING}/{txn_id}",
                    f"{_CHANGES}/{txn_id}/published",
                )
                for source, target in [*renames, marker_rename]:
                    self._rename_once(self.folder(source), self.folder(target))

    @staticmethod
    def _rename_once(source: Folder, target: Folder) -> None:
        """Rename idempotently, as an earlier attempt or another application may have done so."""
        try:
            source.move_to(target)
        except FileExistsError:
            if not target.exists():
                raise


@dataclass
class _TableEdit:
    """Pending changes to a table: its base directory, dropped files and appended directories."""

    base: str
    dropped: set[str] = field(default_factory=set)
    added: list[str] = field(default_factory=list)


def _generate_change_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class LakeTransaction(Lake):
    """A transactional view of the lake whose reads include its own uncommitted writes."""

    name: str = field(default_factory=_generate_change_id)
    edits: dict[str, _TableEdit] = field(default_factory=dict)

    @property
    def home(self) -> str:
        return f"{_CHANGES}/{self.name}"

    @contextmanager
    def change(self) -> Iterator[LakeTransaction]:
        """Reuse this transaction for nested blocks."""
        yield self

    def store(self, name: str, write_fn: Callable[[Folder], None]) -> None:
        self._enter(name, self._staged(write_fn), append=False)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a table without rewriting existing files, and read back only the new rows."""
        staging_dir = self._staged(lambda folder: df.write.parquet(folder.path))
        self._enter(name, staging_dir, append=True)
        return self._read_parts([staging_dir], df.schema)

    def split(
        self,
        df: DataFrame,
        names: Sequence[str],
        table_index: Column,
        *,
        append: bool = False,
    ) -> list[DataFrame]:
        """Route rows to multiple tables in a single pass and read back the rows written to each.

        ``table_index`` is each row's index into ``names``. Tables with no rows get an empty write.
        """
        writer = df.withColumn("table_no", table_index).write.partitionBy("table_no")
        staging_dir = self._staged(lambda folder: writer.parquet(folder.path))
        partitions = [f"table_no={i}" for i in range(len(names))]
        if unexpected := set(self.folder(staging_dir).children()) - set(partitions):
            raise ValueError(
                f"Rows chose none of {len(names)} tables: {sorted(unexpected)}"
            )
        for name, part in zip(names, partitions):
            if not (self.folder(staging_dir) / part).exists():
                df.limit(0).write.parquet((self.folder(staging_dir) / part).path)
            self._enter(name, f"{staging_dir}/{part}", append)
        return [
            self._read_parts([f"{staging_dir}/{part}"], df.schema)
            for part in partitions
        ]

    def take(self, name: str, lookup: Lookup) -> DataFrame:
        """Delete and return rows matching the lookup keys, rewriting only the affected files.

        This must be the transaction's first modification of the table.
        """
        if name in self.edits:
            raise ValueError(f"{name} has already been edited in this change")
        df = self.read(name)
        matched_df = lookup.join(
            df.select(*lookup.keys, col("_metadata.file_name")), "semi"
        )
        files = {
            file for (file,) in matched_df.select("file_name").distinct().collect()
        }
        if not files:
            return df.limit(0)
        affected_df = self._read_parts(
            [f"{name}/{file}" for file in sorted(files)], df.schema
        )
        self.append(name, lookup.join(affected_df, "anti"))
        self.edits[name].dropped = files
        return lookup.join(affected_df, "semi")

    def renames(self) -> list[tuple[str, str]]:
        """Return the renames to apply on commit, ordered so that each target is free when used."""
        renames = []
        for name, edit in self.edits.items():
            archive = f"{self.home}/old/{name}"
            if edit.base != name:
                renames += [(name, archive)] if self.folder(name).exists() else []
                renames.append((edit.base, name))
            renames += [
                (f"{name}/{file}", f"{archive}/{file}") for file in sorted(edit.dropped)
            ]
            for part in edit.added:
                renames += [
                    (f"{part}/{f}", f"{name}/{f}") for f in self.folder(part).children()
                ]
        return renames

    def _staged(self, write_fn: Callable[[Folder], None]) -> str:
        staging_dir = f"{self.home}/new/{uuid.uuid4().hex[:12]}"
        write_fn(self.folder(staging_dir))
        return staging_dir

    def _enter(self, name: str, staging_dir: str, append: bool) -> None:
        if append and self.has(name):
            self.edits.setdefault(name, _TableEdit(name)).added.append(staging_dir)
            return
        if not (self.folder(staging_dir) / _FINISHED).exists():
            (self.folder(staging_dir) / _FINISHED).write_text("")
        self.edits[name] = _TableEdit(staging_dir)

    def _parts(self, name: str) -> list[str]:
        edit = self.edits.get(name)
        if edit is None:
            return super()._parts(name)
        if not edit.dropped:
            return [edit.base, *edit.added]
        # Spark looks up every input path, so list individual files only when some are dropped.
        files = [
            file
            for file in self.folder(edit.base).children()
            if file not in edit.dropped
        ]
        return [*(f"{edit.base}/{file}" for file in files), *edit.added]

    def _read_parts(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[self.folder(part).path for part in parts]
        )
