"""A versioned Parquet table with atomic, idempotent appends and upserts.

Plain Parquet cannot be updated in place without being briefly unreadable. Each write therefore
creates new folders for the affected partitions only, then commits the list of active folders to a
journal. Readers see the previous version until the commit. A write that specifies a ``batch`` is
skipped if that batch is already committed, so retries are safe. Assumes a single writer at a time.

Commit cost does not grow with table history: numeric batch ids are stored as ranges, and a long
folder list is sealed, meaning it stays in its original version and later versions reference it.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, when
from pyspark.sql.types import StructType

from brimline.operators.frames import empty_frame, materialize_with_metrics
from brimline.operators.lookup import Lookup
from brimline.sources.files import Folder, Journal, MissingTable

_PART, _TARGET = "part", "target"
_FOLDERS_PER_VERSION = 1_000
_HASH_BUCKET = re.compile(r"pmod\(xxhash64\((?P<key>.*)\), \d+\)")

# Folders of at least this size can be read efficiently without compaction.
FULL_FOLDER_BYTES = 64 * 1024 * 1024


def hash_bucket(buckets: int, *columns: str) -> str:
    """Build a hash partition expression for tables whose writes lack temporal or spatial locality."""
    return f"pmod(xxhash64({', '.join(columns)}), {buckets})"


@dataclass(frozen=True)
class StagedWrite:
    """Rows written under a table's folder but not yet committed."""

    folder: Folder
    write: str
    schema: StructType

    def read(self) -> DataFrame:
        return _read_folders(
            self.folder, _list_partition_folders(self.folder, self.write), self.schema
        )


def split(
    rows: DataFrame,
    target_index: Column,
    targets: Sequence[tuple[VersionedTable, Sequence[str]]],
) -> list[StagedWrite]:
    """Split ``rows`` into one staged write per target table, in a single pass.

    ``target_index`` is each row's index into ``targets``, a sequence of (table, columns) pairs.
    """
    tables = [table for table, _ in targets]
    write_id = uuid.uuid4().hex
    partition_exprs = [
        when(col(_TARGET) == i, expr(t.rule or "0")) for i, t in enumerate(tables)
    ]
    partitioned_df = rows.withColumn(_TARGET, target_index).withColumn(
        _PART, coalesce(*partition_exprs)
    )
    # Most rows go to the first table, so only shuffle if that table is partitioned.
    partitioned_df = (
        partitioned_df.hint("rebalance", _TARGET, _PART)
        if tables[0].rule
        else partitioned_df
    )
    staging_folder = tables[0].folder / "data" / f"_{write_id}"
    partitioned_df.write.partitionBy(_TARGET, _PART).parquet(staging_folder.path)
    for name in staging_folder.children():
        table = tables[int(name.removeprefix(f"{_TARGET}="))]
        (staging_folder / name).move_to(table.folder / "data" / write_id)
    return [
        StagedWrite(table.folder, write_id, rows[list(columns)].schema)
        for table, columns in targets
    ]


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table whose versions are tracked in a journal.

    ``partition`` is a SQL expression that maps a row's key to a non-null number. It is stored on
    the first commit, and the stored expression applies from then on. Tables whose writes affect few
    partitions can disable ``rebalance`` to avoid a shuffle: each task then writes one file per
    partition.
    """

    folder: Folder
    partition: str | None = None
    rebalance: bool = True

    def exists(self) -> bool:
        return bool(self._journal.latest())

    def has_batch(self, batch: int | str | None) -> bool:
        state = self._journal.latest()
        ranges = state.get("batch_ranges", []) if isinstance(batch, int) else []
        return batch in state.get("batches", []) or any(
            start <= batch <= end for start, end in ranges
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._journal.latest().get("version", 0)

    @property
    def rule(self) -> str | None:
        """The effective partition expression."""
        return self._journal.latest().get("partition", self.partition)

    @property
    def is_bucketed(self) -> bool:
        return bool(_HASH_BUCKET.fullmatch(self.rule or ""))

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the latest version, optionally pruned to the given partitions."""
        state = self._written_state()
        active_folders = self._live_folders(state).items()
        names = [
            name
            for name, part in active_folders
            if partitions is None or part in partitions
        ]
        return _read_folders(self.folder, names, StructType.fromJson(state["schema"]))

    def stage(self, rows: DataFrame) -> tuple[DataFrame, set[int]]:
        """Materialize ``rows`` and return them with the set of partitions they belong to."""
        staged_df, metrics = materialize_with_metrics(
            rows, parts=collect_set(expr(self.rule or "0"))
        )
        return staged_df, set(metrics["parts"])

    def append(
        self, rows: DataFrame | StagedWrite, batch: int | str | None = None
    ) -> None:
        """Append rows without reading or rewriting existing data."""
        if not self.has_batch(batch):
            self._commit([rows], (), batch)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: int | str | None = None
    ) -> None:
        """Insert rows, replacing existing rows with matching keys. Keys must be unique."""

        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "anti")
            )

        self._rewrite(rows, upsert_rows, batch)

    def replace(
        self,
        keys: Sequence[str],
        deletes_df: DataFrame,
        rows: DataFrame | StagedWrite,
        batch: int | str | None = None,
    ) -> None:
        """Delete every existing row whose key appears in ``deletes_df``, then insert ``rows``."""
        if self.has_batch(batch):
            return
        deletes_df, partitions = (
            self.stage(deletes_df) if self.exists() else (deletes_df, set())
        )
        retained = (
            [Lookup.of_keys(deletes_df, *keys).join(self.read(partitions), "anti")]
            if partitions
            else []
        )
        self._commit([*retained, rows], partitions, batch)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | str | None = None,
    ) -> None:
        """Merge partial aggregates into the stored ones by applying ``combine`` to their union."""
        self._rewrite(
            rows,
            lambda existing_df, updates_df: combine(
                existing_df.unionByName(updates_df)
            ),
            batch,
        )

    def compact(self, full_bytes: int = FULL_FOLDER_BYTES) -> int:
        """Compact the small folders left by appends in each partition and return their count.

        Folders of ``full_bytes`` or more are neither read nor rewritten, so cost scales with the
        data added since the last compaction, not with table size. Rows and batch ids are preserved.
        """
        state = self._journal.latest()
        active_folders = self._live_folders(state)
        sizes = {
            name: (self.folder / name).size_bytes()
            for name in _filter_fragmented_folders(active_folders)
        }
        small_folders = _filter_fragmented_folders(
            {name: active_folders[name] for name in sizes if sizes[name] < full_bytes}
        )
        if small_folders:
            partitions = set(small_folders.values())
            large_folders = {
                n: part
                for n, part in active_folders.items()
                if part in partitions and n not in small_folders
            }
            rows = _read_folders(
                self.folder, small_folders, StructType.fromJson(state["schema"])
            )
            self._record(
                state,
                [self._draft(rows, state["partition"] or "0")],
                partitions,
                large_folders,
            )
        return len(small_folders)

    def rebucket(self, buckets: int) -> None:
        """Repartition a ``hash_bucket`` table that has outgrown its original bucket count.

        Later writes use the new count, regardless of the count their job was configured with.
        """
        state = self._written_state()
        bucket_match = _HASH_BUCKET.fullmatch(state["partition"] or "")
        if not bucket_match or buckets < 1:
            raise ValueError(
                f"A table partitioned by {self.rule} cannot have {buckets} buckets"
            )
        partition_expr = hash_bucket(buckets, bucket_match["key"])
        if partition_expr != state["partition"]:
            all_partitions = set(self._live_folders(state).values())
            self._record(
                state | {"partition": partition_expr},
                [self._draft(self.read(), partition_expr)],
                all_partitions,
            )

    def superseded_folders(self) -> list[str]:
        """List folders used only by older versions, safe to delete once those have no readers."""
        active_folders = self._live_folders(self._journal.latest())
        write_ids = (self.folder / "data").children()
        all_folders = [
            name
            for write_id in write_ids
            for name in _list_partition_folders(self.folder, write_id)
        ]
        return [
            (self.folder / name).path
            for name in all_folders
            if name not in active_folders
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "versions")

    def _written_state(self) -> dict[str, Any]:
        state = self._journal.latest()
        if not state:
            raise MissingTable(f"Nothing has been written to {self.folder.path}")
        return state

    def _live_folders(self, state: dict[str, Any]) -> dict[str, int]:
        """Map active folders to partitions. A sealed folder is active until its partition is replaced."""
        return {
            name: part
            for version in state.get("sealed", [])
            for name, part in self._journal.at(version)["folders"].items()
            if state["replaced_in"].get(str(part), 0) <= version
        } | state.get("folders", {})

    def _rewrite(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: int | str | None,
    ) -> None:
        if self.has_batch(batch):
            return
        rows, partitions = self.stage(rows) if self.exists() else (rows, set())
        self._commit(
            [merge_fn(self.read(partitions), rows) if partitions else rows],
            partitions,
            batch,
        )

    def _draft(
        self, rows: DataFrame, partition_expr: str | None, *, regroup: bool = True
    ) -> StagedWrite:
        write_id = uuid.uuid4().hex
        partitioned_df = rows.withColumn(_PART, expr(partition_expr or "0"))
        if partition_expr and regroup:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            partitioned_df = partitioned_df.hint("rebalance", _PART)
        partitioned_df.write.partitionBy(_PART).parquet(
            (self.folder / "data" / write_id).path
        )
        return StagedWrite(self.folder, write_id, rows.schema)

    def _commit(
        self,
        additions: Sequence[DataFrame | StagedWrite],
        replaced_partitions: Collection[int],
        batch: int | str | None,
    ) -> None:
        state = {"partition": self.partition} | self._journal.latest()
        partition_expr = state["partition"]
        staged_writes = [
            (
                rows
                if isinstance(rows, StagedWrite)
                else self._draft(rows, partition_expr, regroup=self.rebalance)
            )
            for rows in additions
        ]
        self._record(
            _with_applied_batch(state, batch), staged_writes, replaced_partitions
        )

    def _record(
        self,
        state: dict[str, Any],
        staged_writes: Sequence[StagedWrite],
        replaced_partitions: Collection[int],
        retained_folders: Mapping[str, int] | None = None,
    ) -> None:
        """Commit the version after ``state``, failing if a concurrent write already created it.

        Existing folders in ``replaced_partitions`` are dropped unless listed in ``retained_folders``.
        """
        version = state.get("version", 0)
        folders = state.get("folders", {})
        next_folders = {
            name: part
            for name, part in folders.items()
            if part not in replaced_partitions
        }
        if len(next_folders) >= _FOLDERS_PER_VERSION:
            state["sealed"], next_folders = [*state.get("sealed", []), version], {}
        replaced_in = state.get("replaced_in", {}) | {
            str(part): version + 1 for part in replaced_partitions
        }
        next_folders |= retained_folders or {}
        for staged_write in staged_writes:
            next_folders |= _list_partition_folders(self.folder, staged_write.write)
        state |= {"folders": next_folders, "replaced_in": replaced_in}
        self._journal.record(state | {"schema": staged_writes[-1].schema.jsonValue()})


def _list_partition_folders(table: Folder, write_id: str) -> dict[str, int]:
    names = (table / "data" / write_id).children()
    return {
        f"data/{write_id}/{name}": int(name.removeprefix(f"{_PART}=")) for name in names
    }


def _filter_fragmented_folders(folders: Mapping[str, int]) -> dict[str, int]:
    """Return the folders whose partition appears more than once in ``folders``."""
    counts = Counter(folders.values())
    return {name: part for name, part in folders.items() if counts[part] > 1}


def _read_folders(table: Folder, names: Iterable[str], schema: StructType) -> DataFrame:
    spark = table.spark
    paths = [(table / name).path for name in names]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_frame(spark, schema)
    )


def _with_applied_batch(
    state: dict[str, Any], batch: int | str | None
) -> dict[str, Any]:
    if batch is None:
        return state
    if isinstance(batch, str):
        return state | {"batches": [*state.get("batches", []), batch]}
    ranges: list[list[int]] = []
    for start, end in sorted([*state.get("batch_ranges", []), [batch, batch]]):
        if ranges and start == ranges[-1][1] + 1:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return state | {"batch_ranges": ranges}
