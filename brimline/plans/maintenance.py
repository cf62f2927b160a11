"""Compact and rebucket a store's tables. Run only while the store's load or stream is stopped.

Each micro-batch adds small files to a clean table and its quarantine table. A table created with
few buckets also rewrites more rows per load as the number of outlets grows.
"""

from __future__ import annotations

from typing import NamedTuple

from brimline.sources.files import Folder, MissingTable
from brimline.sources.versioned import FULL_FOLDER_BYTES, VersionedTable


class MaintenanceStats(NamedTuple):
    """File counts before and after maintenance, and the number of folders only old versions use."""

    files_before: int
    files_after: int
    superseded_folders: int


def maintain_store(
    store: Folder, *, buckets: int | None = None, full_bytes: int = FULL_FOLDER_BYTES
) -> dict[str, MaintenanceStats]:
    """Compact every table in a store, and rebucket the bucketed tables if ``buckets`` is given.

    Rows and the record of applied batches are preserved, and nothing is deleted. Each table is
    updated atomically, so an interrupted run is safe to retry.
    """
    candidates = {name: VersionedTable(store / name) for name in store.children()}
    tables = {name: table for name, table in candidates.items() if table.exists()}
    if not tables:
        raise MissingTable(f"There is no table in {store.path}")
    return {
        name: _maintain_table(table, buckets, full_bytes)
        for name, table in tables.items()
    }


def _maintain_table(
    table: VersionedTable, buckets: int | None, full_bytes: int
) -> MaintenanceStats:
    files_before = len(table.read().inputFiles())
    if buckets is not None and table.is_bucketed:
        table.rebucket(buckets)
    table.compact(full_bytes)
    return MaintenanceStats(
        files_before, len(table.read().inputFiles()), len(table.superseded_folders())
    )
