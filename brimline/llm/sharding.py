"""Size-balanced sharding using a fixed number of virtual slots.

A record's slot is a hash of its key and never changes. Rebalancing makes as few changes as it can
to the small slot-to-shard map and saves the result as a new version, so only records in reassigned
slots need to move.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from brimline.llm.grouping import sum_preceding_rows
from brimline.llm.runtime import text_or_empty
from brimline.sources.files import Journal


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards."""

    shard_of_slot: tuple[int, ...]
    shards: int

    @classmethod
    def round_robin(cls, shards: int, slots: int = 4096) -> SlotMap:
        return cls(tuple(slot % shards for slot in range(slots)), shards)

    @property
    def slots(self) -> int:
        return len(self.shard_of_slot)

    def shard_of(self, slot: Column) -> Column:
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]

    def rebalanced(
        self, slot_bytes: np.ndarray, shards: int, tolerance: float = 0.001
    ) -> SlotMap:
        """Move slots until shard sizes differ by at most ``tolerance * mean`` or no move helps."""
        if not 0 < shards <= self.slots:
            raise ValueError(f"{self.slots} slots cannot fill {shards} shards")
        shard_of_slot = np.array(self.shard_of_slot)
        shard_bytes = np.zeros(max(shards, self.shards), np.int64)
        np.add.at(shard_bytes, shard_of_slot, slot_bytes)

        def move_to_smallest_shard(slot: int) -> None:
            shard_bytes[shard_of_slot[slot]] -= slot_bytes[slot]
            shard_of_slot[slot] = shard_bytes[:shards].argmin()
            shard_bytes[shard_of_slot[slot]] += slot_bytes[slot]

        for slot in sorted(
            np.flatnonzero(shard_of_slot >= shards), key=lambda slot: -slot_bytes[slot]
        ):
            move_to_smallest_shard(slot)
        while np.ptp(shard_bytes[:shards]) > tolerance * shard_bytes[:shards].mean():
            slot = _best_slot_to_move(shard_of_slot, shard_bytes[:shards], slot_bytes)
            if slot is None:
                break
            move_to_smallest_shard(slot)
        return SlotMap(tuple(shard_of_slot.tolist()), shards)

    def moves_to(self, other: SlotMap) -> list[tuple[int, int, int]]:
        """Return ``(slot, old_shard, new_shard)`` for each slot reassigned in ``other``."""
        entries = enumerate(zip(self.shard_of_slot, other.shard_of_slot, strict=True))
        return [(slot, old, new) for slot, (old, new) in entries if old != new]


@dataclass(frozen=True)
class Sharding:
    """Assigns documents to shards using a slot map versioned in ``journal``.

    Rows with equal ``key`` columns share a shard; ``key=("text",)`` co-locates duplicates but can
    cause skew. Rows whose key columns are all null are hashed by text instead. A document's size is
    its text length in UTF-8 bytes plus one, so null or empty text has size 1.
    """

    journal: Journal
    key: Sequence[str] = ("doc_id",)
    slots: int = 4096

    def slot_map(self, version: int | None = None) -> SlotMap | None:
        """Load the latest or given map version. Return ``None`` before the first ``rebalance``."""
        state = self.journal.latest() if version is None else self.journal.at(version)
        if not state:
            return None
        if (state["key"], len(state["shard_of_slot"])) != (list(self.key), self.slots):
            raise ValueError(
                "The key and the number of slots are fixed by the stored map"
            )
        return SlotMap(tuple(state["shard_of_slot"]), state["shards"])

    def rebalance(self, documents: DataFrame, shards: int) -> SlotMap:
        """Rebalance the map by slot size in ``documents`` and save a new version if it changed."""
        slot_sizes = documents.groupBy(self._virtual_slot()).agg(F.sum(_size()))
        slot_bytes = np.zeros(self.slots, np.int64)
        for slot, size in slot_sizes.collect():
            slot_bytes[slot] = size
        current = self.slot_map()
        updated = (current or SlotMap.round_robin(shards, self.slots)).rebalanced(
            slot_bytes, shards
        )
        if updated != current:
            self.journal.record(
                self.journal.latest() | asdict(updated) | {"key": list(self.key)}
            )
        return updated

    def assign(
        self, documents: DataFrame, slot_map: SlotMap, **extra_cols: Column
    ) -> DataFrame:
        """Return ``doc_id``, ``size``, ``virtual_slot``, ``shard``, ``position`` and extra columns.

        Only these columns are shuffled; others are ignored. Positions are contiguous from 0 within
        each shard, ordered by virtual slot, id and text hash. Duplicate rows get distinct
        positions. The row-numbering window is partitioned by slot rather than by shard. Empty
        input returns no rows.
        """
        rows = documents.select(
            "doc_id",
            _size().alias("size"),
            self._virtual_slot().alias("virtual_slot"),
            xxhash64("text").alias("_tie"),
            *[column.alias(name) for name, column in extra_cols.items()],
        )
        slot_offsets = (
            rows.groupBy("virtual_slot")
            .agg(count("*").alias("_rows"))
            .withColumn("shard", slot_map.shard_of(col("virtual_slot")))
            .withColumn(
                "_first", sum_preceding_rows("_rows", ["shard"], ["virtual_slot"])
            )
        )
        rank_in_slot = row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "_tie")
        )
        position = (col("_first") + rank_in_slot - 1).alias("position")
        sharded = rows.join(broadcast(slot_offsets), "virtual_slot")
        return sharded.select(
            "doc_id", "size", "virtual_slot", "shard", position, *extra_cols
        )

    def write(self, documents: DataFrame, slot_map: SlotMap, path: str) -> None:
        """Write all columns to a new path partitioned by ``shard``, replacing any such column."""
        sharded = documents.withColumn("shard", slot_map.shard_of(self._virtual_slot()))
        # Each task writes a file per shard, which avoids shuffling text or a single task per shard.
        sharded.write.partitionBy("shard").parquet(path)

    def _virtual_slot(self) -> Column:
        is_null_key = coalesce(
            *[col(name).cast("string") for name in self.key]
        ).isNull()
        key_hash = when(is_null_key, xxhash64("text")).otherwise(xxhash64(*self.key))
        return pmod(key_hash, lit(self.slots)).cast("int")


def _size() -> Column:
    return octet_length(text_or_empty()).cast("long") + 1


def _best_slot_to_move(
    shard_of_slot: np.ndarray, shard_bytes: np.ndarray, slot_bytes: np.ndarray
) -> int | None:
    """Return the slot whose move to the smallest shard most reduces the sum of squared sizes."""
    gain = slot_bytes.astype(float) * (
        shard_bytes[shard_of_slot] - shard_bytes.min() - slot_bytes
    )
    return int(gain.argmax()) if gain.max() > 0 else None
