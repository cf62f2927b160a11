import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from brimline.llm import queries
from brimline.llm.sharding import Sharding, SlotMap
from brimline.sources.files import Journal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_by_key, data_dir


def validate_and_measure_shards(assignments, position_col="position"):
    """Assert that each shard's positions are contiguous from 0 and return the bytes per shard."""
    shard_bytes = {}
    for shard in {row["shard"] for row in assignments}:
        shard_rows = [row for row in assignments if row["shard"] == shard]
        assert sorted(row[position_col] for row in shard_rows) == list(
            range(len(shard_rows))
        )
        shard_bytes[shard] = sum(row["size"] for row in shard_rows)
    return shard_bytes


def test_adding_shard_creates_new_version_with_minimal_data_movement(spark, folder):
    rows = [(n, generate_text(0 if n % 3 == 0 else n, 5 + n % 40)) for n in range(3000)]
    docs_df = documents(spark, rows)
    sharding = Sharding(Journal(folder))
    old_map = sharding.rebalance(docs_df, 4)
    assert sharding.rebalance(docs_df, 4) == old_map
    new_map = sharding.rebalance(docs_df, 5)
    assert (sharding.slot_map(1), sharding.slot_map(2), sharding.slot_map()) == (
        old_map,
        new_map,
        new_map,
    )

    before, after = (
        collect_by_key(sharding.assign(docs_df, slot_map), "doc_id")
        for slot_map in (old_map, new_map)
    )
    shard_bytes = validate_and_measure_shards(list(after.values()))
    assert len(shard_bytes) == 5 and max(shard_bytes.values()) < 1.005 * min(
        shard_bytes.values()
    )
    moved_rows = [
        row for doc_id, row in after.items() if row["shard"] != before[doc_id]["shard"]
    ]
    assert {row["virtual_slot"] for row in moved_rows} == {
        slot for slot, _, _ in old_map.moves_to(new_map)
    }
    assert sum(row["size"] for row in moved_rows) < 0.205 * sum(shard_bytes.values())

    sharding.write(docs_df, new_map, (folder / "shards").path)
    written = collect_by_key(spark.read.parquet((folder / "shards").path), "doc_id")
    assert {doc_id: (row["text"], row["shard"]) for doc_id, row in written.items()} == {
        doc_id: (text, after[doc_id]["shard"]) for doc_id, text in rows
    }


def test_assignments_match_reference_slot_map(spark, folder):
    sizes = {n: 1 + n * n % 211 for n in range(-50, 400)}
    slots = {n: xxhash.xxh64_intdigest(np.int64(n).tobytes(), 42) % 64 for n in sizes}
    weights = [
        sum(size for n, size in sizes.items() if slots[n] == slot) for slot in range(64)
    ]

    def compute_shard_loads(owners):
        return [
            sum(w for w, owner in zip(weights, owners) if owner == shard)
            for shard in range(5)
        ]

    owners, next_owners = None, [slot % 5 for slot in range(64)]
    while next_owners != owners:
        owners, least_loaded = next_owners, int(
            np.argmin(compute_shard_loads(next_owners))
        )
        candidates = [
            [*owners[:slot], least_loaded, *owners[slot + 1 :]] for slot in range(64)
        ]
        if np.ptp(compute_shard_loads(owners)) > 0.001 * np.mean(
            compute_shard_loads(owners)
        ):
            next_owners = min(
                [owners, *candidates],
                key=lambda candidate: sum(
                    x * x for x in compute_shard_loads(candidate)
                ),
            )
    sorted_ids = sorted(sizes, key=slots.get)
    expected = {
        (n, slots[n], shard, position)
        for shard in range(5)
        for position, n in enumerate(n for n in sorted_ids if owners[slots[n]] == shard)
    }

    docs_df = documents(spark, [(n, "x" * (size - 1)) for n, size in sizes.items()])
    sharding = Sharding(Journal(folder), slots=64)
    assignments_df = sharding.assign(docs_df, sharding.rebalance(docs_df, 5)).drop(
        "size"
    )
    assert set(map(tuple, assignments_df.collect())) == expected


def test_removing_shards_redistributes_their_slots():
    sizes = np.random.default_rng(0).integers(0, 1000, 4096)
    old_map = SlotMap.round_robin(8).rebalanced(sizes, 8)
    new_map = old_map.rebalanced(sizes, 6)
    assert {old_shard for _, old_shard, _ in old_map.moves_to(new_map)} == {6, 7}
    assert np.ptp(np.bincount(new_map.shard_of_slot, sizes)) <= 0.001 * sizes.sum() / 6
    with pytest.raises(ValueError):
        old_map.rebalanced(sizes, 0)


def test_text_shard_key_colocates_duplicates_and_is_immutable(spark, folder):
    docs_df = documents(spark, [(n, generate_text(n % 20, 10)) for n in range(200)])
    sharding = Sharding(Journal(folder), key=("text",))
    assignments = sharding.assign(docs_df, sharding.rebalance(docs_df, 4)).collect()
    assert len({(row["doc_id"] % 20, row["shard"]) for row in assignments}) == 20
    with pytest.raises(ValueError, match="fixed"):
        Sharding(Journal(folder)).slot_map()


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_row_is_assigned_exactly_once(spark, folder, rows):
    docs_df = documents(spark, rows)
    sharding = Sharding(Journal(folder))
    assignments = sharding.assign(docs_df, sharding.rebalance(docs_df, 3)).collect()
    assert set(validate_and_measure_shards(assignments)) <= {0, 1, 2}
    expected_sizes = Counter(
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    assert (
        Counter((row["doc_id"], row["size"]) for row in assignments) == expected_sizes
    )


def test_query_balances_eight_shards(spark):
    folder = data_dir("sf0.01")
    assignments = queries.shard_assignments(spark, folder).collect()
    shard_bytes = validate_and_measure_shards(assignments, "slot")
    assert sorted(shard_bytes) == list(range(8)) and max(
        shard_bytes.values()
    ) < 1.005 * min(shard_bytes.values())
    texts = collect_by_key(
        queries.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    expected = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["text_crc32"] for row in assignments} == expected
