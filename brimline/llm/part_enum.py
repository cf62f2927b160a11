"""PartEnum signatures (Arasu et al., 2006) of the character multisets of words.

A word is encoded as a binary vector with one dimension per character and occurrence number, so
"banana" sets a1, a2, a3, b1, n1 and n2. An insertion or deletion changes one dimension, and a
substitution changes two. The dimensions are split into partitions, and each partition into parts.
Two vectors within the Hamming distance differ in only a few parts of at least one partition. Each
way of omitting that many parts yields a signature, so the two vectors are guaranteed to share one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brimline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_positions_in_runs,
    splitmix64,
)

HAMMING_DISTANCE = 2
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class PartEnum:
    """More ``parts`` or fewer ``partitions`` give more signatures and fewer false positives."""

    partitions: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.partitions < 1 or self.parts <= self.differing_parts:
            raise ValueError("A signature must keep at least one part of a partition")

    @property
    def differing_parts(self) -> int:
        return HAMMING_DISTANCE // self.partitions

    def sign(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of signatures for each word, and its vector XOR-folded into 64 bits.

        Folding never increases the Hamming distance.
        """
        text = "".join(words.to_pylist())
        word_index = offsets_to_parent_indices(
            lengths_to_offsets(pc.utf8_length(words).to_numpy())
        )
        keys = np.sort(
            word_index << _CODE_POINT_BITS
            | np.frombuffer(text.encode("utf-32-le"), "<u4")
        )
        code_point = keys & ((1 << _CODE_POINT_BITS) - 1)
        occurrence = get_positions_in_runs(keys)
        dimension_hash = splitmix64(occurrence << _CODE_POINT_BITS | code_point)

        # Assign a character's occurrences to parts round-robin, so frequent ones spread evenly.
        total_parts = self.partitions * self.parts
        part_index = (
            np.int64(splitmix64(code_point) % total_parts) + occurrence
        ) % total_parts
        projections = np.zeros(len(words) * total_parts, np.uint64)
        np.add.at(projections, word_index * total_parts + part_index, dimension_hash)
        projections = projections.reshape(len(words), self.partitions, self.parts)
        subsets = combinations(range(self.parts), self.parts - self.differing_parts)
        subset_hashes = np.hstack(
            [projections[:, :, subset].sum(axis=2) for subset in subsets]
        )

        bitmaps = np.zeros(len(words), np.uint64)
        np.bitwise_xor.at(
            bitmaps, word_index, np.uint64(1) << (dimension_hash >> np.uint64(58))
        )
        return subset_hashes + splitmix64(~np.arange(subset_hashes.shape[1])), bitmaps
