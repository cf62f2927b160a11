"""Caches token ids per word, so encoding a text costs little more than splitting it into words."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from brimline.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
)

Encoder = Callable[[pa.Array], pa.ListArray]

# Words of up to 23 bytes are packed into a three-integer key, padded with a byte invalid in UTF-8.
_KEY_PARTS = 3
_KEY_BYTES = 8 * _KEY_PARTS
_PADDING = (255 * (np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None])).astype(
    np.uint8
)
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_SLOTS_PER_WORD = 4
_IDS_PER_WORD = 6
_SPACE, _LETTER, _MARK, _OTHER = range(4)


class WordEncodingCache:
    """Encodes texts word by word, passing only cache misses to ``encode``.

    Words end at ASCII whitespace, and where one of ``marks`` follows an ASCII letter. A word that
    is too long for a key, or whose hash slot is occupied, is re-encoded. When the cache is full
    it evicts the newer half, since the older half holds the common words.
    """

    def __init__(
        self, encode: Encoder, marks: str = "", capacity: int = 1 << 21
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._kinds = bytearray([_OTHER] * 256)
        for char_class, chars in enumerate(
            [string.whitespace, string.ascii_letters, marks]
        ):
            for byte in chars.encode():
                self._kinds[byte] = char_class
        # Entry 0 is the sentinel for an empty slot. Its key is all padding and matches no word.
        self._slots = np.zeros(_SLOTS_PER_WORD * capacity, np.int32)
        self._keys = _PADDING[:1].view(np.uint64).copy()
        self._bounds = np.zeros(2, np.int32)
        self._ids = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._make_room()
        content, text_offsets = from_binary_array(texts.cast(pa.binary()), "u1")
        starts, lengths = self._words(content, text_offsets)
        keys = _keys(content, starts, lengths)
        slots = ((keys @ _HASH_MULTIPLIERS >> 32) * len(self._slots) >> 32).view(
            np.int64
        )
        entries = self._slots[slots].astype(np.int64)
        key_diffs = self._keys.take(entries, axis=0) ^ keys
        misses = np.flatnonzero(key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2])

        missed_bytes = content[concat_ranges(starts[misses], lengths[misses])]
        missed_words = to_binary_array(
            missed_bytes, lengths_to_offsets(lengths[misses])
        ).dictionary_encode()
        entries[misses] = len(self._keys) + missed_words.indices.to_numpy()
        unique_misses = misses[np.unique(missed_words.indices, return_index=True)[1]]
        self._append(
            keys[unique_misses], self._encode(missed_words.dictionary.cast(pa.string()))
        )
        cacheable = unique_misses[
            (lengths[unique_misses] < _KEY_BYTES)
            & (self._slots[slots[unique_misses]] == 0)
        ]
        self._slots[slots[cacheable]] = entries[cacheable]

        id_starts = self._bounds[entries]
        id_counts = self._bounds[entries + 1] - id_starts
        offsets = lengths_to_offsets(id_counts)[np.searchsorted(starts, text_offsets)]
        return to_list_array(self._ids[concat_ranges(id_starts, id_counts)], offsets)

    def _words(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start offset and byte length of each word."""
        space = bytes([_SPACE])
        char_classes = np.frombuffer(
            space + content.tobytes().translate(self._kinds) + space, np.uint8
        )
        before = char_classes[:-1]
        after = char_classes[1:]
        is_boundary = (
            (before == _SPACE)
            | (after == _SPACE)
            | ((before == _LETTER) & (after == _MARK))
        )
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & (after != _SPACE))
        return starts, np.flatnonzero(is_boundary & (before != _SPACE)) - starts

    def _append(self, keys: np.ndarray, encoded: pa.ListArray) -> None:
        ids, offsets = flatten(encoded)
        num_entries = len(self._keys)
        num_ids = len(self._ids)
        self._resize(num_entries + len(keys), num_ids + len(ids))
        self._keys[num_entries:], self._bounds[num_entries:], self._ids[num_ids:] = (
            keys,
            num_ids + offsets,
            ids,
        )

    def _make_room(self) -> None:
        max_ids = _IDS_PER_WORD * self._capacity
        if len(self._keys) > self._capacity or len(self._ids) > max_ids:
            entries_within_id_budget = np.searchsorted(self._bounds, max_ids // 2) - 1
            num_retained = min(self._capacity // 2, entries_within_id_budget)
            self._slots[self._slots >= num_retained] = 0
            self._resize(num_retained, self._bounds[num_retained])

    def _resize(self, num_entries: int, num_ids: int) -> None:
        """Resize the arrays in place to avoid copying them for every batch."""
        self._keys.resize((num_entries, _KEY_PARTS), refcheck=False)
        self._bounds.resize(num_entries + 1, refcheck=False)
        self._ids.resize(num_ids, refcheck=False)


def _keys(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    padded = np.pad(content, (0, _KEY_BYTES))
    sliding_windows = np.ndarray(len(content), f"V{_KEY_BYTES}", padded, strides=1)
    keys = sliding_windows[starts].view(np.uint64).reshape(-1, _KEY_PARTS)
    return keys | _PADDING.view(np.uint64).take(lengths, axis=0, mode="clip")
