"""Directly addressable codes (Brisaboa et al., 2013) for a segment of tokenized documents.

Token ids are assigned codes by descending frequency, and each code is split into chunks of 8, 4, 4,
8 and 8 bits. Level 0 stores every first chunk, level 1 the second chunk of the codes that need one,
and so on. A bitmap marks which codes continue, and a rank directory counts its set bits to give a
chunk's index in the next level. Random access to a token therefore takes a few small reads and does
not decode its neighbours.

Segment layout (little-endian)::

    header     "DAC1", then u64 counts: documents, symbols, and chunks in each of the five levels
    documents  ids (i64), id validity flags (u8), and end offsets (u64)
    symbols    the token id of each code (u32)
    levels     each: chunks (two per byte if 4 bits wide), bitmap, rank before each 512 bits (u32)
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from brimline.llm.arrays import lengths_to_offsets

_MAGIC = b"DAC1"
_WIDTHS = (8, 4, 4, 8, 8)
_HEADER = struct.Struct(f"<4s{2 + len(_WIDTHS)}Q")
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def encode_segment(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray
) -> bytes:
    """Serialize a segment from concatenated token ids and per-document token counts."""
    counts = np.bincount(token_ids)
    symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.uint32)
    token_to_code[symbols] = np.arange(len(symbols))
    parts = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        np.cumsum(doc_lengths).astype("<u8"),
        symbols.astype("<u4"),
    ]
    remaining = token_to_code[token_ids]
    level_sizes = []
    for width in _WIDTHS:
        level_sizes.append(len(remaining))
        chunks = remaining.astype(np.uint8) & ((1 << width) - 1)
        has_next_chunk = remaining >= 1 << width
        bitmap = _pad_to_multiple(
            np.packbits(has_next_chunk, bitorder="little"), _BLOCK_BYTES
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        parts += [
            _pack(chunks, width),
            bitmap,
            lengths_to_offsets(popcounts)[:-1].astype("<u4"),
        ]
        remaining = np.compress(has_next_chunk, remaining) >> width
    header = _HEADER.pack(_MAGIC, len(doc_ids), len(symbols), *level_sizes)
    return b"".join([header, *(part.tobytes() for part in parts)])


@dataclass(frozen=True)
class _Level:
    """Byte offsets of one level's chunks, bitmap and rank directory within a segment."""

    width: int
    size: int
    chunks_at: int

    @property
    def blocks(self) -> int:
        return -(-self.size // _BLOCK_BITS)

    @property
    def bitmap_at(self) -> int:
        return self.chunks_at + -(-self.size * self.width // 8)

    @property
    def ranks_at(self) -> int:
        return self.bitmap_at + self.blocks * _BLOCK_BYTES

    @property
    def end(self) -> int:
        return self.ranks_at + 4 * self.blocks


class Segment:
    """Reads a segment lazily, fetching only the required bytes via ``read(offset, size)``."""

    def __init__(self, read: Callable[[int, int], bytes]) -> None:
        self._read = read
        magic, self._documents, self._symbols, *level_sizes = _HEADER.unpack(
            read(0, _HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("This is not a segment of directly addressable codes")
        self._has_id_at = _HEADER.size + 8 * self._documents
        self._ends_at = self._has_id_at + self._documents
        self._symbols_at = self._ends_at + 8 * self._documents
        self._levels: list[_Level] = []
        for width, size in zip(_WIDTHS, level_sizes):
            offset = (
                self._levels[-1].end
                if self._levels
                else self._symbols_at + 4 * self._symbols
            )
            self._levels.append(_Level(width, size, offset))

    def __len__(self) -> int:
        return self._levels[0].size

    def __getitem__(self, position: int) -> int:
        """Return the token id at ``position``."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        code = shift = 0
        for level in self._levels:
            byte, bit = divmod(position * level.width, 8)
            chunk = self._number(level.chunks_at + byte, 1) >> bit & (
                (1 << level.width) - 1
            )
            code = code | chunk << shift
            shift = shift + level.width
            block, bit_in_block = divmod(position, _BLOCK_BITS)
            bits = self._number(level.bitmap_at + block * _BLOCK_BYTES, _BLOCK_BYTES)
            if not bits >> bit_in_block & 1:
                break
            rank_in_block = (bits & ((1 << bit_in_block) - 1)).bit_count()
            position = self._number(level.ranks_at + 4 * block, 4) + rank_in_block
        return self._number(self._symbols_at + 4 * code, 4)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        doc_ids = self._array(_HEADER.size, self._documents, "<i8")
        has_id = self._array(self._has_id_at, self._documents, "?")
        end_offsets = self._array(self._ends_at, self._documents, "<u8").astype(
            np.int64
        )
        return pa.array(doc_ids, mask=~has_id), np.concatenate([[0], end_offsets])

    def ids(self) -> np.ndarray:
        """Decode all token ids. Reading the levels in reverse avoids rank directory lookups."""
        high_bits = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            packed = self._array(
                level.chunks_at, level.bitmap_at - level.chunks_at, "u1"
            )
            codes = _unpack(packed, level.width)[: level.size].astype(np.uint32)
            bitmap = self._array(level.bitmap_at, level.blocks * _BLOCK_BYTES, "u1")
            has_next_chunk = np.unpackbits(bitmap, bitorder="little").view(bool)
            codes[np.flatnonzero(has_next_chunk)] |= high_bits << level.width
            high_bits = codes
        return self._array(self._symbols_at, self._symbols, "<u4")[high_bits]

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")

    def _array(self, offset: int, count: int, dtype: str) -> np.ndarray:
        return np.frombuffer(
            self._read(offset, count * np.dtype(dtype).itemsize), dtype, count
        )


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    if width == 8:
        return chunks
    padded = _pad_to_multiple(chunks, 2)
    return padded[0::2] | padded[1::2] << 4


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    return packed if width == 8 else np.column_stack([packed & 15, packed >> 4]).ravel()
