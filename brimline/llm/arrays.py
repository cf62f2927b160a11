"""Small NumPy and Arrow building blocks for the code that runs inside tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes of integers, by the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def get_positions_in_runs(values: np.ndarray) -> np.ndarray:
    """For each element, how many equal ones come right before it."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def build_interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of some intervals, whose ends are exclusive."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def flatten(lists: pa.ListArray | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and the offsets of the lists among them."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, and the offsets of the texts among them."""
    words, offsets = flatten(pc.ascii_split_whitespace(texts))
    # White space at either end of a text leaves an empty word there.
    real = pc.binary_length(words).to_numpy() > 0
    return words.filter(real), lengths_to_offsets(real)[offsets]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Each run of numbers as one value that holds their bytes."""
    bounds = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``as_binary``."""
    values = np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False).tolist()), dtype
    )
    return values, lengths_to_offsets(value_bytes(column) // values.itemsize)


def value_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Roughly the size of each value; exactly so for strings and binaries."""
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    if column.type in (pa.string(), pa.binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Cut consecutive items into runs that weigh less than ``limit`` without their last item."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(weights)])
    ]
