"""Word n-gram shingling that represents each text as a set of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from brimline.llm.arrays import flatten, lengths_to_offsets, splitmix64

# An odd 64-bit multiplier, which makes an n-gram's hash depend on the order of its words.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    Text is lowercased and split on whitespace. A text with fewer than ``size`` words has one
    shingle, and a text with no words has none.
    """
    hashes, offsets = _word_hashes(texts)
    return [
        _distinct_shingle_hashes(hashes[start:stop], size)
        for start, stop in pairwise(offsets)
    ]


def _word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = flatten(pc.utf8_split_whitespace(pc.utf8_lower(texts)))
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Drop the empty tokens produced by leading or trailing whitespace.
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        hashes[encoded.indices.to_numpy()[is_nonempty]],
        lengths_to_offsets(is_nonempty)[offsets],
    )


def _distinct_shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    num_shingles = len(word_hashes) - size + 1
    hashes = word_hashes[:num_shingles]
    for shift in range(1, size):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes[shift : shift + num_shingles]
    hashes = np.sort(splitmix64(hashes))
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
