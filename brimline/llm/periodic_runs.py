"""Detects and collapses periodic repetition, which is common in generated and badly scraped text.

The words in a batch of documents are dictionary-encoded and compressed into a single Re-Pair
grammar, and runs are computed on that grammar. A repetition shared by several documents in the
batch is therefore processed only once. No shuffle is required.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from brimline.llm.arrays import (
    to_list_array,
    build_interval_mask,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    split_words,
)
from brimline.llm.grammar_runs import Runs, find_runs
from brimline.llm.runtime import Columns, select_id_and_text, map_slices

_RUN_FIELDS = ["start", "length", "period"]
_SCHEMA = "doc_id long, runs array<struct<start long, length long, period long>>, collapsed string"
# An odd 64-bit multiplier, which makes the n-gram hash depend on word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_periodic_runs(documents: DataFrame, min_words: int = 12) -> DataFrame:
    """Return ``doc_id``, the ``runs`` in each full text and the ``collapsed`` text without repeats.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of at
    least ``min_words`` words and two periods. It has a ``start``, a ``length`` and its smallest
    ``period``. Runs may overlap, and are ordered by start and then by period. ``collapsed`` drops
    the words after the first period of each run and joins the remaining words with spaces.

    Null or blank text has no runs and collapses to an empty string. Each input row produces one
    output row, including duplicate rows and null ids. Other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("A run has at least two words")
    return map_slices(
        select_id_and_text(documents),
        partial(_detect_runs_in_batch, min_words=min_words),
        _SCHEMA,
    )


def _detect_runs_in_batch(batch: pa.RecordBatch, min_words: int) -> Columns:
    words, offsets = split_words(batch["text"])
    doc_indices = offsets_to_parent_indices(offsets)
    start, end, period = _find_runs(
        words.dictionary_encode().indices.to_numpy(), doc_indices, min_words
    )

    fields = [start - offsets[doc_indices[start]], end - start, period]
    runs = pa.StructArray.from_arrays(fields, _RUN_FIELDS)
    keep_mask = ~build_interval_mask(start + period, end, len(words))
    return {
        "doc_id": batch["doc_id"],
        "runs": to_list_array(runs, np.searchsorted(start, offsets)),
        "collapsed": pc.binary_join(
            to_list_array(
                words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
            ),
            " ",
        ),
    }


def _find_runs(word_ids: np.ndarray, doc_indices: np.ndarray, min_words: int) -> Runs:
    """Return the runs of all documents, as positions in the flattened word array.

    Each span that cannot overlap a run is replaced by a single unique sentinel. Documents are also
    separated by unique sentinels.
    """
    positions = np.flatnonzero(
        _repeated_ngram_mask(word_ids, doc_indices, (min_words + 1) // 2)
    )
    boundaries = np.flatnonzero(np.diff(positions + doc_indices[positions]) > 1) + 1
    sentinels = len(word_ids) + np.arange(len(boundaries))
    start, end, period = find_runs(
        np.insert(np.int64(word_ids[positions]), boundaries, sentinels), min_words
    )
    original_start = np.insert(positions, boundaries, -1)[start]
    return Runs(original_start, original_start + end - start, period)


def _repeated_ngram_mask(
    word_ids: np.ndarray, doc_indices: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Mark the words of every n-gram that repeats within its document. May have false positives.

    A run without its last period equals the run without its first. The two cover the run, and each
    is at least half as long, so every word of a run belongs to a repeated n-gram.
    """
    num_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    hashes = splitmix64(doc_indices[:num_ngrams])
    word_hashes = splitmix64(word_ids)
    for shift in range(ngram_size):
        hashes = (hashes + word_hashes[shift : shift + num_ngrams]) * _HASH_MULTIPLIER
    # Pack each position into the low bits of its hash so that a plain sort can replace an argsort.
    position_mask = np.uint64((1 << num_ngrams.bit_length()) - 1)
    keys = np.sort(hashes & ~position_mask | np.arange(num_ngrams, dtype=np.uint64))
    duplicates = np.flatnonzero(keys[1:] ^ keys[:-1] <= position_mask)
    starts = np.int64(
        keys[np.concatenate([duplicates, duplicates + 1])] & position_mask
    )
    return build_interval_mask(starts, starts + ngram_size, len(word_ids))
