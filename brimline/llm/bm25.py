"""One shard of a BM25 inverted index over the words of tokenized documents."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from brimline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
    count_values,
)
from brimline.llm.tokens import TokenizerFile

# Words are hashed into a fixed number of terms to bound the size of the document frequency table.
TERM_BITS = 20
TERMS = 1 << TERM_BITS
# Standard BM25 parameters for term frequency saturation and document length normalization.
_K1, _B = 1.2, 0.75
# A posting list covering more than one in this many documents is also stored as a dense weight
# vector, which is much faster to sum.
_DOCUMENTS_PER_DENSE_POSTING = 12


@dataclass(frozen=True)
class Analyzer:
    """Derives word-level terms from token IDs, so the index needs no second copy of the text."""

    ends_word: np.ndarray
    token_hashes: np.ndarray

    @classmethod
    def of(cls, tokenizer: TokenizerFile, end_id: int) -> Analyzer:
        ends_word = tokenizer.word_ends()
        ends_word = np.pad(ends_word, (0, max(end_id + 1 - len(ends_word), 0)))
        return cls(ends_word, splitmix64(np.arange(len(ends_word))).astype(np.uint32))

    def terms(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term ID and per-document offsets. An end token counts as a word."""
        is_word_end = self.ends_word[token_ids]
        is_word_end[offsets[1:] - 1] = True
        word_end_indices = np.flatnonzero(is_word_end)
        prefix_sums = np.cumsum(self.token_hashes[token_ids], dtype=np.uint32)[
            word_end_indices
        ]
        word_hashes = np.diff(prefix_sums, prepend=np.uint32(0))
        return word_hashes >> (32 - TERM_BITS), np.searchsorted(
            word_end_indices, offsets
        )


def compute_term_frequencies(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, term ID and term frequency of each posting, sorted by document."""
    keys, counts = count_values(offsets_to_parent_indices(offsets) << TERM_BITS | terms)
    return keys >> TERM_BITS, keys & (TERMS - 1), counts


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics that each shard needs to compute exact BM25 scores."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, document_frequency: np.ndarray, num_docs: int, num_words: int
    ) -> CorpusStatistics:
        idf = np.log1p(
            (num_docs - document_frequency + 0.5) / (document_frequency + 0.5)
        )
        return cls(idf.astype(np.float32), num_words / max(num_docs, 1))


class ShardIndex:
    """Inverted index over one shard's documents, which are numbered from 0."""

    def __init__(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], corpus: CorpusStatistics
    ) -> None:
        """Build the index from ``(terms, offsets)`` batches, as returned by ``Analyzer.terms``."""
        self._size, postings = 0, []
        for batch_terms, offsets in batches:
            doc_ids, terms, counts = compute_term_frequencies(batch_terms, offsets)
            length_norm = _K1 * (1 - _B + _B * np.diff(offsets) / corpus.mean_length)
            weights = (
                corpus.idf[terms] * counts * (_K1 + 1) / (counts + length_norm[doc_ids])
            )
            postings.append(
                (np.int32(doc_ids + self._size), np.int32(terms), np.float32(weights))
            )
            self._size += len(offsets) - 1
        doc_ids, terms, weights = map(np.concatenate, zip(*postings))

        term_order = np.argsort(terms)
        self._posted_documents = doc_ids[term_order]
        self._posted_weights = weights[term_order]
        self._list_lengths = count_values(terms)[1]
        self._list_starts = lengths_to_offsets(self._list_lengths)
        list_ids = np.empty_like(terms)
        list_ids[term_order] = offsets_to_parent_indices(self._list_starts)

        is_dense_list = self._list_lengths * _DOCUMENTS_PER_DENSE_POSTING > self._size
        self._dense_row = np.where(is_dense_list, np.cumsum(is_dense_list) - 1, -1)
        self._dense = np.zeros((is_dense_list.sum(), self._size), np.float32)
        in_dense = is_dense_list[list_ids]
        self._dense[self._dense_row[list_ids[in_dense]], doc_ids[in_dense]] = weights[
            in_dense
        ]

        # Exclude terms unique to one document from queries, as they match nothing else in the shard.
        is_shared = (self._list_lengths > 1)[list_ids]
        self._own_lists = list_ids[is_shared]
        self._own_offsets = lengths_to_offsets(
            np.bincount(doc_ids[is_shared], minlength=self._size)
        )

    def scores(self, query_doc: int) -> np.ndarray:
        """Score every other document, using the distinct terms of ``query_doc`` as the query."""
        list_ids = self._own_lists[slice(*self._own_offsets[query_doc : query_doc + 2])]
        dense_rows = self._dense_row[list_ids]
        sparse_lists = list_ids[dense_rows < 0]
        hits = concat_ranges(
            self._list_starts[sparse_lists], self._list_lengths[sparse_lists]
        )
        sparse_scores = np.bincount(
            self._posted_documents[hits], self._posted_weights[hits], self._size
        )
        return sparse_scores + self._dense[dense_rows[dense_rows >= 0]].sum(
            axis=0, dtype=float
        )
