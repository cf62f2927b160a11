"""Packs documents into training sequences so that lexically related ones share a sequence.

Documents are routed to shards of bounded size by a MinHash of their words. Each shard builds a
BM25 index using corpus-wide statistics. Each window starts with a seed document and is filled with
its highest-scoring unused neighbours. A document that overflows the window is split and seeds the
next one, so only the last window of a shard needs padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    rpad,
    xxhash64,
)

from brimline.llm.arrays import to_binary_array, from_binary_array, lengths_to_offsets
from brimline.llm.bm25 import (
    TERMS,
    Analyzer,
    CorpusStatistics,
    ShardIndex,
    compute_term_frequencies,
)
from brimline.llm.grouping import sum_preceding_rows, with_exclusive_prefix_sum
from brimline.llm.runtime import (
    Columns,
    select_id_and_text,
    map_groups,
    map_partitions,
    map_slices,
    slice_batches,
    checkpoint_to_storage,
)
from brimline.llm.tokens import END_OF_DOCUMENT, TokenizerFile, encode_with_end_token

_NUM_ROUTES = 1 << 14
_NUM_TERM_RANGES = 1024
_SHARDS_PER_PART = 10_000
# Short documents get a minimum weight, which caps a shard at roughly this many documents.
_DOCUMENTS_PER_SHARD = 16_384
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "score double, ids binary"
)


@dataclass(frozen=True)
class PackingSettings:
    """Packing options. ``shard_tokens`` bounds task memory and the neighbour search space."""

    window: int = 2048
    shard_tokens: int = 1 << 21
    end_id: int = END_OF_DOCUMENT


def pack(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    packing: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents and return one row per document piece. Every token is in exactly one piece.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``, and
    is placed at ``offset`` in sequence ``sequence_id``. Sequence ids are consecutive from 0.
    ``ids`` holds little-endian unsigned 32-bit integers. ``score`` is the piece's BM25 score
    against the seed of its sequence, and is null for the seed itself.

    Null or empty text produces only the end token. Long documents span multiple sequences.
    Duplicate rows are all packed, and score ties are broken by the smaller ``doc_id``. Other
    columns are ignored, and empty input produces no pieces.
    """
    analyzer = Analyzer.of(tokenizer, packing.end_id)
    tokenized = checkpoint_to_storage(
        map_slices(
            select_id_and_text(documents),
            partial(
                _tokenize, tokenizer=tokenizer, analyzer=analyzer, end_id=packing.end_id
            ),
            "doc_id long, repeat long, tokens long, words long, route int, ids binary",
        ),
        "tokenized",
    )
    min_weight = lit(packing.shard_tokens // _DOCUMENTS_PER_SHARD)
    tokenized = tokenized.withColumn("weight", greatest("tokens", min_weight))
    num_docs, total_weight, num_words = tokenized.agg(
        count("*"), F.sum("weight"), F.sum("words")
    ).first()
    corpus = CorpusStatistics.of(
        _compute_document_frequency(tokenized, analyzer), num_docs, num_words or 0
    )

    sharded = _assign_shards(tokenized, total_weight or 1, packing.shard_tokens)
    window_counts = sharded.groupBy("shard").agg(
        ceil(F.sum("tokens") / packing.window).alias("n")
    )
    window_counts = window_counts.withColumn(
        "part", floor(col("shard") / _SHARDS_PER_PART)
    )
    shard_offsets = with_exclusive_prefix_sum(
        window_counts, "part", "shard", "n", "first_sequence"
    )
    shards = sharded.join(shard_offsets, "shard").select(
        "shard", "first_sequence", "doc_id", "ids"
    )
    pack_shard = partial(_pack_shard, analyzer=analyzer, corpus=corpus, packing=packing)
    return map_groups(shards, ["shard"], pack_shard, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = PackingSettings.window, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into ``sequence_id``, ``n_tokens`` and ``ids``, padded to the window."""
    assembled = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return assembled.withColumn("ids", rpad("ids", 4 * window, padding))


def _get_token_dtype(analyzer: Analyzer) -> str:
    return "<u2" if len(analyzer.ends_word) <= 1 << 16 else "<u4"


def _extract_terms(
    batches: Iterable[pa.RecordBatch], analyzer: Analyzer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        analyzer.terms(*from_binary_array(batch["ids"], _get_token_dtype(analyzer)))
        for batch in batches
    )


def _tokenize(
    batch: pa.RecordBatch, tokenizer: TokenizerFile, analyzer: Analyzer, end_id: int
) -> Columns:
    token_ids, offsets = encode_with_end_token(batch["text"], tokenizer, end_id)
    terms, term_offsets = analyzer.terms(token_ids, offsets)
    doc_ids = batch["doc_id"].to_pandas()
    return {
        "doc_id": batch["doc_id"],
        "repeat": doc_ids.groupby(doc_ids, dropna=False).cumcount(),
        "tokens": np.diff(offsets),
        "words": np.diff(term_offsets),
        "route": np.minimum.reduceat(terms, term_offsets[:-1]) % _NUM_ROUTES,
        "ids": to_binary_array(token_ids.astype(_get_token_dtype(analyzer)), offsets),
    }


def _compute_document_frequency(tokenized: DataFrame, analyzer: Analyzer) -> np.ndarray:
    """Count the documents containing each term, pre-aggregating per partition before shuffling."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_counts = np.zeros(TERMS, np.int64)
        for terms_and_offsets in _extract_terms(batches, analyzer):
            doc_counts += np.bincount(
                compute_term_frequencies(*terms_and_offsets)[1], minlength=TERMS
            )
        yield _count_by_term_range(doc_counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield _count_by_term_range(_sum_term_ranges(batches))

    schema = "term_range int, documents binary"
    partial_counts = map_partitions(
        tokenized.select("ids"), count_partition, schema
    ).repartition("term_range")
    return _sum_term_ranges(
        map_partitions(partial_counts, merge_counts, schema).toArrow().to_batches()
    )


def _count_by_term_range(doc_counts: np.ndarray) -> Columns:
    """Serialize counts as dense term ranges, far cheaper to shuffle than one row per term."""
    dense = doc_counts.reshape(_NUM_TERM_RANGES, -1)
    nonzero_ranges = np.flatnonzero(dense.any(axis=1))
    return {
        "term_range": nonzero_ranges,
        "documents": [dense[i].tobytes() for i in nonzero_ranges],
    }


def _sum_term_ranges(term_ranges: Iterable[pa.RecordBatch]) -> np.ndarray:
    dense = np.zeros((_NUM_TERM_RANGES, TERMS // _NUM_TERM_RANGES), np.int64)
    for row in (row for batch in term_ranges for row in batch.to_pylist()):
        dense[row["term_range"]] += np.frombuffer(row["documents"], np.int64)
    return dense.ravel()


def _assign_shards(
    tokenized: DataFrame, total_weight: int, shard_tokens: int
) -> DataFrame:
    """Assign documents to shards by splitting the cumulative route weight into equal ranges.

    Each document is hashed to a position within its route's range. Small routes therefore share a
    shard, while a skewed route, such as one with many duplicates, is spread across several.
    """
    route_ranges = (
        tokenized.groupBy("route")
        .agg(F.sum("weight").alias("stretch"))
        .withColumn("begin", sum_preceding_rows("stretch", [], ["route"]))
    )
    shard_weight = math.ceil(total_weight / math.ceil(total_weight / shard_tokens))
    position = col("begin") + pmod(
        xxhash64("doc_id", "repeat", "tokens"), col("stretch")
    )
    joined = tokenized.join(broadcast(route_ranges), "route")
    return joined.select(
        floor(position / shard_weight).alias("shard"), "doc_id", "tokens", "ids"
    )


def _pack_shard(
    shard: pa.Table,
    analyzer: Analyzer,
    corpus: CorpusStatistics,
    packing: PackingSettings,
) -> Columns:
    shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    index = ShardIndex(
        _extract_terms(slice_batches(shard.to_batches()), analyzer), corpus
    )
    token_ids = [
        np.frombuffer(value.as_buffer(), _get_token_dtype(analyzer))
        for value in shard["ids"]
    ]
    doc_lengths = np.array([len(ids) for ids in token_ids])
    order, scores = map(
        np.array, zip(*_iter_retrieval_order(index, doc_lengths.tolist(), packing))
    )

    # Concatenate the documents in retrieval order, then split at document and window boundaries.
    doc_offsets = lengths_to_offsets(doc_lengths[order])
    boundaries = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], packing.window))
    doc_rank = np.searchsorted(doc_offsets, boundaries[:-1], side="right") - 1
    sequence, offset = np.divmod(boundaries[:-1], packing.window)
    token_stream = np.concatenate([token_ids[i] for i in order], dtype="<u4")
    return {
        "doc_id": shard["doc_id"].take(order[doc_rank]),
        "start": boundaries[:-1] - doc_offsets[doc_rank],
        "length": np.diff(boundaries),
        "doc_tokens": doc_lengths[order[doc_rank]],
        "sequence_id": sequence + shard["first_sequence"][0].as_py(),
        "offset": offset,
        "score": pa.array(scores[doc_rank], pa.float64(), mask=offset == 0),
        "ids": to_binary_array(token_stream, boundaries),
    }


def _iter_retrieval_order(
    index: ShardIndex, doc_lengths: list[int], packing: PackingSettings
) -> Iterator[tuple[int, float]]:
    """Yield each document's index and score, greedily picking the seed's best unused neighbour."""
    used = np.zeros(len(doc_lengths), bool)
    scores = np.zeros(len(doc_lengths))
    window_offset = 0
    for _ in doc_lengths:
        best = int(scores.argmax())
        yield best, float(scores[best])
        used[best], scores[best] = True, -1
        is_seed = (
            window_offset == 0 or window_offset + doc_lengths[best] > packing.window
        )
        window_offset = (window_offset + doc_lengths[best]) % packing.window
        if is_seed:
            scores = np.where(used, -1, index.scores(best))
