"""SpotSigs document fingerprints (Theobald et al., 2008), using only SQL expressions.

A spot signature is a common word (the anchor) plus the chain of content words that follows it.
Anchors are frequent in prose and rare in menus and ads, so a page's signature set reflects its
main content rather than its boilerplate. Sets are partitioned by length and compared by Jaccard
similarity, skipping pairs whose lengths alone rule out a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from brimline.llm.expressions import indices, let
from brimline.llm.runtime import text_or_empty
from brimline.llm.stop_words import STOP_WORDS
from brimline.llm.succession import with_next_document

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs settings. A chain takes every ``distance``-th content word, up to ``chain_length``."""

    anchors: frozenset[str] = STOP_WORDS
    chain_length: int = 2
    distance: int = 1
    threshold: float = 0.8

    def signatures(self, text: Column) -> Column:
        """Return the distinct signature hashes of a text in ascending order.

        Only the last of several consecutive anchors is used, and chains are truncated at the end
        of the text. Texts without spot signatures fall back to a shingle starting at each word, so
        they can still be distinguished. A text without words has no signatures.
        """

        def hash_signatures(words: Column) -> Column:
            content_positions = F.filter(
                indices(words), lambda i: ~words[i].isin(sorted(self.anchors))
            )
            shingle_hashes = transform(
                indices(words),
                lambda i: xxhash64(F.slice(words, i + 1, self.chain_length + 1)),
            )
            spot_hashes = let(
                content_positions, lambda positions: self._chains(words, positions)
            )
            return let(
                spot_hashes,
                lambda hashes: when(size(hashes) > 0, hashes).otherwise(shingle_hashes),
            )

        words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
        return sort_array(array_distinct(let(words, hash_signatures)))

    def length_partition(self, signatures: Column) -> Column:
        """Partition sets by length so that possible matches are at most one partition apart."""
        log_growth = math.log(1 / self.threshold) + 1e-6
        return floor(log(greatest(size(signatures), lit(1))) / log_growth)

    def matches(self, left: Column, right: Column) -> Column:
        """Return whether two sets meet the threshold, intersecting only sets of similar size."""
        sizes = size(left), size(right)
        within_one_partition = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        passes_size_filter = least(*sizes) >= greatest(*sizes) * self.threshold - 1e-9
        return when(
            within_one_partition & passes_size_filter,
            jaccard_similarity(left, right) >= self.threshold,
        ).otherwise(False)

    def _chains(self, words: Column, content_positions: Column) -> Column:
        """Return one chain hash for each content word that directly follows an anchor."""

        def follows_anchor(i: Column) -> Column:
            return (
                content_positions[i] - coalesce(get(content_positions, i - 1), lit(-1))
                > 1
            )

        def hash_chain(i: Column) -> Column:
            offsets = range(
                self.distance - 1, self.chain_length * self.distance, self.distance
            )
            chain_words = [
                get(words, get(content_positions, i + offset)) for offset in offsets
            ]
            return xxhash64(words[content_positions[i] - 1], *chain_words)

        return transform(
            F.filter(indices(content_positions), follows_anchor), hash_chain
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""

    def divide_by_union_size(overlap: Column) -> Column:
        return coalesce(
            try_divide(overlap, size(left) + size(right) - overlap), lit(1.0)
        )

    return let(size(array_intersect(left, right)), divide_by_union_size)


def compute_fingerprints(
    documents: DataFrame, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Return ``doc_id``, the ``signatures`` of the full text and their ``length_partition``.

    Identical texts get identical signatures, and null or empty texts get none. Other columns are
    ignored, and each input row produces one output row.
    """
    fingerprints = documents.select(
        "doc_id", spot_sigs.signatures(text_or_empty()).alias("signatures")
    )
    return fingerprints.withColumn(
        "length_partition", spot_sigs.length_partition(col("signatures"))
    )


def compare_with_next(
    documents: DataFrame, spot_sigs: SpotSigs = SpotSigs(), salt: Column | None = None
) -> DataFrame:
    """Compare each document's fingerprint with that of the next document.

    Returns the ``compute_fingerprints`` columns plus ``text``, ``next_text``, the similarity
    ``near_next`` and the flag ``matches_next``. See ``with_next_document`` for the ordering,
    including duplicate and null ids, and for the meaning of ``salt``.
    """
    signatures = col("signatures")
    next_signatures = col("next.signatures")
    pairs = with_next_document(
        documents, {"signatures": spot_sigs.signatures(col("text"))}, salt
    )
    return pairs.select(
        *[
            "doc_id",
            "text",
            signatures,
            spot_sigs.length_partition(signatures).alias("length_partition"),
        ],
        col("next.text").alias("next_text"),
        jaccard_similarity(signatures, next_signatures).alias("near_next"),
        spot_sigs.matches(signatures, next_signatures).alias("matches_next"),
    )


def compare_with_version(
    fingerprints: DataFrame, version: str, spot_sigs: SpotSigs = SpotSigs()
) -> DataFrame:
    """Compare each row's ``signatures`` with those of another version of its text.

    For the text column ``version``, adds or replaces ``<version>_signatures`` and the similarity
    ``near_<version>``. Null text is treated as empty. All other columns are preserved, and no
    shuffle is needed.
    """
    signatures_col = f"{version}_signatures"
    with_version_signatures = fingerprints.withColumn(
        signatures_col, spot_sigs.signatures(text_or_empty(version))
    )
    return with_version_signatures.withColumn(
        f"near_{version}", jaccard_similarity(col("signatures"), col(signatures_col))
    )
