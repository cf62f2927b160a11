"""Group the spelling variants in a corpus under their most frequent forms.

1. Aggregate word occurrences into a vocabulary. Later stages scale with the vocabulary, not the
   corpus.
2. Group words of similar length into *blocks*. Split oversized blocks by edit position, which
   preserves all pairs and bounds the rows per join key, even when there are many anagrams.
3. Within each block, equi-join words on their PartEnum signatures, then verify each candidate
   pair, first by Hamming distance and then by edit distance.
4. Link each word to its most frequent neighbour and find the roots by pointer jumping.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    left,
    length,
    levenshtein,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    right,
    shiftright,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from brimline.llm.arrays import to_list_array
from brimline.llm.grouping import join_group_totals, find_hot_keys, compute_group_totals
from brimline.llm.part_enum import HAMMING_DISTANCE, PartEnum
from brimline.llm.runtime import Columns, map_slices, checkpoint_to_storage
from brimline.operators.frames import explode_records, task_count, union_all

# ASCII letters plus the entire Latin-1 range of accented letters.
LETTERS = r"A-Za-zÀ-ÿ"


def word_occurrences(
    documents: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``.

    Only A to Z are lowercased, and texts are never truncated. Null or empty texts and empty input
    produce no rows. Duplicate rows are all counted, and other columns are ignored.
    """
    runs = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)
    run = col("run")
    # lower() is much faster than translate() and gives the same result for ASCII-only words.
    word = when(octet_length(run) == length(run), lower(run))
    word = word.otherwise(translate(run, ascii_uppercase, ascii_lowercase))
    occurrences = documents.select("doc_id", explode(runs).alias("run"))
    return occurrences.select("doc_id", word.alias("word"))


def build_vocabulary(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each non-null ``word`` and its count ``n``, filtered by minimum length and count."""
    counts = (
        occurrences.where(length("word") >= max(min_length, 1)).groupBy("word").count()
    )
    return counts.where(col("count") >= min_count).withColumnRenamed("count", "n")


def group_variants(
    words: DataFrame,
    *,
    dominance: float = 2,
    part_enum: PartEnum = PartEnum(),
    block_words: int = 2048,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a vocabulary.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour, provided that neighbour is at least
    ``dominance`` times as frequent as the word, and null otherwise. Ties go to the first word in
    code-point order. ``root`` is the end of the chain of forms, or the word itself if it has none.

    Words are never truncated. Counts for duplicate words are summed, and rows without a word or a
    positive count are dropped. Other columns are ignored, and empty input produces no rows.
    ``part_enum`` and ``block_words`` affect only performance.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or there is no root"
        )
    word_counts = (
        words.where("word != '' AND n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    words = checkpoint_to_storage(word_counts, "vocabulary")
    directed_edges = explode_records(
        {"word": col(src), "near": expr(f"struct(-n_{dst} AS rarity, {dst} AS word)")}
        for src, dst in (("a", "b"), ("b", "a"))
    )
    neighbours = (
        find_near_pairs(words, part_enum, block_words)
        .select(directed_edges)
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("near").alias("best"))
    )
    best_count = -col("best.rarity")
    is_variant = best_count >= dominance * col("n")
    word_forms = checkpoint_to_storage(
        words.join(neighbours, "word", "left").select(
            *["word", "n", zeroifnull("n_near").alias("n_near")],
            when(is_variant, col("best.word")).alias("form"),
            when(is_variant, best_count).alias("form_n"),
        ),
        "forms",
    )
    root = coalesce("root", "word").alias("root")
    with_roots = word_forms.join(_find_roots(word_forms), "word", "left")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_near_pairs(
    words: DataFrame, part_enum: PartEnum = PartEnum(), block_words: int = 2048
) -> DataFrame:
    """Return the distinct word pairs at edit distance 1 as ``a``, ``n_a``, ``b`` and ``n_b``.

    ``words`` should be the materialized output of ``build_vocabulary``.
    """
    num_partitions = task_count(
        words.sparkSession, words.count(), fewest_rows=10_000, most_rows=100_000
    )
    entries = checkpoint_to_storage(
        union_all(_blocks(words, block_words)).repartition(num_partitions, "block"),
        "blocks",
    )

    def explode_signatures(df: DataFrame, side: str) -> DataFrame:
        schema = (
            f"{side} string, n_{side} long, bits_{side} long, signatures array<long>"
        )
        rows = map_slices(
            df, partial(_compute_signatures, part_enum=part_enum, side=side), schema
        )
        return rows.withColumn("signature", explode("signatures")).drop("signatures")

    candidates = explode_signatures(entries, "a").join(
        explode_signatures(entries.where("size = length(word)"), "b").hint("merge"),
        "signature",
    )
    within_hamming_distance = (
        bit_count(col("bits_a").bitwiseXOR(col("bits_b"))) <= HAMMING_DISTANCE
    )
    is_ordered = expr("length(a) > length(b) OR length(a) = length(b) AND a > b")
    is_single_edit = when(
        within_hamming_distance & is_ordered, levenshtein("a", "b", 1) == 1
    )
    return candidates.where(is_single_edit).select("a", "n_a", "b", "n_b").distinct()


def _blocks(words: DataFrame, block_words: int) -> Iterator[DataFrame]:
    """Yield block assignments such that any two words at edit distance 1 share a ``block``.

    ``size`` is the length of the shorter word in a pair. All words in a block share a prefix of
    length ``head`` and a suffix of length ``tail``, with the edit in the span between them. A block
    is split by bisecting that span. Once the span is one letter, the alphabet bounds the block size.
    """
    size = col("size")
    prefix_len = col("head")
    suffix_len = col("tail")
    sizes = explode(array(length("word"), length("word") - 1)).alias("size")
    entries = words.select(
        "word", "n", sizes, lit(0).alias("head"), lit(0).alias("tail")
    )
    block_key = xxhash64(
        size,
        prefix_len,
        suffix_len,
        left("word", prefix_len),
        right("word", suffix_len),
    )
    midpoint = shiftright(prefix_len + size - suffix_len, 1)
    sub_blocks = explode_records(
        [
            {"head": prefix_len, "tail": size - midpoint},
            {"head": midpoint, "tail": suffix_len},
        ]
    )
    while True:
        entries = entries.withColumn("block", block_key)
        hot_keys = find_hot_keys(
            entries.where(size - prefix_len - suffix_len > 1), "block", block_words
        )
        final_entries = hot_keys.join(entries, "anti") if hot_keys else entries
        yield final_entries.select("word", "n", "size", "block")
        if not hot_keys:
            return
        entries = hot_keys.join(entries, "semi").select("word", "n", "size", sub_blocks)


def _compute_signatures(
    batch: pa.RecordBatch, part_enum: PartEnum, side: str
) -> Columns:
    signatures, folded_bits = part_enum.sign(batch["word"])
    block_signatures = signatures.view(np.int64) ^ batch["block"].to_numpy()[:, None]
    return {
        side: batch["word"],
        f"n_{side}": batch["n"],
        f"bits_{side}": folded_bits.view(np.int64),
        "signatures": to_list_array(
            block_signatures.ravel(),
            np.arange(len(batch) + 1) * block_signatures.shape[1],
        ),
    }


def _find_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form, doubling the pointer distance per iteration."""
    pointers = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        targets = compute_group_totals(pointers, ["root"], "word")
        next_hops = targets.join(
            pointers.selectExpr("word AS root", "root AS further"), "root"
        )
        next_hops = checkpoint_to_storage(next_hops, "onward")
        if next_hops.isEmpty():
            return pointers
        with_next_hops = join_group_totals(
            pointers, next_hops, ["root"], "word", "left"
        )
        pointers = checkpoint_to_storage(
            with_next_hops.selectExpr("word", "coalesce(further, root) AS root"),
            "pointers",
        )
