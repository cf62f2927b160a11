import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brimline.llm import spelling
from brimline.llm.part_enum import PartEnum
from brimline.llm.spelling import group_variants, build_vocabulary, word_occurrences
from brimline.operators.frames import union_all
from brimline.session import BROADCAST_BYTES, ROWS_PER_KEY
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import collect_by_key, settings

WORD_COUNT_SCHEMA = "word string, n long"


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    prefix_len = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return (
        a != b
        and len(b) - len(a) <= 1
        and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]
    )


def brute_force_groups(counts):
    """Return the expected output row for each word by comparing all pairs."""
    neighbours = {word: [] for word in counts}
    for a, b in combinations(counts, 2):
        if abs(len(a) - len(b)) <= 1 and is_one_edit_apart(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    top_neighbour = {
        w: min(candidates, key=lambda v: (-counts[v], v))
        for w, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return {
        word: (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    }


def collect_word_groups(counts_df, **options):
    rows = collect_by_key(group_variants(counts_df, **options), "word")
    return {word: tuple(row) for word, row in rows.items()}


def random_word_counts(count):
    rng = random.Random(count)
    words = ("".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(count))
    return {word: 2 ** rng.randint(0, 5) for word in words}


@pytest.mark.parametrize("shape", [(1, 3), (1, 4), (1, 7), (2, 3), (3, 1)])
def test_words_one_edit_apart_share_a_signature(shape):
    words = list(random_word_counts(400))
    signatures, bitmaps = PartEnum(*shape).sign(pa.array(words))
    for a, b in combinations(range(len(words)), 2):
        if is_one_edit_apart(words[a], words[b]):
            assert (signatures[a] == signatures[b]).any()
            assert np.bitwise_count(bitmaps[a] ^ bitmaps[b]) <= 2


def test_signatures_prune_most_unrelated_pairs():
    words = [
        "".join(random.Random(n).choices("abcdefghijklmnopqrst", k=8))
        for n in range(1000)
    ]
    signatures, _ = PartEnum().sign(pa.array(words))
    assert (signatures[:, None] == signatures[None]).any(axis=2).mean() < 0.03


@pytest.mark.parametrize(
    ("block_words", "limits"),
    [
        (2048, {}),
        (4, {}),
        (200, {BROADCAST_BYTES.setting: -1, ROWS_PER_KEY.setting: 100}),
    ],
)
def test_matches_brute_force_regardless_of_block_size(spark, block_words, limits):
    chain = {"z" * length: 2**length for length in range(1, 12)}
    long_words = {
        "x" * 20_000: 3,
        "x" * 10_000 + "y" + "x" * 10_000: 6,
        "x" * 19_999 + "y": 6,
    }
    counts = random_word_counts(1500) | chain | long_words
    counts_df = with_conflicting_columns(
        spark.createDataFrame(counts.items(), WORD_COUNT_SCHEMA)
    )
    with settings(spark, limits):
        assert collect_word_groups(
            counts_df, block_words=block_words
        ) == brute_force_groups(counts)


def test_anagrams_with_common_prefix_are_split_into_small_blocks(spark):
    words = [("samestart" + "".join(letters), 3) for letters in permutations("abcdefg")]
    entries_df = union_all(
        spelling._blocks(spark.createDataFrame(words, WORD_COUNT_SCHEMA), 100)
    )
    assert entries_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 100
    assert entries_df.count() <= 8 * len(words)


def test_extracts_words_from_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS[:6],
        (None, "ÉCOLE, École;école×2 Ab"),
        *[(9, "Hello-HELLO")] * 2,
    ]
    occurrences = Counter(
        map(tuple, word_occurrences(documents(spark, rows), 5).collect())
    )
    assert {key: n for key, n in occurrences.items() if key[0] in (None, 9)} == {
        (None, "École"): 2,
        (None, "école×"): 1,
        (9, "hello"): 4,
    }
    words_df = spark.createDataFrame(
        [*occurrences.elements(), *[(1, None)] * 3], "n long, word string"
    )
    assert build_vocabulary(words_df).collect() == [("hello", 4)]


def test_sums_duplicate_words_and_skips_rows_without_word_or_count(spark):
    rows = [("ab", 1), ("ab", 1), ("b", 1), ("", 9), (None, 9), ("a", None), ("bb", 0)]
    assert collect_word_groups(
        spark.createDataFrame(rows, WORD_COUNT_SCHEMA)
    ) == brute_force_groups({"ab": 2, "b": 1})


def test_empty_table(spark):
    assert (
        collect_word_groups(build_vocabulary(word_occurrences(documents(spark, []))))
        == {}
    )
