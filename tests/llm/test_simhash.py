import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
import xxhash

from brimline.llm import queries, simhash
from brimline.llm.pigeonring import PigeonRing
from brimline.llm.simhash import deduplicate, hamming_components, compute_simhashes
from brimline.session import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, settings

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(rows, max_distance=4):
    """Return a Counter of (doc_id, fingerprint, component_id) by comparing all pairs."""
    fingerprints = np.array([fingerprint for _, fingerprint in rows], np.int64).view(
        np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(rows))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(rows)).min(axis=1)
    ):
        labels = min_labels
    ids_by_label = {label: set() for label in labels}
    for (doc_id, _), label in zip(rows, labels):
        ids_by_label[label] |= {doc_id} - {None}
    return Counter(
        (*row, min(ids_by_label[label], default=None))
        for row, label in zip(rows, labels)
    )


def flip_random_bits(bits, rng, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


@pytest.mark.parametrize("length", [2, 4, 6, 8, 9])
def test_keys_and_chain_filter_have_no_false_negatives(length):
    bit_positions = [*combinations(range(0, 64, 3), 4), *combinations(range(64), 2), ()]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    )
    matched = np.zeros(len(differences), bool)
    for start, mask in PigeonRing().keys(length):
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        matched[
            candidates[
                PigeonRing().viable(
                    differences[candidates], np.full(len(candidates), start)
                )
            ]
        ] = True
    assert matched.all()


def test_chain_filter_prunes_false_positives_and_key_length_grows_with_corpus():
    start, mask = PigeonRing().keys(2)[3]
    differences = np.random.default_rng(0).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(mask)
    assert len(PigeonRing().viable(differences, np.full(len(differences), start))) < 5
    assert [PigeonRing().keyed_length(10**power) for power in (0, 7, 9, 11, 15)] == [
        2,
        4,
        6,
        8,
        9,
    ]


@pytest.mark.parametrize(
    ("distance", "block_nodes", "limits"),
    [(4, 1024, {}), (4, 8, {}), (2, 8, {BROADCAST_BYTES.setting: -1}), (0, 8, {})],
)
def test_components_match_brute_force(spark, distance, block_nodes, limits):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(40):
        chain.append(flip_random_bits(chain[-1], rng, 5 if step % 15 == 14 else 4))
    cluster = [flip_random_bits(centre, rng, rng.randint(0, 6)) for _ in range(900)]
    fingerprints = [
        *cluster,
        *chain,
        *(rng.getrandbits(20) for _ in range(300)),
        0,
        2**64 - 1,
    ]
    rows = list(
        zip(rng.sample(range(5000), len(fingerprints)), map(signed, fingerprints))
    )
    fingerprints_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (-1, None)], FINGERPRINT_SCHEMA)
    )
    with settings(spark, limits):
        actual = hamming_components(
            fingerprints_df, PigeonRing(distance), block_nodes=block_nodes
        ).collect()
    assert Counter(map(tuple, actual)) == brute_force_components(
        rows, distance
    ) + Counter([(-1, None, -1)])


def test_near_duplicate_cluster_is_linked_without_cross_block_comparisons(spark):
    rows = list(
        enumerate(sum(1 << bit for bit in bits) for bits in combinations(range(63), 2))
    )
    with patch("brimline.llm.simhash._links", wraps=simhash._links) as links_spy:
        components_df = hamming_components(
            spark.createDataFrame(rows, FINGERPRINT_SCHEMA), block_nodes=64
        )
    assert components_df.select("component_id").distinct().collect() == [(0,)]
    assert links_spy.call_args.args[0].count() == 0


def test_clusters_sharing_buckets_stay_separate_without_cross_block_comparisons(spark):
    cluster = [sum(1 << bit for bit in bits) for bits in combinations(range(63), 2)]
    rows = list(
        enumerate(centre ^ bits for centre in (0, 2**30 - 1) for bits in cluster)
    )
    with patch("brimline.llm.simhash._links", wraps=simhash._links) as links_spy:
        components_df = hamming_components(
            spark.createDataFrame(rows, FINGERPRINT_SCHEMA), block_nodes=128
        )
    sizes = dict(components_df.groupBy("component_id").count().collect())
    assert sizes == {0: len(cluster), len(cluster): len(cluster)}
    assert links_spy.call_args.args[0].count() == 0


def test_linked_nodes_share_a_bucket_after_isolating_large_classes(spark):
    rng = random.Random(2)
    roots = [rng.getrandbits(14) for _ in range(40)]
    nodes = {
        root ^ 1 << bit: root
        for n, root in enumerate(roots)
        for bit in range(1 + n % 7)
    }
    rows = [(fingerprint, 0, root, 7) for fingerprint, root in nodes.items()]
    members_df = spark.createDataFrame(
        rows, "fingerprint long, start int, root long, bucket long"
    )
    buckets = {fingerprint: set() for fingerprint in nodes}
    for row in simhash._isolate_large_classes(
        members_df, PigeonRing(), block_nodes=2
    ).collect():
        buckets[row["fingerprint"]].add(row["bucket"])
    separated_pair_diffs = [
        a ^ b for a, b in combinations(nodes, 2) if not buckets[a] & buckets[b]
    ]
    assert min(map(int.bit_count, separated_pair_diffs)) == 5


def test_deduplicate_keeps_one_full_row_per_component(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, replace_random_words(EDGE_CASE_ROWS[-1][1], 1, 20)),
        (None, "One"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = deduplicate(docs_df)
    duplicates = [
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[6],
        (None, None),
        EDGE_CASE_ROWS[-1],
        (20, "ONE"),
        (None, "One"),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        rows
    ) - Counter(duplicates)
    assert deduplicate(documents(spark, [])).count() == 0


def test_edge_case_rows_match_brute_force(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, replace_random_words(long_text, 1, 20)),
        (22, "a b c d e"),
        (23, "a\xa0b"),
    ]
    rows += [(24, generate_text(7, 40).upper().replace(" ", "\x0b\r"))]
    components_df = hamming_components(compute_simhashes(documents(spark, rows)))
    expected = brute_force_components(
        [(doc_id, signed(reference_simhash(text))) for doc_id, text in rows]
    )
    assert Counter(map(tuple, components_df.collect())) == expected
    assert hamming_components(compute_simhashes(documents(spark, []))).count() == 0


def test_query_matches_brute_force(spark):
    docs_df = queries.read_table(spark, data_dir("sf0.01"), "documents")
    rows = [
        (row["doc_id"], signed(reference_simhash(row["text"])))
        for row in docs_df.collect()
    ]
    expected = {
        (doc_id, f"{bits % 2**64:016x}", component_id)
        for doc_id, bits, component_id in brute_force_components(rows)
    }
    actual = queries.simhash_components(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)
