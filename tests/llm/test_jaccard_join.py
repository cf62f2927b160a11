from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from brimline.llm import queries
from brimline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from brimline.llm.lsh_forest import LSHForest
from brimline.llm.runtime import map_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    run_sql,
)
from tests.support import assert_same_table, data_dir


def brute_force_classes(rows):
    """Compare all pairs and return a Counter of (doc_id, class_id, n_links) tuples."""
    words = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()} for w in words
    ]
    groups, link_counts = [{i} for i in range(len(rows))], Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            link_counts.update((a, b))
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    class_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter((rows[i][0], class_ids[i], link_counts[i]) for i in range(len(rows)))


def collect_classes(classes_df):
    return Counter(
        map(tuple, classes_df.select("doc_id", "class_id", "n_links").collect())
    )


def test_matches_brute_force_when_groups_span_many_blocks(spark):
    base = generate_text(1, 200)
    chain = [generate_text(2, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *[base] * 60,
        *[replace_random_words(base, seed, 1 + seed % 5) for seed in range(70)],
        *chain,
        *[
            f"{generate_text(3, 80)} {generate_text(seed, 30)}"
            for seed in range(100, 130)
        ],
        base.upper().replace(" ", "\n"),
        # These share four of five shingles, so their similarity is exactly at the threshold.
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    classes_df = jaccard_join(documents(spark, rows), block_shingles=16 * 1024)
    assert collect_classes(classes_df) == brute_force_classes(rows)


def test_large_near_duplicate_cluster_skips_tile_verification(spark):
    def fail_if_called(tile, **kwargs):
        raise AssertionError("A tile was compared")

    base = generate_text(1, 300)
    rows = [(n, replace_random_words(base, n, 1)) for n in range(1500)]
    with patch("brimline.llm.jaccard_join.verify_tile", fail_if_called):
        classes_df = jaccard_join(documents(spark, rows))
    assert collect_classes(classes_df) == {(n, 0, 1499): 1 for n in range(1500)}


def make_templated_pages(count, n_unique_words):
    """Generate pairs of near-duplicate pages that share one site template.

    Pages from different pairs stay below the similarity threshold.
    """
    template = generate_text(0, 130)
    pages = range(count // 2)
    bodies = [" ".join(f"p{page}w{i}" for i in range(n_unique_words)) for page in pages]
    return list(
        enumerate(
            f"{template} {body}{end}" for body in bodies for end in ("", " again")
        )
    )


@pytest.mark.parametrize("own_words", [70, 20])
def test_row_replication_scales_linearly_for_templated_pages(spark, own_words):
    replicated_counts = []
    for count in (500, 2000):
        with patch(
            "brimline.llm.jaccard_join.map_groups", wraps=map_groups
        ) as map_groups_spy:
            classes_df = jaccard_join(
                documents(spark, make_templated_pages(count, own_words))
            )
        assert collect_classes(classes_df) == {
            (n, n - n % 2, 1): 1 for n in range(count)
        }
        replicated_counts.append(map_groups_spy.call_args.args[0].count())
    assert replicated_counts[1] <= 5 * replicated_counts[0] <= 10 * 500


def test_rare_shingle_filter_keeps_all_links_near_threshold(spark):
    template = generate_text(0, 134).split()
    texts = [
        " ".join([*template[n % 7 :], generate_text(n, n % 40)]) for n in range(1, 200)
    ]
    rows = list(enumerate([*texts, "a b c d e f g h", "a b c d e f g h i"]))
    classes_df = jaccard_join(
        documents(spark, rows), block_shingles=32 * 1024, node_texts=1
    )
    assert collect_classes(classes_df) == brute_force_classes(rows)


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE"),
        (21, generate_text(10, 30)),
        (22, replace_random_words(EDGE_CASE_ROWS[-1][1], 1, 50)),
    ]
    df = documents(spark, rows)
    classes_df = jaccard_join(df)
    assert collect_classes(classes_df) == brute_force_classes(rows)
    deduplicated_df = drop_near_duplicates(df, classes_df)
    assert deduplicated_df.columns == df.columns
    id_counts = Counter(row["doc_id"] for row in deduplicated_df.collect())
    assert id_counts == Counter([1, 2, 3, 4, 5, 6, 7, 8, 8, None, -(2**62), 21, 22])


def test_empty_table(spark):
    df = documents(spark, [])
    assert drop_near_duplicates(df, jaccard_join(df)).count() == 0


def test_prefixes_shorten_with_higher_target_recall_and_missed_probes():
    relaxed = LSHForest(recall=0.9).ascend({0: 100})
    strict = LSHForest().ascend({0: 100})
    assert relaxed == [8] * 32
    assert sum(strict) < sum(relaxed) and LSHForest().expected_recall(strict) >= 0.9999
    assert LSHForest().ascend({0: 99, 100: 1}) == LSHForest().depths(100)
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)


def test_probe_recall_matches_expected_recall():
    forest = LSHForest(trees=4, recall=0.9)
    shingle_sets = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (4000, 50), np.uint64)
    )
    _, steps = forest.label(list(shingle_sets))
    for step in (0, 5, 12):
        expected = forest.expected_recall(forest.depths(step))
        assert np.mean(steps <= step) == pytest.approx(expected, abs=0.03)


def test_query_matches_reference_sql(spark):
    expected = run_sql(queries.NEAR_DUPLICATE_CLASSES_SQL, data_dir("sf0.01"))
    assert_same_table(
        queries.near_duplicate_classes(spark, data_dir("sf0.01")), expected
    )
