import re
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
import xxhash
from pyspark.sql.functions import col

from brimline.llm import queries, spot_matching
from brimline.llm.spot_matching import find_matching_classes
from brimline.llm.spotsigs import (
    SpotSigs,
    compare_with_next,
    compare_with_version,
    compute_fingerprints,
    jaccard_similarity,
)
from brimline.llm.stop_words import STOP_WORDS
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    get_executed_plan,
    generate_text,
)
from tests.support import data_dir, settings


def reference_spot_signatures(text, chain_length=2, distance=1):
    words = re.findall(r"(?:[^\W_]|[̀-ͯ])+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in STOP_WORDS
    ]
    chain = slice(distance - 1, chain_length * distance, distance)
    signatures = {
        (
            words[pos - 1],
            *[words[n] for n in content_positions[i : i + chain.stop][chain]],
        )
        for i, pos in enumerate(content_positions)
        if pos and words[pos - 1] in STOP_WORDS
    }
    return signatures or {
        tuple(words[pos : pos + chain_length + 1]) for pos in range(len(words))
    }


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("chain", [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_reference(spark, chain):
    base_text = generate_text(1, 300)
    pairs = [
        (base_text, replace_random_words(base_text, 1, 10)),
        (base_text, generate_text(2, 300)),
        (f"Home News Sport {base_text}", f"Login | Shop | {base_text.upper()}"),
        ("no anchors", "words without anchors"),
        ("the of", "of the"),
        ("", "..."),
        ("", base_text),
    ]
    spot_sigs = SpotSigs(chain_length=chain[0], distance=chain[1])
    similarity_col = jaccard_similarity(
        spot_sigs.signatures(col("a")), spot_sigs.signatures(col("b"))
    )
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    actual = [similarity for (similarity,) in pairs_df.select(similarity_col).collect()]
    assert actual == pytest.approx(
        [
            jaccard(
                reference_spot_signatures(a, *chain),
                reference_spot_signatures(b, *chain),
            )
            for a, b in pairs
        ]
    )
    assert actual[2] == 1


def test_fingerprints_edge_case_rows_without_python_udfs(spark):
    fingerprints_df = compute_fingerprints(documents(spark, EDGE_CASE_ROWS))
    sizes = Counter(
        (row["doc_id"], len(row["signatures"])) for row in fingerprints_df.collect()
    )
    assert sizes == Counter(
        (doc_id, len(reference_spot_signatures(text)))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(fingerprints_df))


def brute_force_classes(rows, threshold):
    """Return a Counter of (doc_id, class_id) by comparing all pairs."""
    signatures, groups = [reference_spot_signatures(text) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        if (
            b not in groups[a]
            and signatures[a]
            and jaccard(signatures[a], signatures[b]) >= threshold
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    class_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return Counter((doc_id, class_id) for (doc_id, _), class_id in zip(rows, class_ids))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_search_matches_brute_force(spark, threshold):
    base_text = generate_text(1, 400)
    long_text_words = generate_text(20, 1500).split()
    texts = [
        *[base_text] * 30,
        *[replace_random_words(base_text, seed, seed) for seed in range(1, 40)],
        *[base_text[:length] for length in range(600, len(base_text), 70)],
        *[generate_text(seed, 100) for seed in range(2, 20)],
        *[" ".join(long_text_words[step * step // 2 :][:200]) for step in range(50)],
        # Boundary case: four of five signatures are shared, so the similarity is exactly 0.8.
        "b c d f",
        "g b c d f",
    ]
    rows = [
        *enumerate(texts, 100),
        *EDGE_CASE_ROWS,
        (101, base_text),
        (None, base_text),
    ]
    spot_sigs = SpotSigs(threshold=threshold)
    classes_df = find_matching_classes(
        documents(spark, rows), spot_sigs, block_postings=8
    )
    assert Counter(map(tuple, classes_df.collect())) == brute_force_classes(
        rows, threshold
    )


def test_matches_do_not_depend_on_representative_members(spark):
    base_text = generate_text(1, 300)
    rows = [
        (seed, replace_random_words(base_text, seed, 2 + seed % 14))
        for seed in range(60)
    ]
    empty_pairs_df = spark.createDataFrame([], "a long, b long")
    with patch.object(
        spot_matching, "_with_typical_member", return_value=empty_pairs_df
    ):
        classes_df = find_matching_classes(documents(spark, rows), block_postings=8)
    assert Counter(map(tuple, classes_df.collect())) == brute_force_classes(rows, 0.8)


def test_near_duplicate_cluster_needs_linear_number_of_comparisons(spark):
    base_text = generate_text(1, 300)
    rows = [(n, f"{base_text} of edit{n}") for n in range(1500)]
    with patch.object(
        spot_matching, "_verified", wraps=spot_matching._verified
    ) as verify_spy:
        classes_df = find_matching_classes(documents(spark, rows))
    assert sorted(map(tuple, classes_df.collect())) == [(n, 0) for n in range(1500)]
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 2 * len(
        rows
    )


def test_empty_table(spark):
    assert find_matching_classes(documents(spark, [])).count() == 0


DUPLICATE_ID_ROWS = [
    *EDGE_CASE_ROWS[:-1],
    *[(n // 2, generate_text(n % 150, 20)) for n in range(200)],
    *[(3, "")] * 40,
]


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [
        (DUPLICATE_ID_ROWS, 1),
        (DUPLICATE_ID_ROWS[::-1], 7),
        (EDGE_CASE_ROWS[-1:], 2),
        ([], 2),
    ],
    ids=["forwards", "backwards", "single", "empty"],
)
def test_next_document_is_independent_of_input_order_and_partitioning(
    spark, rows, partitions
):
    def sort_key(row):
        signed_hash = xxhash.xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63
        return row[0] is not None, row[0] or 0, signed_hash

    sorted_rows = [
        (doc_id, text or "")
        for doc_id, text in sorted(rows, key=sort_key, reverse=True)
    ]
    expected = Counter(
        (
            doc_id,
            text,
            next_text,
            *[
                jaccard(
                    reference_spot_signatures(text),
                    reference_spot_signatures(next_text),
                )
            ]
            * 2,
        )
        for (doc_id, text), (_, next_text) in zip(
            sorted_rows, sorted_rows[1:] + sorted_rows[:1]
        )
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        compared_df = compare_with_version(
            compare_with_next(documents(spark, rows)), "next_text"
        )
        actual_df = compared_df.select(
            "doc_id", "text", "next_text", "near_next", "near_next_text"
        )
        assert Counter(map(tuple, actual_df.collect())) == expected
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(compared_df))


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.001")
    rows = (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.fingerprint_matches(spark, folder).collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(rows, 0.8)
