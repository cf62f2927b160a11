import math
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from brimline.llm import queries
from brimline.llm.cover_tree import CoverTree, DualTreeSearch, Regions
from brimline.llm.runtime import map_groups
from brimline.llm.search import quantize, top_k
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_table, collect_by_key, data_dir

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count, spread, dimensions=6):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-300, 300, (25, dimensions))
    assigned_centres = centres[rng.integers(0, 25, count)]
    return assigned_centres + rng.integers(-spread, spread + 1, (count, dimensions))


def brute_force_top_k(query_rows, candidate_rows, k):
    scores_by_query = {}
    for query_id, query in query_rows:
        for vec_id, vector in candidate_rows:
            if vec_id != query_id:
                score = sum(a * b for a, b in zip(query, vector))
                scores = scores_by_query.setdefault(query_id, {})
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return sorted(
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        )
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(600), make_clustered_vectors(600, 20), leaf_size=4)
    for node in range(len(tree.centre)):
        members, children = tree.members(np.array([node])), tree.children(
            np.array([node])
        )
        distances = np.linalg.norm(
            tree.points[members] - tree.points[tree.centre[node]], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        if len(children):
            assert tree.centre[children[0]] == tree.centre[node]
            assert np.array_equal(tree.members(children), members)
            gaps = [
                math.dist(a, b)
                for a, b in combinations(tree.points[tree.centre[children]], 2)
            ]
            assert min(gaps) > tree.radius[node] / 1.3 >= tree.radius[children].max()


@pytest.mark.parametrize("spread", [0, 1, 15])
def test_search_prunes_most_pairs_and_is_exact_with_ties(spread):
    vectors = make_clustered_vectors(3000, spread)
    ids = np.arange(3000)
    search = DualTreeSearch(
        CoverTree(ids[::10], vectors[::10], 4), CoverTree(ids, vectors, 8), 5
    )
    scores = vectors[::10] @ vectors.T
    scores[np.arange(300), ids[::10]] = -(10**12)
    assert np.array_equal(search.matches, np.argsort(-scores, kind="stable")[:, :5])
    assert search.scored_pairs < 0.25 * scores.size


def test_multi_block_search_with_edge_case_vectors_matches_brute_force(spark):
    valid_rows = [
        *enumerate((make_clustered_vectors(150, 2, 3) / 256).tolist()),
        *[(200 + i, [2.0, 2.0, 2.0]) for i in range(70)],
        *[(300, [3.0, 0.0, 1.0]), (300, [3.0, 0.0, 1.0]), (300, [3.5, 0.0, 1.0])],
        *[
            (301, []),
            (302, [0.0, 0.0, 0.0]),
            (303, [-0.001]),
            (304, [1.0, 1.0, 1.0, 9.0]),
        ],
        *[(305, [1_000_001.0, 1 / 256]), (310, [1_000_003.0, 1 / 256])],
    ]
    invalid_rows = zip(range(400, 420, 5), [None, [1.0, None], [math.nan], [-math.inf]])
    df = spark.createDataFrame(
        [*valid_rows, *invalid_rows, (None, [1.0])], EMBEDDING_SCHEMA
    )
    vectors_df = quantize(with_conflicting_columns(df))
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in valid_rows]
    queries_df = vectors_df.where("vec_id % 5 = 0")
    result_df = top_k(
        queries_df, with_conflicting_columns(vectors_df), 5, block_rows=40, leaf_size=4
    )
    expected = brute_force_top_k(
        [(n, vector) for n, vector in quantized if n % 5 == 0], quantized, 5
    )
    assert sorted(map(tuple, result_df.collect())) == expected


@pytest.mark.parametrize("spread", [0, 3, 200])
@pytest.mark.parametrize("sampled, width", [(3, 6), (300, 6), (300, 4)])
def test_regions_with_top_k_matches_or_ties_are_not_pruned(spread, sampled, width):
    vectors = make_clustered_vectors(2000, spread)
    ids = np.random.default_rng(0).permutation(2000)
    regions = Regions(ids[:sampled], vectors[:sampled, :width], 30, leaf_size=8)
    vectors[:sampled, width:] = 0
    region, distance = regions.nearest(vectors)
    radii = np.zeros(len(regions.centres))
    np.maximum.at(radii, region, distance)

    scores = vectors[:400] @ vectors.T
    np.fill_diagonal(scores, -(10**12))
    query_idx, match_idx = np.nonzero(scores >= np.sort(scores)[:, [-5]])
    assert regions.in_reach(ids[:400], vectors[:400], radii, 5)[
        query_idx, region[match_idx]
    ].all()


def test_partitioning_prunes_most_pairs_of_clustered_vectors(spark):
    rows = list(enumerate(make_clustered_vectors(3000, 5).tolist()))
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    with patch("brimline.llm.search.map_groups", wraps=map_groups) as map_groups_spy:
        result_df = top_k(
            df.where("vec_id % 50 = 0"), df, 5, block_rows=100, sample_rows=500
        )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[::50], rows, 5
    )

    cells_df, keys = map_groups_spy.call_args.args[:2]
    sizes = (
        cells_df.groupBy(*keys)
        .pivot("is_query", [True, False])
        .count()
        .fillna(0)
        .toPandas()
    )
    assert sizes["true"] @ sizes["false"] < 0.15 * 60 * 3000
    assert sizes["false"].max() < 150


def test_large_magnitude_vectors_raise_only_if_returned_score_overflows(spark):
    huge = 2.0**100
    rows = [
        (0, [1.0, 0.0, 0.0]),
        (1, [2e7, 0.0, 0.0]),
        (2, [0.5, huge, huge]),
        (3, [-huge]),
    ]
    rows += [
        (4, [0.75, huge, -huge]),
        (5, [0.25, 2.0**-8, 2.0**-8]),
        (6, [-(2.0**-120)]),
    ]
    df = quantize(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in rows]
    actual = sorted(map(tuple, top_k(df.where("vec_id % 4 = 0"), df, 5).collect()))
    assert actual == brute_force_top_k(quantized[::4], quantized, 5)
    assert actual[0] == (0, 1, 1, 256 * 256 * 20_000_000)
    with pytest.raises(Exception, match="vector 3 for query 0 does not fit"):
        top_k(df.where("vec_id = 0"), df, 6).collect()


def test_few_or_no_candidates(spark):
    df = quantize(spark.createDataFrame([(0, [1.0]), (1, [-1.0])], EMBEDDING_SCHEMA))
    assert collect_by_key(top_k(df, df, 5), "query_id", "vec_id") == {0: 1, 1: 0}
    assert top_k(df, df.limit(0), 5).count() == 0
    assert top_k(df.limit(0), df, 5).count() == 0


def test_query_matches_reference_sql(spark):
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, data_dir("sf0.1"))
    assert_same_table(queries.nearest_embeddings(spark, data_dir("sf0.1")), expected)
