import random
from itertools import accumulate

from pyspark.sql.functions import count

from brimline.llm.components import find_connected_components
from brimline.llm.grouping import (
    compute_group_totals,
    with_group_totals,
    with_exclusive_prefix_sum,
)
from tests.support import collect_by_key


def test_hot_key_uses_all_salt_buckets_and_singleton_key_uses_one(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id) AS key")
    salt_counts = compute_group_totals(df, ["key"], "id").selectExpr(
        "key", "bit_count(_occupied) AS slices"
    )
    assert collect_by_key(salt_counts, "key", "slices") == {0: 64} | dict.fromkeys(
        range(2000, 3000), 1
    )
    group_sizes = collect_by_key(
        with_group_totals(df, ["key"], "id", n=count("*")), "id", "n"
    )
    assert group_sizes == {
        row_id: 2000 if row_id < 2000 else 1 for row_id in range(3000)
    }


def test_exclusive_prefix_sum_matches_running_total(spark):
    df = (
        spark.range(500)
        .selectExpr("id", "id DIV 64 AS part", "id % 7 AS weight")
        .repartition(4)
    )
    expected = dict(zip(range(500), accumulate((n % 7 for n in range(500)), initial=0)))
    assert (
        collect_by_key(
            with_exclusive_prefix_sum(df, "part", "id", "weight", "sum"), "id", "sum"
        )
        == expected
    )


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 199)],
        (500, 500),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    roots = collect_by_key(find_connected_components(edges_df, files=2), "node", "root")
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
