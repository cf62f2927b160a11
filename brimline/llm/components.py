"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from brimline.llm.grouping import with_group_totals
from brimline.llm.runtime import checkpoint_to_storage


def find_connected_components(edges: DataFrame, files: int) -> DataFrame:
    """Map each ``node`` in the edge list ``(a, b)`` to ``root``, its component's smallest node.

    Root nodes are omitted from the output. No step increases the edge count, and the number of
    steps is logarithmic in component size, even for a path graph. Each step is repartitioned into
    ``files`` partitions and checkpointed.
    """

    def checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint_to_storage(df.repartition(files), "edges")

    edges = checkpoint(_normalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint(
            _normalize_edges(_small_star(checkpoint(_large_star(edges))))
        )
    return edges.select(col("a").alias("node"), col("b").alias("root"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    directed_df = edges.where("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    return directed_df.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("b AS a", "a AS b"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(F.min("b").alias("lowest"), count("*").alias("n"))
    )
    return nodes_df.where("lowest < a AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node in its neighbourhood."""
    with_min_df = with_group_totals(
        _symmetrize_edges(edges), ["a"], "b", lowest=F.min("b")
    )
    return with_min_df.where("b > a").selectExpr("b AS a", "least(a, lowest) AS b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    with_min_df = with_group_totals(edges, ["a"], "b", lowest=F.min("b"))
    return with_min_df.selectExpr("if(b = lowest, a, b) AS a", "lowest AS b")
