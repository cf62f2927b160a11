"""Self-join of documents on the Jaccard similarity of their word n-grams.

1. All documents with the same set of n-grams are deduplicated into one *text*.
2. An LSH forest generates candidates from texts under the same trie node. A shared template can
   fill a node with dissimilar texts, so texts in oversized nodes must also share a rare shingle,
   as any two similar texts do (prefix filtering). The candidates are then grouped.
3. In a large group, the texts very close to the centroid form a *core*. By the triangle inequality
   they are all linked, so a large set of near-duplicates costs one comparison per text.
4. Groups are split into blocks of bounded size. Each pair of blocks to compare forms a *tile*,
   which one task verifies exactly. It returns link counts and a spanning forest, never all pairs.
5. The spanning forests are merged into duplicate clusters.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from brimline.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from brimline.llm.components import find_connected_components
from brimline.llm.grouping import (
    join_group_totals,
    compute_group_totals,
    with_group_totals,
)
from brimline.llm.jaccard_tiles import core_members, verify_tile
from brimline.llm.lsh_forest import LSHForest
from brimline.llm.runtime import (
    Columns,
    select_id_and_text,
    map_groups,
    map_slices,
    checkpoint_to_storage,
    text_or_empty,
)
from brimline.llm.shingles import shingle_sets
from brimline.operators.frames import task_count
from brimline.operators.lookup import Lookup

# Minimum weight of a text, in shingles. This also bounds the number of texts per block.
_MIN_WEIGHT = 1024
_SAMPLES_PER_CENTRE = 3
_ROUNDING_TOLERANCE = 1e-6


def jaccard_join(
    documents_df: DataFrame,
    *,
    shingle_words: int = 5,
    forest: LSHForest = LSHForest(),
    block_shingles: int = 1 << 19,
    node_texts: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``text_hash`` and ``is_first`` per document.

    Two documents are linked if their similarity is at least the forest's threshold. ``n_links``
    counts the other documents linked to each one, including exact duplicates. A cluster is a
    connected component of links, and its ``class_id`` is the id of its first document, the one
    with the smallest id. ``text_hash`` distinguishes rows that share an id.

    A text that is null or has no words matches nothing and forms its own cluster. A text shorter
    than one shingle matches only the same words. Repeated rows are duplicates of each other, and a
    cluster with only null ids has a null ``class_id``. Texts are never truncated. Other columns are
    ignored, and empty input yields no rows. A node with more than ``node_texts`` texts is oversized.
    """
    input_df = select_id_and_text(documents_df).withColumn(
        "text_hash", xxhash64("text")
    )
    sketches_df = checkpoint_to_storage(
        map_slices(
            input_df,
            partial(_compute_sketches, forest=forest, shingle_words=shingle_words),
            "doc_id long, text_hash long, digest binary, size long, labels binary, probe_step long",
        ).withColumn("row_no", monotonically_increasing_id()),
        "sketches",
    )
    # Scale the file count with the corpus instead of writing one file per shuffle partition.
    num_partitions = task_count(
        input_df.sparkSession,
        sketches_df.count(),
        fewest_rows=50_000,
        most_rows=500_000,
    )

    def checkpoint(df: DataFrame, label: str) -> DataFrame:
        return checkpoint_to_storage(df.repartition(num_partitions), label)

    texts_df = checkpoint(_deduplicate_texts(sketches_df), "texts")
    depths = forest.ascend(dict(texts_df.groupBy("probe_step").count().collect()))
    nodes_df = checkpoint(_find_shared_nodes(texts_df, forest, depths), "nodes")
    candidates_df = checkpoint(
        _find_candidates(nodes_df, texts_df, input_df), "candidates"
    )

    jaccard_kwargs = {"threshold": forest.threshold, "shingle_words": shingle_words}
    rare_shingles_df = _find_shared_rare_shingles(
        candidates_df.where(col("crowd") > node_texts), **jaccard_kwargs
    )
    shared_nodes_df = checkpoint(
        nodes_df.where(col("n") <= node_texts).unionByName(rare_shingles_df), "meetings"
    )
    # Group each text by the lowest text_no it shares a node with, to keep small groups together.
    leaders_df = shared_nodes_df.groupBy("text_no").agg(F.min("lowest").alias("leader"))
    grouped_df = checkpoint(
        candidates_df.drop("text").join(leaders_df, "text_no"), "followers"
    )

    large_groups_df = _select_large_group_texts(
        grouped_df, candidates_df, block_shingles
    )
    cores_df = map_slices(
        large_groups_df, partial(core_members, **jaccard_kwargs), "text_no long"
    )
    members_df = checkpoint(
        _assign_blocks(grouped_df, checkpoint(cores_df, "cores"), block_shingles),
        "members",
    )
    tile_links_df = map_groups(
        _build_tiles(shared_nodes_df, members_df, candidates_df, node_texts),
        ["low_block", "high_block"],
        partial(verify_tile, **jaccard_kwargs),
        "text_no long, root long, links long",
    )
    core_links_df = members_df.where("group.is_core").select("text_no", "root", "links")
    links_df = checkpoint(tile_links_df.unionByName(core_links_df), "links")

    roots_df = find_connected_components(
        links_df.selectExpr("text_no AS a", "root AS b"), num_partitions
    )
    clusters_df = texts_df.join(
        _build_duplicate_clusters(links_df, roots_df, texts_df), "text_no", "left"
    ).select(
        "digest",
        "_occupied",
        coalesce("first", _build_sort_key()).alias("first"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    nonempty_docs_df = sketches_df.where("size > 0").select(
        "doc_id", "text_hash", "digest", "row_no"
    )
    empty_docs_df = sketches_df.where("size = 0").selectExpr(
        "doc_id", "doc_id AS class_id", "0L AS n_links", "text_hash", "true AS is_first"
    )
    clustered_docs_df = join_group_totals(
        nonempty_docs_df, clusters_df, ["digest"], "row_no"
    ).withColumns(
        {"class_id": col("first.doc_id"), "is_first": col("first") == _build_sort_key()}
    )
    return empty_docs_df.unionByName(clustered_docs_df.select(empty_docs_df.columns))


def drop_near_duplicates(documents_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Keep one row, with all columns, for the first document of each ``jaccard_join`` cluster.

    The lookup contains only the keys of rows to drop. As long as it can be broadcast, a document
    is shuffled only if it has the same id and text as another row that is kept.
    """
    join_keys = ["doc_id", "text_hash"]
    key_stats_df = clusters_df.groupBy(*join_keys).agg(
        bool_or("is_first").alias("stays"), count("*").alias("n")
    )
    duplicate_lookup = Lookup.of(
        key_stats_df.where("NOT stays OR n > 1").drop("n"), *join_keys, nulls_match=True
    )
    keyed_df = documents_df.select(
        struct("*").alias("document"),
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    deduplicated_df = duplicate_lookup.join(keyed_df, "anti")
    repeated_lookup = duplicate_lookup.where("stays")
    if not repeated_lookup.table.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            repeated_lookup.join(keyed_df, "semi").dropDuplicates(join_keys)
        )
    return deduplicated_df.select("document.*")


def _build_sort_key(*extra_cols: str) -> Column:
    """Build a struct that orders documents by id (nulls last), then by text hash."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", *extra_cols)


def _compute_sketches(
    batch: pa.RecordBatch, forest: LSHForest, shingle_words: int
) -> Columns:
    text_shingles = shingle_sets(batch["text"], shingle_words)
    placeholder = np.zeros(1, np.uint64)
    labels, probe_steps = forest.label(
        [shingles if len(shingles) else placeholder for shingles in text_shingles]
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in text_shingles],
        "size": [len(shingles) for shingles in text_shingles],
        "labels": to_binary_array(
            labels.ravel(), np.arange(len(text_shingles) + 1) * labels.shape[1]
        ),
        "probe_step": probe_steps,
    }


def _deduplicate_texts(sketches_df: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a unique ``text_no`` and its first document."""
    totals_df = compute_group_totals(
        sketches_df.where("size > 0"),
        ["digest"],
        "row_no",
        copies=count("*"),
        first=F.min(_build_sort_key("size", "labels", "probe_step")),
    )
    # Sort so that the generated ids are deterministic across task retries.
    numbered_df = totals_df.sortWithinPartitions("digest").select(
        monotonically_increasing_id().alias("text_no"),
        "digest",
        "copies",
        "_occupied",
        "first.*",
    )
    return numbered_df.drop("unnamed")


def _filter_shared_entries(entries_df: DataFrame, node_condition: Column) -> DataFrame:
    """Keep entries whose ``node`` has multiple texts and satisfies the aggregate ``node_condition``.

    Each entry includes the node's text count ``n``, ``lowest`` text number and occupied ``slices``.
    """
    aggregations = {
        "n": count("*"),
        "lowest": F.min("text_no"),
        "useful": node_condition,
    }
    nodes_df = compute_group_totals(
        entries_df, ["node"], "text_no", **aggregations
    ).where("n > 1 AND useful")
    nodes_df = nodes_df.withColumn("slices", col("_occupied")).drop("useful")
    return join_group_totals(
        entries_df.select("text_no", "node"), nodes_df, ["node"], "text_no"
    )


def _find_shared_nodes(
    texts_df: DataFrame, forest: LSHForest, depths: list[int]
) -> DataFrame:
    """Return one row per (text, trie node) pair, for nodes that contain multiple texts."""
    prefixes_df = texts_df.select(
        "text_no", explode(forest.prefixes("labels", depths)).alias("prefix")
    )
    return _filter_shared_entries(
        prefixes_df.select("text_no", xxhash64("prefix").alias("node")), lit(True)
    )


def _find_candidates(
    nodes_df: DataFrame, texts_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Return the texts that share a node, with their content and largest node size (``crowd``)."""
    row_key = struct("doc_id", "text_hash").alias("row_key")
    weight = greatest("size", lit(_MIN_WEIGHT)).alias("weight")
    max_node_sizes_df = nodes_df.groupBy("text_no").agg(F.max("n").alias("crowd"))
    candidate_keys_df = max_node_sizes_df.join(
        texts_df.select("text_no", "copies", weight, row_key), "text_no"
    )
    candidates_df = documents_df.select(row_key, "text").join(
        candidate_keys_df, "row_key"
    )
    return candidates_df.drop("row_key").dropDuplicates(["text_no"])


def _find_shared_rare_shingles(
    candidates_df: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return rare shingles as nodes, such that any two similar texts share one.

    This is prefix filtering (Xiao et al., 2008). Each text's shared shingles are ranked by
    descending frequency. The overlap of two texts is at most the rank of their rarest common
    shingle. To be similar, their overlap must cover at least a ``threshold`` fraction of each text,
    and an even larger fraction of the smaller one.
    """

    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        text_shingles = shingle_sets(batch["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in text_shingles])
        shingle_array = to_list_array(
            np.concatenate(text_shingles).view(np.int64), lengths_to_offsets(sizes)
        )
        return {"text_no": batch["text_no"], "size": sizes, "shingles": shingle_array}

    schema = "text_no long, size long, shingles array<long>"
    shingles_df = map_slices(
        candidates_df.select("text_no", "text"), compute_shingles, schema
    )
    entries_df = shingles_df.select(
        "text_no", "size", explode("shingles").alias("node")
    )
    counts_df = compute_group_totals(
        entries_df, ["node"], "text_no", n=count("*")
    ).where("n > 1")
    rank = row_number().over(Window.partitionBy("text_no").orderBy(desc("n"), "node"))
    ranked_df = join_group_totals(entries_df, counts_df, ["node"], "text_no").select(
        "text_no", "node", ((rank + _ROUNDING_TOLERANCE) / col("size")).alias("share")
    )
    rare_shingles_df = checkpoint_to_storage(
        ranked_df.where(col("share") >= threshold), "rare-shingles"
    )
    return _filter_shared_entries(
        rare_shingles_df, F.max("share") >= 2 * threshold / (1 + threshold)
    )


def _select_large_group_texts(
    grouped_df: DataFrame, candidates_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the texts in groups larger than one block, each with ``samples`` from its group."""
    weighted_df = with_group_totals(
        grouped_df, ["leader"], "text_no", total=F.sum("weight")
    )
    large_groups_df = weighted_df.where(col("total") > block_shingles).select(
        "text_no", "leader"
    )
    texts_df = large_groups_df.join(candidates_df.select("text_no", "text"), "text_no")
    sample_exprs = [
        min_by("text", xxhash64("text_no", lit(seed)))
        for seed in range(_SAMPLES_PER_CENTRE)
    ]
    return with_group_totals(
        texts_df, ["leader"], "text_no", samples=array(*sample_exprs)
    )


def _assign_blocks(
    grouped_df: DataFrame, cores_df: DataFrame, block_shingles: int
) -> DataFrame:
    """Split each core into its own ``group``, then hash-partition every group into blocks.

    Also returns each text's ``links`` and ``root`` within its group, which apply only to cores.
    """
    flagged_df = grouped_df.join(
        cores_df.withColumn("is_core", lit(True)), "text_no", "left"
    )
    members_df = with_group_totals(
        flagged_df.fillna(False),
        ["leader", "is_core"],
        "text_no",
        blocks=ceil(F.sum("weight") / block_shingles),
        documents=F.sum("copies"),
        root=F.min("text_no"),
    )
    group = struct("leader", "is_core", "blocks")
    return members_df.select(
        *["text_no", "root", group.alias("group")],
        pmod(F.hash("text_no"), col("blocks")).alias("number"),
        (col("documents") - col("copies")).alias("links"),
    )


def _build_tiles(
    shared_nodes_df: DataFrame,
    members_df: DataFrame,
    candidates_df: DataFrame,
    node_texts: int,
) -> DataFrame:
    """Replicate each text to every block it shares a node with, except those of its own core.

    Oversized nodes are joined at group level to avoid repeating the work for each block.
    """
    node_members_df = shared_nodes_df.join(
        members_df.select("text_no", "group", "number"), "text_no"
    )
    node_blocks_df = node_members_df.select(
        "node",
        col("slices").alias("_occupied"),
        col("group").alias("other"),
        when(col("n") <= node_texts, col("number")).alias("met"),
    )
    block_numbers = sequence(
        zeroifnull("met"), coalesce("met", col("other.blocks") - 1)
    )
    block_pairs_df = (
        join_group_totals(
            node_members_df, node_blocks_df.distinct(), ["node"], "text_no"
        )
        .where("NOT (group.is_core AND other = group)")
        .select("text_no", xxhash64("group", "number").alias("block"), "other", "met")
        .distinct()
        .withColumn("number", explode(block_numbers))
        .select("text_no", "block", xxhash64("other", "number").alias("partner"))
    )
    return candidates_df.join(
        block_pairs_df.repartition("text_no").distinct(), "text_no"
    ).select(
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
        *["block", "text_no", "copies", "text"],
    )


def _build_duplicate_clusters(
    links_df: DataFrame, roots_df: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Return each linked text's link count and the first document of its connected component."""
    linked_texts_df = (
        links_df.groupBy("text_no")
        .agg(F.sum("links").alias("links"))
        .join(roots_df.withColumnRenamed("node", "text_no"), "text_no", "left")
        .join(texts_df.select("text_no", "doc_id", "text_hash"), "text_no")
        .withColumn("root", coalesce("root", "text_no"))
    )
    clusters_df = with_group_totals(
        linked_texts_df, ["root"], "text_no", first=F.min(_build_sort_key())
    )
    return clusters_df.select("text_no", "links", "first")
