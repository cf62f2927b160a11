"""Near-duplicate detection by SimHash (Charikar, 2002), exact for the given Hamming distance.

1. All documents with the same fingerprint collapse into a single node.
2. Each node is bucketed by the keys of the pigeonring's viable chains. Larger corpora use longer
   chains, which keeps the buckets small without changing the result.
3. A task prunes a bucket's candidates by the chain thresholds, verifies the rest, and returns a
   spanning forest rather than all matching pairs.
4. A hot bucket is salted into blocks, which are first linked independently. This merges a large
   group of near-duplicates into one cluster. Only nodes outside that cluster but close enough to
   it are replicated to its blocks, so large clusters that share a bucket by chance are never
   compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from brimline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    split_words,
)
from brimline.llm.components import find_connected_components
from brimline.llm.grouping import (
    join_group_totals,
    find_hot_keys,
    compute_group_totals,
    with_group_totals,
)
from brimline.llm.jaccard_join import drop_near_duplicates
from brimline.llm.pigeonring import BITS, PigeonRing
from brimline.llm.runtime import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    checkpoint_to_storage,
    align_slices_to_groups,
)
from brimline.operators.frames import explode_records, task_count
from brimline.operators.lookup import Lookup

_SEED = 42
# Maximum number of large clusters isolated per bucket. The rest are compared in a shared bucket.
_MAX_ISOLATED_CLASSES = 16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def compute_simhashes(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of each full text, as a long.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Shingles are hashed with
    XXH64 and weighted by frequency; tied bits are 0. A text shorter than a shingle counts as one
    shingle, and null or blank text has fingerprint 0. There is one output row per input row, and
    other columns are ignored.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return map_slices(
        select_id_and_text(documents), fingerprint_fn, "doc_id long, fingerprint long"
    )


def hamming_components(
    fingerprints: DataFrame, ring: PigeonRing = PigeonRing(), *, block_nodes: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest id in each connected component, to the fingerprints.

    The input comes from ``compute_simhashes``. Fingerprint 0 matches like any other, and a row with
    a null fingerprint is its own component. Identical rows are treated as duplicates. A component
    with only null ids has a null ``component_id``. Other columns are ignored, and empty input
    returns no rows.
    """
    rows = fingerprints.select("doc_id", "fingerprint")
    return _with_component_id(rows, col("doc_id"), ring, block_nodes)


def deduplicate(
    documents: DataFrame,
    ring: PigeonRing = PigeonRing(),
    *,
    shingle_words: int = 4,
    block_nodes: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Identical rows are reduced to one. Null
    and blank texts share fingerprint 0, so they are also reduced to one. Texts are never truncated,
    and empty input returns no rows.
    """

    def fingerprint_with_text_hash(batch: pa.RecordBatch) -> Columns:
        return {
            **_fingerprint_batch(batch, shingle_words),
            "text_hash": batch["text_hash"],
        }

    rows = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    rows = map_slices(
        rows,
        fingerprint_with_text_hash,
        "doc_id long, fingerprint long, text_hash long",
    )
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    components = _with_component_id(rows, row_key, ring, block_nodes)
    is_first = col("component_id") == row_key
    return drop_near_duplicates(documents, components.withColumn("is_first", is_first))


def _with_component_id(
    rows: DataFrame, row_key: Column, ring: PigeonRing, block_nodes: int
) -> DataFrame:
    """Add ``component_id``, the minimum ``row_key`` in each row's connected component."""
    rows = checkpoint_to_storage(
        rows.withColumn("row_no", monotonically_increasing_id()), "simhashes"
    )
    num_rows = rows.count()
    num_partitions = task_count(
        rows.sparkSession, num_rows, fewest_rows=50_000, most_rows=1_000_000
    )
    non_null_rows = rows.where("fingerprint IS NOT NULL")
    nodes = compute_group_totals(
        non_null_rows, ["fingerprint"], "row_no", first=F.min(row_key)
    )
    nodes = checkpoint_to_storage(nodes.repartition(num_partitions), "nodes")

    roots = _find_roots(
        _build_bucket_entries(nodes, ring, ring.keyed_length(num_rows)),
        ring,
        block_nodes,
        num_partitions,
    )
    nodes_with_root = _with_root(nodes.withColumnRenamed("_occupied", "slices"), roots)
    components = with_group_totals(
        nodes_with_root, ["root"], "fingerprint", component_id=F.min("first")
    )
    components = components.selectExpr(
        "fingerprint", "slices AS _occupied", "component_id"
    )
    singletons = rows.where("fingerprint IS NULL").withColumn("component_id", row_key)
    return singletons.unionByName(
        join_group_totals(non_null_rows, components, ["fingerprint"], "row_no")
    ).drop("row_no")


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> Columns:
    hashes, offsets = _shingle_hashes(batch["text"], shingle_words)
    # Building a histogram per byte takes an eighth of the passes needed to count each bit.
    bin_offsets = 256 * offsets_to_parent_indices(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(batch)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, BITS // 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": np.packbits(majority).view(np.int64),
    }


def _shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and each text's offset into it."""
    words, offsets = split_words(pc.ascii_lower(texts))
    text_bytes = (
        pc.binary_join(to_list_array(words, np.array([0, len(words)])), " ")
        .cast("binary")[0]
        .as_py()
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, size), shingle_counts)
    byte_ranges = map(
        slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(text_bytes.__getitem__, byte_ranges), repeat(_SEED)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), lengths_to_offsets(
        shingle_counts
    )


def _build_bucket_entries(
    nodes: DataFrame, ring: PigeonRing, chain_length: int
) -> DataFrame:
    """Return one row per node and key, with its ``bucket`` and the ``start`` of the key's chain."""
    keys = explode_records(
        {"start": start, "mask": lit(int(np.uint64(mask).view(np.int64))).cast("long")}
        for start, mask in ring.keys(chain_length)
    )
    bucket_expr = "xxhash64(start, mask, fingerprint & mask) AS bucket"
    return nodes.select("fingerprint", keys).selectExpr(
        "fingerprint", "start", bucket_expr
    )


def _find_roots(
    entries: DataFrame, ring: PigeonRing, block_nodes: int, num_partitions: int
) -> DataFrame:
    hot_buckets = find_hot_keys(entries, "bucket", block_nodes)
    if not hot_buckets:
        return find_connected_components(
            _links(entries, col("bucket"), ring), num_partitions
        )

    block_id = _block_id(ceil(col("count") / block_nodes))
    intra_block_edges = _links(
        hot_buckets.join(entries), xxhash64("bucket", block_id), ring
    )
    initial_roots = find_connected_components(intra_block_edges, num_partitions)
    hot_entries = checkpoint_to_storage(
        _with_root(hot_buckets.join(entries, "semi"), initial_roots), "crowded"
    )
    hot_entries = _isolate_large_classes(hot_entries, ring, block_nodes)
    cross_block_edges = _links(
        _replicate_to_blocks(hot_entries, block_nodes),
        xxhash64("bucket", "block", "visit"),
        ring,
    )
    return find_connected_components(
        cross_block_edges.union(initial_roots), num_partitions
    )


def _isolate_large_classes(
    hot_entries: DataFrame, ring: PigeonRing, block_nodes: int
) -> DataFrame:
    """Split each bucket into one sub-bucket per cluster larger than a block, and one for the rest.

    By the triangle inequality, a node can link to a cluster only if its distance from the root is
    at most ``radius + ring.distance``. Such nodes from smaller clusters are replicated to the
    larger cluster's sub-bucket.
    """
    radius = expr("max(bit_count(fingerprint ^ root)) AS radius")
    size_window = Window.partitionBy("bucket").orderBy(desc("n"), "root")
    large_clusters = (
        hot_entries.groupBy("bucket", "root")
        .agg(count("*").alias("n"), radius)
        .where(col("n") > block_nodes)
        .withColumn("rank", row_number().over(size_window))
        .where(col("rank") <= _MAX_ISOLATED_CLASSES)
        .groupBy("bucket")
        .agg(collect_list(struct("rank", "root", "radius")).alias("masses"))
    )
    default_rank = _MAX_ISOLATED_CLASSES + 1
    own_rank_expr = f"coalesce(get(filter(masses, mass -> mass.root = root), 0).rank, {default_rank}) AS own"
    in_range_expr = (
        f"bit_count(fingerprint ^ mass.root) <= mass.radius + {ring.distance}"
    )
    target_ranks_expr = f"coalesce(filter(masses, mass -> mass.rank < own AND {in_range_expr}).rank, array())"
    return (
        Lookup.of(large_clusters, "bucket")
        .join(hot_entries)
        .selectExpr("*", own_rank_expr)
        .selectExpr("*", f"explode(array_append({target_ranks_expr}, own)) AS part")
        .selectExpr("fingerprint", "start", "root", "xxhash64(bucket, part) AS bucket")
    )


def _replicate_to_blocks(hot_entries: DataFrame, block_nodes: int) -> DataFrame:
    """Replicate nodes outside a bucket's largest cluster to every block, in bounded batches."""
    bucket_stats = (
        compute_group_totals(
            hot_entries, ["bucket", "root"], "fingerprint", n=count("*")
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("n", "root"))["root"].alias("largest"),
            ceil(F.sum("n") / block_nodes).alias("blocks"),
            ceil((F.sum("n") - F.max("n")) / block_nodes).alias("visits"),
            bit_or("_occupied").alias("_occupied"),
        )
    )
    multi_cluster_rows = join_group_totals(
        hot_entries, bucket_stats.where("visits > 0"), ["bucket"], "fingerprint"
    )

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        replica_ids = sequence(lit(0), col(f"{replica_col}s") - 1)
        salted = rows.withColumn(salt_col, _block_id(col(f"{salt_col}s")))
        return salted.withColumn(replica_col, explode(replica_ids))

    smaller_cluster_rows = multi_cluster_rows.where("root != largest")
    return salt_and_replicate(multi_cluster_rows, "block", "visit").unionByName(
        salt_and_replicate(smaller_cluster_rows, "visit", "block")
    )


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "fingerprint"), num_blocks)


def _links(entries: DataFrame, cell: Column, ring: PigeonRing) -> DataFrame:
    """Return spanning-forest edges ``(a, b)`` connecting the matching nodes within each cell."""

    def find_edges(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for table in align_slices_to_groups(slices, "cell"):
            a, b = ring.spanning_links(*(column.to_numpy() for column in table.columns))
            yield {"a": a, "b": b}

    cells = entries.select(cell.alias("cell"), "start", "fingerprint").repartition(
        "cell"
    )
    return map_partitions(
        cells.sortWithinPartitions("cell"), find_edges, "a long, b long"
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))
