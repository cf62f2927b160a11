"""Group documents with matching SpotSigs fingerprints into classes using only SQL expressions.

1. Deduplicate identical fingerprints into a single signature *set*.
2. Index each set under its rarest signatures, in its own length partition and the next. Any two
   matching sets are then guaranteed to share a posting list.
3. Compare each set with a representative of each of its posting lists. This merges large groups
   of near-duplicates into one class with only a few comparisons per set.
4. Compare only the members outside a list's largest class with the rest of the list. This finds
   every link between classes without generating any pairs within the largest class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    unhex,
    xxhash64,
)

from brimline.llm.components import find_connected_components
from brimline.llm.grouping import (
    join_group_totals,
    compute_group_totals,
    with_group_totals,
)
from brimline.llm.runtime import checkpoint_to_storage
from brimline.llm.spotsigs import SpotSigs, compute_fingerprints
from brimline.operators.frames import task_count

_ROUNDING_TOLERANCE = 1e-9


def find_matching_classes(
    documents: DataFrame,
    spot_sigs: SpotSigs = SpotSigs(),
    *,
    block_postings: int = 1000,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    A text without signatures, such as a null or empty one, matches nothing and forms its own class.
    Duplicate rows are treated as exact copies, and ``class_id`` is null if all ids in the class are
    null. Other columns are ignored, and empty input produces no rows. Posting lists are joined in
    blocks of about ``block_postings`` entries.
    """
    digest = unhex(md5(col("signatures").cast("string")))
    key_columns = {"digest": digest, "row_no": monotonically_increasing_id()}
    fingerprints = checkpoint_to_storage(
        compute_fingerprints(documents, spot_sigs).withColumns(key_columns),
        "fingerprints",
    )
    num_partitions = task_count(
        fingerprints.sparkSession,
        fingerprints.count(),
        fewest_rows=50_000,
        most_rows=500_000,
    )

    def checkpoint(df: DataFrame, label: str) -> DataFrame:
        return checkpoint_to_storage(df.repartition(num_partitions), label)

    non_empty_fingerprints = fingerprints.where(size("signatures") > 0)
    sets = checkpoint_to_storage(
        _distinct_signature_sets(non_empty_fingerprints), "sets"
    )
    postings = checkpoint(_build_postings(sets, spot_sigs), "postings")
    indexed_sets = checkpoint(
        sets.join(postings.select("set_no").distinct(), "set_no"), "posted"
    )

    initial_edges = _verified(_with_typical_member(postings), indexed_sets, spot_sigs)
    initial_components = find_connected_components(initial_edges, num_partitions)
    candidates = _cross_class_candidates(
        _with_root(postings, initial_components), spot_sigs.threshold, block_postings
    )
    edges = _verified(checkpoint(candidates, "strays"), indexed_sets, spot_sigs).union(
        initial_components
    )

    with_roots = _with_root(sets, find_connected_components(edges, num_partitions))
    with_class_ids = with_group_totals(
        with_roots.select("set_no", "root", "first"),
        ["root"],
        "set_no",
        class_id=F.min("first"),
    )
    classes = sets.join(with_class_ids, "set_no").select(
        "digest", "_occupied", "class_id"
    )
    matched = join_group_totals(
        non_empty_fingerprints.select("doc_id", *key_columns),
        classes,
        ["digest"],
        "row_no",
    )
    singletons = fingerprints.where(size("signatures") == 0).selectExpr(
        "doc_id", "doc_id AS class_id"
    )
    return singletons.unionByName(matched.select(singletons.columns))


def _distinct_signature_sets(fingerprints: DataFrame) -> DataFrame:
    """Deduplicate and number the fingerprints, keeping the smallest ``doc_id`` as ``first``."""
    first_value_aggs = {
        name: first(name) for name in ("length_partition", "signatures")
    }
    distinct_sets = compute_group_totals(
        fingerprints, ["digest"], "row_no", first=F.min("doc_id"), **first_value_aggs
    )
    # Sort so that the generated ids are deterministic across task retries.
    return distinct_sets.sortWithinPartitions("digest").withColumns(
        {"set_no": monotonically_increasing_id(), "size": size("signatures")}
    )


def _build_postings(sets: DataFrame, spot_sigs: SpotSigs) -> DataFrame:
    """Index each set's rare signatures by posting ``list``, with ``rank`` by descending frequency.

    The overlap of two sets is at most the rank of their rarest shared signature, so signatures
    with a rank below ``threshold * size`` do not need to be indexed.
    """
    entries = sets.select("set_no", explode("signatures").alias("signature"))
    counts = compute_group_totals(entries, ["signature"], "set_no", n=count("*"))
    shared_signatures = join_group_totals(
        entries, counts.where("n > 1"), ["signature"], "set_no"
    )
    sizes = sets.select("set_no", "length_partition", "size")
    rank = row_number().over(
        Window.partitionBy("set_no").orderBy(desc("n"), "signature")
    )
    list_keys = [
        xxhash64("signature", col("length_partition") + offset) for offset in (0, 1)
    ]
    return (
        shared_signatures.withColumn("rank", rank)
        .join(sizes, "set_no")
        .where(col("rank") >= col("size") * spot_sigs.threshold - _ROUNDING_TOLERANCE)
        .select("set_no", "size", "rank", explode(array(*list_keys)).alias("list"))
    )


def _with_typical_member(postings: DataFrame) -> DataFrame:
    """Pair each posting list's sets with its representative, the one with maximal rank / size."""
    representative = F.max(struct(col("rank") / col("size"), "set_no"))["set_no"]
    pairs = with_group_totals(postings, ["list"], "set_no", b=representative)
    return pairs.selectExpr("set_no AS a", "b").where("a != b").distinct()


def _cross_class_candidates(
    postings: DataFrame, threshold: float, block_postings: int
) -> DataFrame:
    """Return pairs with different roots that share a posting list and whose ranks allow a match."""
    list_stats = (
        compute_group_totals(postings, ["list", "root"], "set_no", n=count("*"))
        .groupBy("list")
        .agg(
            count("*").alias("classes"),
            F.max(struct("n", "root"))["root"].alias("largest"),
            ceil(F.sum("n") / block_postings).alias("blocks"),
            bit_or("_occupied").alias("_occupied"),
        )
    )
    multi_class_postings = join_group_totals(
        postings, list_stats.where("classes > 1"), ["list"], "set_no"
    )
    entry = struct("set_no", "root", "size", "rank")
    assigned_block = pmod(xxhash64("set_no"), col("blocks")).alias("block")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    members = multi_class_postings.select("list", assigned_block, entry.alias("x"))
    probes = multi_class_postings.where("root != largest").select(
        "list", all_blocks, entry.alias("y")
    )
    min_overlap = (col("x.size") + col("y.size")) * (
        threshold / (1 + threshold)
    ) - _ROUNDING_TOLERANCE
    return (
        members.join(probes, ["list", "block"])
        .where(
            (col("x.root") != col("y.root"))
            & (least("x.rank", "y.rank") >= min_overlap)
        )
        .selectExpr(
            "greatest(x.set_no, y.set_no) AS a", "least(x.set_no, y.set_no) AS b"
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, spot_sigs: SpotSigs) -> DataFrame:
    """Return matching ``(a, b)`` pairs. Sets in many pairs are joined in slices to limit skew."""
    enriched_pairs = pairs
    for side, other_side in (("a", "b"), ("b", "a")):
        signatures = sets.selectExpr(f"set_no AS {side}", f"signatures AS of_{side}")
        signature_lookup = compute_group_totals(pairs, [side], other_side).join(
            signatures, side
        )
        enriched_pairs = join_group_totals(
            enriched_pairs, signature_lookup, [side], other_side
        )
    return enriched_pairs.where(spot_sigs.matches(col("of_a"), col("of_b"))).select(
        "a", "b"
    )


def _with_root(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "set_no"), "set_no", "left")
    return joined.withColumn("root", coalesce("root", "set_no"))
