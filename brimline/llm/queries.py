"""Queries that run each operator over a full table, replacing large outputs with checksums.

Queries that can be expressed in SQL have an equivalent DuckDB statement as a reference for tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from brimline.llm import bpe, pii
from brimline.llm.html_text import extract_main_text
from brimline.llm.jaccard_join import jaccard_join
from brimline.llm.packing import pack
from brimline.llm.runtime import text_or_empty
from brimline.llm.search import quantize, top_k
from brimline.llm.sharding import Sharding
from brimline.llm.simhash import hamming_components, compute_simhashes
from brimline.llm.spot_matching import find_matching_classes
from brimline.llm.token_files import TokenFiles
from brimline.llm.tokens import TokenizerFile
from brimline.llm.toxicity import REJECT_THRESHOLD, ToxicityModel
from brimline.session import scratch_folder
from brimline.sources.files import Folder, Journal


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the ``<table_name>.parquet`` file or directory from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\pZ]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 4], ' ') AS shingle
    FROM worded, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS places(i)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, min(other) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and match count (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join(read_table(spark, folder, "documents")).drop(
        "text_hash", "is_first"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack(read_table(spark, folder, "documents"), TokenizerFile.read())
    return with_piece_checksum(pieces).drop("ids")


def with_piece_checksum(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["doc_tokens", "sequence_id", "offset"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_cols, "score", "ids"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, folder, "labels").where(~is_held_out())
    )
    predicted = (col("score") >= REJECT_THRESHOLD).cast("int").alias("predicted")
    held_out = is_held_out().alias("held_out")
    return model.score(documents).select("doc_id", held_out, "score", predicted)


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for ``pii.EXACT_KINDS``."""
    documents = read_table(spark, folder, "documents")

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return pii.find_spans(documents).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.EXACT_KINDS
        ],
        sha2(serialize_spans(pii.EXACT_KINDS), 256).alias("base_sha256"),
        serialize_spans(pii.KINDS).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = TokenizerFile.read()
    encoded = bpe.encode(read_table(spark, folder, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of eight shards balanced by byte size."""
    documents = read_table(spark, folder, "documents")
    sharding = Sharding(Journal(Folder(spark, scratch_folder(spark, "slot-map"))))
    slot_map = sharding.rebalance(documents, shards=8)
    return sharding.assign(
        documents, slot_map, text_crc32=crc32(text_or_empty())
    ).selectExpr(
        *[
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ],
        *["int(NULL) AS grown_shard", "virtual_slot"],
    )


def fingerprint_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose spot signatures have a similarity of at least 0.8."""
    return find_matching_classes(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each document's location."""
    token_files = TokenFiles(Folder(spark, scratch_folder(spark, "token-files")))
    token_files.write(read_table(spark, folder, "documents"), TokenizerFile.read())
    checksum = crc32("ids").alias("ids_crc32")
    return token_files.documents().select("doc_id", "start", "n_tokens", checksum)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_dot_product(q.vector, d.vector)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id != d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five inner-product neighbours of each embedding whose id is a multiple of 50."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    components = hamming_components(
        compute_simhashes(read_table(spark, folder, "documents"))
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
