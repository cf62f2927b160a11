"""Turn raw documents into packed training sequences, removing toxicity, near duplicates and PII.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All but the last return exactly the columns of ``docs``, regardless of their names. Every stage
handles texts of any length without truncation and returns empty output for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, struct, when

from brimline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from brimline.llm.packing import pack
from brimline.llm.pii import redact
from brimline.llm.queries import is_held_out, read_table, with_piece_checksum
from brimline.llm.runtime import run_checkpointed_steps
from brimline.llm.tokens import TokenizerFile
from brimline.llm.toxicity import ToxicityModel


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it predicts as toxic.

    Null text is scored as empty, rows with a null id are unlabelled, and identical texts get the
    same prediction. Drops nothing if no labels are toxic, and raises if all of them are.
    """
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    return ToxicityModel.fit(docs, train_labels).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and ties are broken by text hash. Identical rows are deduplicated. Texts
    that are null or contain no words never match another text and are kept.
    """
    return drop_near_duplicates(docs, jaccard_join(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null and empty texts are unchanged.

    An integer ``n_chars`` that matches the original text length is updated to the redacted length.
    Otherwise it is left unchanged.
    """
    redacted_df = redact(docs.select(struct("*").alias("row"), "text"))
    row = col("row").withField("text", col("text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        n_chars = col("row.n_chars")
        new_n_chars = when(n_chars == length("row.text"), length("text")).otherwise(
            n_chars
        )
        row = row.withField("n_chars", new_n_chars)
    return redacted_df.select(inline(array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per sequence segment, with token ids and checksum.

    Null or empty text yields only the end-of-document token, and long texts span multiple
    sequences. Duplicate rows and rows with a null id are all packed, with ordering ties broken by
    token ids.
    """
    return with_piece_checksum(pack(docs, TokenizerFile.read()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet for the next stage."""
    steps = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_checkpointed_steps(read_table(spark, sf_dir, "documents"), steps)
