"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """ids size score label features start length shard spans signatures text_hash class_id
    document row_key kept position virtual_slot digest probability raw _slice block bucket count
    root runs collapsed form head component_id""".split()

_SYLLABLES = "ka lo mi ne su ta ri ven dor pel ish um".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text in which about a third of the words are English function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.33
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "It's ΟΔΟΣ İstanbul, é ǰ J̌ 漢字 😀 next\x1cline\x00 12345 aaaaaaa"),
    (6, "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|>"),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (8, generate_text(8, 30)),
    (8, generate_text(9, 30)),
    (None, generate_text(10, 30)),
    (None, None),
    (-(2**62), "x" * 20_000),
    (2**62, generate_text(11, 60_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition documents DataFrame, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def unpack_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def run_sql(statement: str, sf_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in ``sf_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sf_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
