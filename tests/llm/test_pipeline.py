"""Tests for the corpus pipeline. All toxic text and PII here is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    unpack_ids,
    generate_text,
)

CLEAN = [(n, generate_text(n, 120)) for n in range(100, 200)]
TOXIC = [
    (n, f"{generate_text(n, 60)} you stupid idiot {generate_text(-n, 60)}")
    for n in range(200, 240)
]
DUPLICATES = [(300, CLEAN[0][1]), (301, replace_random_words(CLEAN[1][1], 1, 1))]
PII_ROW = (400, f"{generate_text(400, 50)} jo@example.org")
REDACTED_ROW = (400, f"{generate_text(400, 50)} [EMAIL]")


@pytest.mark.parametrize(
    "rows, survivors",
    [
        (
            [*EDGE_CASE_ROWS, *CLEAN, *TOXIC, *DUPLICATES, PII_ROW],
            [*set(EDGE_CASE_ROWS), *CLEAN, REDACTED_ROW],
        ),
        ([], []),
    ],
    ids=["odd", "empty"],
)
def test_pipeline_applies_every_stage(spark, tmp_path, closed_ids, rows, survivors):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = {
        "doc_id": range(110, 230),
        "toxic": [int(n >= 200) for n in range(110, 230)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    actual = Counter(
        (piece["doc_id"], *entry)
        for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
        for entry in enumerate(unpack_ids(piece["ids"]), piece["start"])
    )
    assert actual == Counter(
        (n, *e) for n, text in survivors for e in enumerate(closed_ids(text))
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("toxicity", EDGE_CASE_ROWS),
        ("near_duplicates", set(EDGE_CASE_ROWS)),
        ("personal_data", EDGE_CASE_ROWS),
    ],
)
def test_single_stage_preserves_edge_case_rows_and_schema(spark, tmp_path, stage, kept):
    pq.write_table(
        pa.table({"doc_id": [7, 8], "toxic": [0, None]}), tmp_path / "labels.parquet"
    )
    df = documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "int(NULL) AS `a.b`", "1 AS row"
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, df, str(tmp_path))
    assert result_df.dtypes == df.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == Counter(kept)


@pytest.mark.parametrize(
    ("stated", "expected"),
    [
        ("bigint(length(text))", len(REDACTED_ROW[1])),
        ("7", 7),
        ("'many'", "many"),
        ("int(NULL)", None),
    ],
)
def test_redaction_updates_n_chars_only_if_it_matched_text_length(
    spark, stated, expected
):
    df = documents(spark, [PII_ROW]).withColumn("n_chars", expr(stated))
    result_df = corpus_pipeline.redact_personal_data(spark, df, "")
    assert result_df.dtypes == df.dtypes
    assert result_df.select("text", "n_chars").collect() == [
        (REDACTED_ROW[1], expected)
    ]
