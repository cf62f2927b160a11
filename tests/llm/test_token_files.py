import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from brimline.llm import queries
from brimline.llm.dac import Segment, encode_segment
from brimline.llm.token_files import TokenFiles, resolve_filesystem
from tests.llm.corpus import EDGE_CASE_ROWS, documents, unpack_ids, generate_text
from tests.support import collect_by_key, data_dir, settings


@pytest.mark.parametrize("symbols", [1, 256, 257, 5000, 70_000])
def test_random_token_access_reads_few_bytes(symbols):
    rng = np.random.default_rng(symbols)
    ids = (
        rng.permutation(
            np.concatenate([np.arange(symbols), rng.zipf(1.3, 3001) % symbols])
        )
        * 3
    )
    content = encode_segment(pa.array([7, None]), ids, np.array([1, len(ids) - 1]))
    read_sizes = []

    def read(offset, size):
        read_sizes.append(size)
        return content[offset : offset + size]

    segment = Segment(read)
    assert np.array_equal(segment.ids(), ids)
    assert segment.documents()[0].to_pylist() == [7, None]
    for position in [
        0,
        511,
        512,
        len(ids) - 1,
        *rng.integers(0, len(ids), 300).tolist(),
    ]:
        read_sizes.clear()
        assert segment[position] == ids[position]
        assert sum(read_sizes) < 300
    with pytest.raises(IndexError):
        segment[len(ids)]


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, folder, tokenizer, closed_ids
):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, generate_text(n, 50)) for n in range(100)]]
    files = TokenFiles(folder / "token files")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        files.write(documents(spark, rows), tokenizer)
    assert files.manifest().select("file").distinct().count() > 3
    # Simulate a partial file left by a task whose executor was lost.
    Path(files.folder.path, "tokens-000000-lost.dac").write_bytes(b"DAC1 cut short")

    actual = files.documents().orderBy("start").collect()
    assert Counter(
        (r["doc_id"], tuple(unpack_ids(r["ids"]))) for r in actual
    ) == Counter((doc_id, tuple(closed_ids(text))) for doc_id, text in rows)
    assert [r["doc_id"] for r in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert [r["start"] for r in actual] == [
        0,
        *accumulate(r["n_tokens"] for r in actual[:-1]),
    ]

    token_stream = [token for row in actual for token in unpack_ids(row["ids"])]
    positions_df = spark.range(-97, len(token_stream) + 200, 97).toDF("position")
    expected = {
        position: token_stream[position] for position in range(0, len(token_stream), 97)
    }
    assert (
        collect_by_key(files.tokens_at(positions_df), "position", "token_id")
        == expected
    )
    with pytest.raises(FileExistsError):
        files.write(documents(spark, rows), tokenizer)


def test_empty_table(spark, folder, tokenizer):
    files = TokenFiles(folder)
    files.write(documents(spark, []), tokenizer)
    assert files.documents().count() == 0


def test_query_checksums(spark, closed_ids):
    folder = data_dir("sf0.001")
    start = 0
    expected = []
    for row in (
        queries.read_table(spark, folder, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array(closed_ids(row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, folder).collect()))
        == expected
    )


def test_resolves_s3a_uris_and_rejects_unsupported_schemes():
    with patch("brimline.llm.token_files.FileSystem") as mock_filesystem:
        resolve_filesystem("s3a://bucket/tokens")
    mock_filesystem.from_uri.assert_called_once_with("s3://bucket/tokens")
    with pytest.raises(ValueError, match="PyArrow can open"):
        resolve_filesystem("ftp://host/tokens")
