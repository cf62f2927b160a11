"""Store a tokenized corpus as files of directly addressable codes, in ascending ``doc_id`` order.

Each task writes one id range to one file, holding only one segment in memory at a time. A manifest
table lists the segments and their offsets in the global token stream. Every task attempt writes to
a unique file name and only committed attempts reach the manifest, so orphaned files from a lost
executor are never read. Tasks access the folder through ``pyarrow.fs``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from brimline.llm.arrays import to_binary_array
from brimline.llm.dac import Segment, encode_segment
from brimline.llm.grouping import with_exclusive_prefix_sum
from brimline.llm.runtime import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_slices,
    checkpoint_to_storage,
)
from brimline.llm.tokens import END_OF_DOCUMENT, TokenizerFile, encode_with_end_token
from brimline.sources.files import Folder

_SLICES_PER_SEGMENT = 4
_MANIFEST_FILES = 8
# Positions are matched to segments by an equi-join on buckets of this many tokens.
_POSITION_BUCKET_SIZE = 1 << 20
_SEGMENT_SCHEMA = "part int, file string, byte_offset long, n_bytes long, n_documents long, n_tokens long"


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a tokenized corpus stored in a folder."""

    folder: Folder

    def write(
        self,
        documents: DataFrame,
        tokenizer: TokenizerFile,
        end_id: int = END_OF_DOCUMENT,
    ) -> None:
        """Write the token ids of each full text, followed by ``end_id``.

        A null or empty text is stored as just ``end_id``. Rows with duplicate ids are all stored,
        ordered by text hash, and null ids sort first. Documents are never split across segments.
        Other columns are ignored, and empty input produces an empty manifest. Raises an error if
        the folder already contains a corpus or cannot be opened by tasks.
        """
        resolve_filesystem(self.folder.uri())
        if (self.folder / "manifest").exists():
            raise FileExistsError(f"{self.folder.path} already holds token files")
        sort_keys = [col("doc_id"), xxhash64("text")]
        sorted_documents = (
            select_id_and_text(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        segments = map_partitions(
            sorted_documents,
            partial(
                _write_range, uri=self.folder.uri(), tokenizer=tokenizer, end_id=end_id
            ),
            _SEGMENT_SCHEMA,
        )
        # Each row describes megabytes of tokens, so a few manifest files suffice for any corpus.
        # Rows with the same part are shuffled together, so they all come from one task attempt.
        committed_segments = checkpoint_to_storage(
            segments.repartition(col("part") % _MANIFEST_FILES), "segments"
        )
        manifest = with_exclusive_prefix_sum(
            committed_segments, "part", "byte_offset", "n_tokens", "start"
        )
        manifest.repartition(_MANIFEST_FILES).write.parquet(
            (self.folder / "manifest").path
        )

    def manifest(self) -> DataFrame:
        """Return each segment's file, byte range, document and token counts, and token offset."""
        return self.folder.spark.read.parquet((self.folder / "manifest").path)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, token offset ``start``, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """
        manifest = self.manifest()
        num_partitions = (manifest.agg(F.max("part")).first()[0] or 0) + 1
        return map_partitions(
            manifest.select("file", "byte_offset", "start").repartition(
                num_partitions, "start"
            ),
            partial(_read_segments, uri=self.folder.uri()),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, dropping any out of range."""
        last_position = col("start") + col("n_tokens") - 1
        buckets = sequence(
            floor(col("start") / _POSITION_BUCKET_SIZE),
            floor(last_position / _POSITION_BUCKET_SIZE),
        )
        segments = self.manifest().withColumn("stretch", explode(buckets))
        segment_positions = (
            positions.select(col("position").cast("long"))
            .distinct()
            .withColumn("stretch", floor(col("position") / _POSITION_BUCKET_SIZE))
            .join(segments, "stretch")
            .where(col("position").between(col("start"), last_position))
            .select("file", "byte_offset", "start", "position")
            .sortWithinPartitions("position")
        )
        look_up = partial(_look_up_tokens, uri=self.folder.uri())
        return map_slices(segment_positions, look_up, "position long, token_id long")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. PyArrow expects s3, not s3a or s3n."""
    try:
        return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"Token files need a folder that PyArrow can open, not {uri}"
        ) from error


def _write_range(
    slices: Iterator[pa.RecordBatch], uri: str, tokenizer: TokenizerFile, end_id: int
) -> Iterator[Columns]:
    """Write a range of documents to one file and yield its segment metadata after closing it."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
    filesystem, folder = resolve_filesystem(uri)
    manifest_rows, file = [], None
    with ExitStack() as stack:
        for batches in iter(lambda: list(islice(slices, _SLICES_PER_SEGMENT)), []):
            if file is None:
                filesystem.create_dir(folder)
                file = stack.enter_context(
                    filesystem.open_output_stream(f"{folder}/{file_name}")
                )
            doc_ids = pa.concat_arrays([batch["doc_id"] for batch in batches])
            ids, offsets = zip(
                *[
                    encode_with_end_token(batch["text"], tokenizer, end_id)
                    for batch in batches
                ]
            )
            lengths = np.concatenate(
                [np.diff(batch_offsets) for batch_offsets in offsets]
            )
            segment_bytes = encode_segment(doc_ids, np.concatenate(ids), lengths)
            manifest_rows.append(
                (
                    partition_id,
                    file_name,
                    file.tell(),
                    len(segment_bytes),
                    len(doc_ids),
                    lengths.sum(),
                )
            )
            file.write(segment_bytes)
    if manifest_rows:
        column_names = (
            "part",
            "file",
            "byte_offset",
            "n_bytes",
            "n_documents",
            "n_tokens",
        )
        yield dict(zip(column_names, zip(*manifest_rows)))


@contextmanager
def _open_segment(uri: str, name: str, byte_offset: int) -> Iterator[Segment]:
    filesystem, folder = resolve_filesystem(uri)
    with filesystem.open_input_file(f"{folder}/{name}") as file:
        yield Segment(lambda offset, size: file.read_at(size, byte_offset + offset))


def _read_segments(slices: Iterator[pa.RecordBatch], uri: str) -> Iterator[Columns]:
    for entry in (entry for batch in slices for entry in batch.to_pylist()):
        with _open_segment(uri, entry["file"], entry["byte_offset"]) as segment:
            doc_ids, offsets = segment.documents()
            yield {
                "doc_id": doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(segment.ids(), offsets),
            }


def _look_up_tokens(batch: pa.RecordBatch, uri: str) -> Columns:
    token_ids = []
    for segment_location, rows in groupby(
        batch.to_pylist(), lambda row: (row["file"], row["byte_offset"])
    ):
        with _open_segment(uri, *segment_location) as segment:
            token_ids += [segment[row["position"] - row["start"]] for row in rows]
    return {"position": batch["position"], "token_id": token_ids}
