"""Helpers for running Arrow UDFs with bounded memory and checkpointing to shared storage."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from contextvars import ContextVar
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from brimline.llm.arrays import find_run_starts, split_by_weight, value_bytes
from brimline.session import scratch_folder
from brimline.sources.files import Folder

# Vectorized code needs about 20x its input size in working memory, so keep input slices small.
SLICE_BYTES = 1024 * 1024
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def checkpoint_to_storage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and read them back.

    Like a Spark checkpoint, this survives executor loss. Using Parquet also provides compression
    and column pruning for downstream steps.
    """
    spark = rows.sparkSession
    workspace = _workspace.get()
    path = (
        f"{workspace}/{label}-{uuid.uuid4().hex}"
        if workspace
        else scratch_folder(spark, label)
    )
    options = {"compression": "zstd", "parquet.block.size": str(16 * 1024 * 1024)}
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_checkpointed_steps(
    rows: DataFrame, steps: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Run named steps in order, passing each the checkpointed output of the previous step.

    A step's intermediate checkpoints are deleted when it finishes, and its output when the next
    step finishes. Only the final output remains, so storage does not grow with the number of steps.
    """

    def create_temp_folder(stack: ExitStack, label: str) -> str:
        folder = Folder(rows.sparkSession, scratch_folder(rows.sparkSession, label))
        return stack.enter_context(folder.created_for_block()).path

    with ExitStack() as output_stack:
        for step_number, (name, step) in enumerate(steps, start=1):
            with output_stack.pop_all() as step_stack:
                step_stack.callback(
                    _workspace.reset,
                    _workspace.set(create_temp_folder(step_stack, "work")),
                )
                rows = step(rows)
                _workspace.set(
                    create_temp_folder(output_stack, name)
                    if step_number < len(steps)
                    else None
                )
                rows = checkpoint_to_storage(rows, name)
    return rows


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``function`` in slices of about ``SLICE_BYTES``."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(slice_batches(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # An idle worker should not hold on to memory that the executor needs for other stages.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a stateless ``function`` to each slice using ``map_partitions``."""
    return map_partitions(rows, lambda slices: map(function, slices), schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group as one Arrow table. The caller must bound group sizes."""
    prepare_workers(rows.sparkSession)
    arrow_schema = _arrow_schema(schema)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.table(function(group), arrow_schema), schema
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES``. Oversized rows are never split."""
    for batch in batches:
        for row_range in split_by_weight(
            sum(map(value_bytes, batch.columns)), SLICE_BYTES
        ):
            yield batch[row_range]


def align_slices_to_groups(
    slices: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` at group boundaries. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in slices:
        last_group_start = int(find_run_starts(batch[key].to_numpy())[-1])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


@cache
def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size, once per session.

    The batch size is a session-wide setting, so a value already set by the caller is preserved.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 2 * SLICE_BYTES)
    package = __name__.partition(".")[0]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_python_sources(files(package), package):
            archive.writestr(name, source)
    target = Folder(spark, f"{scratch_folder(spark, package)}.zip")
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def _iter_python_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(schema))
