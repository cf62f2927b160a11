"""CSV ingestion that preserves the source file and line number of every value.

Spark's CSV reader maps columns by position, has no line numbers and hides ragged lines, while
delivered files may reorder, rename or add columns. They are therefore read in three steps:

* lines: ``file_name``, ``line_no``, ``line_text``, from a folder or a stored table;
* records: each data line's ``field_values`` with its file's ``header``, all as strings;
* typed rows: the dataset's declared columns, resolved by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    substr,
    substring_index,
    url_decode,
    when,
)

from brimline.functions.categories import encode
from brimline.functions.numbers import parse_double, parse_int
from brimline.functions.text import csv_fields
from brimline.operators.frames import evaluate_once, materialize
from brimline.operators.lookup import Lookup
from brimline.sources.datasets import DATASETS, Dataset
from brimline.sources.files import Folder

# Null placeholders written by export tools.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
]
CSV_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_PARSERS = {"string": lambda text: text, "int": parse_int, "double": parse_double}


def read_lines(folder: Folder) -> DataFrame:
    """Read all CSV files under ``folder`` as numbered lines.

    A file belongs to a dataset if it is in a subfolder of that name, or if it is at the top level
    and its name starts with the dataset or table name.
    """
    text_df = folder.spark.read.options(**CSV_READ_OPTIONS).text(folder.path)
    return number_lines(with_file_metadata(text_df), _file_name(folder))


def find_delivered_datasets(folder: Folder) -> set[Dataset]:
    """Return the datasets that ``read_lines`` would find lines for, without opening any files."""
    if not folder.exists():
        return set()
    files = (
        folder.spark.read.format("binaryFile")
        .options(**CSV_READ_OPTIONS)
        .load(folder.path)
    )
    paths = files.where("length > 0").select(col("_metadata.file_path").alias("path"))
    names_df = paths.withColumn("file_name", _file_name(folder)).select(
        dataset_from_file_name()
    )
    known_df = names_df.toDF("name").where(col("name").isin([d.name for d in DATASETS]))
    names = {name for (name,) in known_df.distinct().collect()}
    return {dataset for dataset in DATASETS if dataset.name in names}


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each line of a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def relative_path(folder: Folder) -> Column:
    """Return the URL-decoded ``path`` from ``with_file_metadata``, relative to ``folder``."""
    path = regexp_replace("path", r"^[^:/]+:(//[^/]*)?", "")
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return substr(decoded, lit(len(folder.absolute().rstrip("/")) + 2))


def number_lines(df: DataFrame, file_name: Column) -> DataFrame:
    """Number the lines from ``with_file_metadata`` per file, starting at 1, without shuffling them.

    Large files are scanned in blocks by multiple tasks. The running total of per-block line counts
    gives each block's starting line. Block boundaries depend on the current cluster size, so counts
    and lines both come from the same materialized scan. Fails if two paths map to the same
    ``file_name``.
    """
    lines = materialize(df.withColumn("scan_no", monotonically_increasing_id()))
    offset = F.sum("size").over(Window.partitionBy("file_name").orderBy("block")) - col(
        "size"
    )
    is_first_path = col("path") == F.min("path").over(Window.partitionBy("file_name"))
    name_error = raise_error(concat(lit("Two delivered files are named "), "file_name"))
    blocks = (
        lines.groupBy("path", "block")
        .agg(count("*").alias("size"), F.min("scan_no").alias("first"))
        .withColumn("file_name", file_name)
        .withColumn(
            "shift", when(is_first_path, offset - col("first")).otherwise(name_error)
        )
    )
    missing_block_error = raise_error(
        concat(lit("A block was not counted in "), "path")
    )
    line_no = col("scan_no") + coalesce("shift", missing_block_error) + 1
    joined_df = Lookup.of(blocks, "path", "block").join(lines)
    return joined_df.select("file_name", line_no.alias("line_no"), "line_text")


def dataset_from_file_name() -> Column:
    """Return the first path segment of ``file_name``, or null if it contains no slash."""
    return when(col("file_name").contains("/"), substring_index("file_name", "/", 1))


def filter_dataset_lines(lines: DataFrame, dataset: Dataset) -> DataFrame:
    return lines.where(col("file_name").startswith(f"{dataset.name}/"))


def split_records(lines: DataFrame) -> DataFrame:
    """Split each data line into raw field values and attach its file's header."""
    headers = lines.where("line_no = 1").select(
        "file_name", _parse_header().alias("header")
    )
    data_lines = lines.where(_is_data_line())
    return (
        Lookup.of(headers, "file_name")
        .join(data_lines)
        .select(
            "file_name",
            "line_no",
            dataset_from_file_name().alias("dataset"),
            "header",
            csv_fields(col("line_text")).alias("field_values"),
        )
    )


def cast_records(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add typed columns and a ``malformed`` flag. Missing or unparseable values become null."""
    raw_cols = {}
    for field in dataset.fields:
        text = get(
            "field_values", array_position("header", field.header).cast("int") - 1
        )
        raw_cols[field.name] = when(~text.isin(MISSING_TOKENS), text)
    typed_cols = {
        field.name: _PARSERS[field.type](col(field.name)) for field in dataset.fields
    }
    is_malformed = ~array_size("header").eqNullSafe(array_size("field_values"))
    return evaluate_once(df.withColumns(raw_cols), typed_cols).withColumn(
        "malformed", is_malformed
    )


def audit_headers(lines: DataFrame) -> DataFrame:
    """Validate each file of a known dataset against the expected columns before loading."""
    known_df = lines.where(
        dataset_from_file_name().isin([dataset.name for dataset in DATASETS])
    )
    counts = known_df.groupBy(
        "file_name",
        when(col("line_no") == 1, _parse_header()).alias("header"),
        when(_is_data_line(), size(csv_fields(col("line_text")))).alias("width"),
    ).count()
    header = F.max("header").over(Window.partitionBy("file_name"))
    counts = counts.withColumn(
        "header", coalesce(header, array().cast("array<string>"))
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    headers = {d.name: lit([field.header for field in d.fields]) for d in DATASETS}
    expected_cols = encode(dataset_from_file_name(), headers, default=None)
    missing_cols = array_except(expected_cols, "header")
    return (
        counts.groupBy("file_name", "header")
        .agg(
            dataset_from_file_name().alias("dataset"),
            sort_array(missing_cols).alias("missing_columns"),
            sort_array(array_except("header", expected_cols)).alias("extra_columns"),
            count_lines_if(col("width").isNotNull()).alias("data_lines"),
            count_lines_if(col("width") != size("header")).alias("ragged_lines"),
            (size(missing_cols) == 0).alias("loadable"),
        )
        .drop("header")
    )


def _file_name(folder: Folder) -> Column:
    rel_path = relative_path(folder)
    dataset_prefixes = [
        when(rel_path.rlike(f"^({dataset.name}|{dataset.table})[^/]*$"), dataset.name)
        for dataset in DATASETS
    ]
    return concat_ws("/", coalesce(*dataset_prefixes), rel_path)


def _parse_header() -> Column:
    return csv_fields(regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", ""))


def _is_data_line() -> Column:
    return (col("line_no") > 1) & (col("line_text") != "")
