"""Bronze stage: ingest the raw inputs unchanged so downstream stages can be rerun."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, from_json, lit

from brimline.operators.frames import empty_frame, literal_row
from brimline.session import run_concurrently
from brimline.sources import delivery
from brimline.sources.datasets import (
    DATASETS,
    OUTLETS,
    TABLE_SCHEMAS,
    TRANSACTIONS,
    Dataset,
)
from brimline.sources.files import Folder, MissingTable
from brimline.sources.inputs import Inputs
from brimline.sources.lake import DISTRIBUTORS, Lake, bronze_path

log = logging.getLogger(__name__)

_REQUIRED_DATASETS = (OUTLETS, TRANSACTIONS)


def validate_required_inputs(inputs: Inputs) -> None:
    """Raise ``MissingTable`` unless both outlets and transactions exist as tables or files."""
    missing = {
        dataset for dataset in _REQUIRED_DATASETS if not inputs.has(dataset.table)
    }
    if missing:
        missing -= delivery.find_delivered_datasets(Folder(inputs.spark, inputs.path))
    if missing:
        names = " or ".join(sorted(dataset.table for dataset in missing))
        raise MissingTable(
            f"{inputs.path} holds no {names}; the lake is left as it was"
        )


def land_inputs(inputs: Inputs, lake: Lake) -> None:
    """Ingest the five datasets and the distributor table used to validate later deliveries."""
    validate_required_inputs(inputs)
    distributor_map = from_json(
        lit(json.dumps(inputs.distributors())), "map<string, string>"
    )
    distributors = literal_row(lake.spark, listed=distributor_map).select(
        explode("listed")
    )
    with lake.change() as txn:
        txn.write(DISTRIBUTORS, distributors.toDF("distributor_id", "province"))
        _write_all(read_delivered_tables(inputs), txn)


def land_lines(lines: DataFrame, lake: Lake) -> dict[Dataset, DataFrame]:
    """Ingest delivered lines as text records and return a table for each dataset that has files."""
    return _write_all(_parse_records(lines, DATASETS), lake)


def read_delivered_tables(
    inputs: Inputs, datasets: Sequence[Dataset] = DATASETS
) -> dict[Dataset, DataFrame]:
    """Read each dataset's table, falling back to CSV text records. Omit datasets with neither."""
    tables = {d: inputs.read(d.table) for d in datasets if inputs.has(d.table)}
    if csv_datasets := [dataset for dataset in datasets if dataset not in tables]:
        tables |= _parse_records(
            delivery.read_lines(Folder(inputs.spark, inputs.path)), csv_datasets
        )
    return tables


def read_bronze(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a bronze dataset with its declared types, whether it came from a table or files.

    Outlets and transactions are required. Any other missing dataset yields an empty DataFrame.
    """
    if not lake.has(bronze_path(dataset)) and dataset not in _REQUIRED_DATASETS:
        return empty_frame(lake.spark, dataset.table_schema)
    return cast_to_schema(lake.read(bronze_path(dataset)), dataset)


def cast_to_schema(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast text records to the dataset's schema. Table inputs are already typed and pass through."""
    if "field_values" not in raw_df.columns:
        return raw_df
    return delivery.cast_records(raw_df, dataset).select(
        "file_name", "line_no", *dataset.columns
    )


def read_distributors(lake: Lake) -> dict[str, str]:
    """Collect the distributor-to-province mapping. Its size was checked during ingestion."""
    return dict(lake.read(DISTRIBUTORS, TABLE_SCHEMAS["distributors"]).collect())


def _parse_records(
    lines: DataFrame, datasets: Sequence[Dataset]
) -> dict[Dataset, DataFrame]:
    dataset_col = delivery.dataset_from_file_name()
    matched_lines = lines.where(
        dataset_col.isin([dataset.name for dataset in datasets])
    )
    delivered_names = {
        name for (name,) in matched_lines.select(dataset_col).distinct().collect()
    }
    records = delivery.split_records(matched_lines)
    return {
        d: delivery.filter_dataset_lines(records, d)
        for d in datasets
        if d.name in delivered_names
    }


def _write_all(
    tables: Mapping[Dataset, DataFrame], lake: Lake
) -> dict[Dataset, DataFrame]:
    def write_dataset(dataset: Dataset) -> DataFrame:
        bronze_df = lake.write(bronze_path(dataset), tables[dataset])
        log.info(
            "Landed %s: %d bytes", dataset.name, lake.size_bytes(bronze_path(dataset))
        )
        return bronze_df

    for dataset in (dataset for dataset in DATASETS if dataset not in tables):
        log.warning("No files were delivered for %s; skipping it", dataset.name)
        if lake.has(bronze_path(dataset)):
            lake.write(bronze_path(dataset), lake.read(bronze_path(dataset)).limit(0))
    return dict(
        zip(
            tables,
            run_concurrently(lake.spark, *[partial(write_dataset, d) for d in tables]),
        )
    )
