"""Queries over delivered CSV files and stored API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brimline.operators.frames import union_all
from brimline.operators.quality import FAILURE_REASON_COL
from brimline.plans.bronze import land_lines
from brimline.plans.transaction_store import load_delivery
from brimline.queries.network import OutletNetwork
from brimline.sources import delivery, responses
from brimline.sources.datasets import TRANSACTIONS
from brimline.sources.inputs import Inputs


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files as raw text, and return the union of the bronze tables."""
    network = OutletNetwork(spark, data_dir)
    lines = network.inputs.delivered_lines()
    bronze_tables = land_lines(lines, network.scratch_lake())
    return (
        union_all(bronze_tables.values())
        if bronze_tables
        else delivery.split_records(lines.limit(0))
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the transaction files into the declared schema, keeping malformed rows."""
    lines = delivery.filter_dataset_lines(
        Inputs(spark, data_dir).delivered_lines(), TRANSACTIONS
    )
    typed_df = delivery.cast_records(delivery.split_records(lines), TRANSACTIONS)
    return typed_df.select("file_name", "line_no", *TRANSACTIONS.columns, "malformed")


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns, extra columns and lines with the wrong field count."""
    return delivery.audit_headers(Inputs(spark, data_dir).delivered_lines())


def csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files, and return silver and quarantined rows keyed by file and line."""
    network = OutletNetwork(spark, data_dir)
    store = load_delivery(
        network.inputs.delivered_lines(), network.raw, network.scratch_folder()
    )
    return store.read().select(
        "file_name", "line_no", *TRANSACTIONS.columns, FAILURE_REASON_COL
    )


def poi_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per map element, from the earliest response that has its coordinates."""
    return responses.extract_map_elements(Inputs(spark, data_dir).read("poi_responses"))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily January weather for each grid cell, from its earliest valid response."""
    return responses.extract_daily_weather(
        Inputs(spark, data_dir).read("weather_responses")
    )
