"""Queries that run the silver stage and report on its results.

Each ``clean_`` query writes a silver and a quarantine table, then reads back their union: every
raw row after cleaning, with its failure reason (null for valid rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brimline.cleaning import audit
from brimline.operators.quality import FAILURE_REASON_COL, SOURCE_DATASET_COL
from brimline.plans.silver import reconcile_row_counts, build_silver, read_quarantine
from brimline.queries.network import OutletNetwork
from brimline.sources import datasets


def clean_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the outlet roster, fixing typos and imputing missing sizes."""
    return _build_clean_table(spark, data_dir, datasets.OUTLETS)


def clean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the outlet coordinates, correcting swapped latitudes and longitudes."""
    return _build_clean_table(spark, data_dir, datasets.COORDINATES)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the transactions, tagging each invalid row with the first of nine checks it fails."""
    return _build_clean_table(spark, data_dir, datasets.TRANSACTIONS)


def clean_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the distributors' monthly seasonality ratings."""
    return _build_clean_table(spark, data_dir, datasets.SEASONALITY)


def clean_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the holiday calendar and parse its dates."""
    return _build_clean_table(spark, data_dir, datasets.HOLIDAYS)


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all five datasets, and reconcile input and output row counts."""
    network = OutletNetwork(spark, data_dir)
    lake = network.scratch_lake()
    build_silver(network.raw, lake)
    return reconcile_row_counts(network.raw, lake)


def quarantine_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows of all five datasets after running the silver stage twice."""
    network = OutletNetwork(spark, data_dir)
    lake = network.scratch_lake()
    build_silver(network.raw, lake)
    build_silver(network.raw, lake)
    return read_quarantine(lake).select(
        SOURCE_DATASET_COL, "row_id", FAILURE_REASON_COL
    )


def dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, failed and passed row counts per dataset and data quality check."""
    return audit.summarize_check_results(OutletNetwork(spark, data_dir).raw)


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of the repairs applied to the outlet roster and coordinates."""
    return audit.build_repair_log(OutletNetwork(spark, data_dir).raw)


def returns_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarantined returns and zero-volume rows to clean volume by distributor and month."""
    recipe = OutletNetwork(spark, data_dir).raw.recipe(datasets.TRANSACTIONS)
    return audit.summarize_returns_by_month(recipe.checked())


def _build_clean_table(
    spark: SparkSession, data_dir: str, dataset: datasets.Dataset
) -> DataFrame:
    network = OutletNetwork(spark, data_dir)
    outputs = build_silver(network.raw, network.scratch_lake(), [dataset])
    return outputs[dataset].select("row_id", *dataset.columns, FAILURE_REASON_COL)
