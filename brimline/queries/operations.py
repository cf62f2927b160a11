"""Queries that run the operational jobs end to end and return their stored output.

The incremental queries process the history as a series of loads, split by ``received_at``.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, zeroifnull

from brimline.enrichment.density import DENSITY_RADII_KM
from brimline.estimation.ensemble import (
    ESTIMATE_COLUMNS,
    PREDICTION_COLUMN,
    Learned,
    RuleBased,
)
from brimline.estimation.rules import P95_VOLUME_COLUMN
from brimline.features.history import HISTORY_COLUMNS
from brimline.operators.frames import materialize, union_all
from brimline.operators.quality import FAILURE_REASON_COL
from brimline.plans.incremental import (
    DensityTable,
    FeatureTable,
    MonthlyTable,
    change_type,
)
from brimline.plans.partitioning import bucket_count
from brimline.plans.releases import ReleaseStore
from brimline.plans.run import Run
from brimline.plans.transaction_store import TransactionStore
from brimline.plans.update import merge_delivery
from brimline.queries.network import OutletNetwork
from brimline.sources.datasets import COORDINATES, OUTLETS, TRANSACTIONS
from brimline.sources.inputs import Inputs
from brimline.sources.lake import ANALYSIS, MODEL_READY, POI_COUNTS, PREDICTIONS


class _SimulatedFailure(Exception):
    """Raised to deliberately interrupt a run."""


def raw_to_predictions(
    spark: SparkSession, data_dir: str, *, ensemble: Learned = Learned()
) -> DataFrame:
    """Run all six stages and return the exported predictions, even if the release gate fails."""
    network = OutletNetwork(spark, data_dir)
    run = Run(network.inputs, network.scratch_lake(), ensemble)
    run.execute()
    return run.lake.read_csv(PREDICTIONS).select(
        "outlet_id", col(PREDICTION_COLUMN).cast("double")
    )


def resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the external stage, resume the run and return each stage's status."""
    network = OutletNetwork(spark, data_dir)
    run = Run(network.inputs, network.scratch_lake(), RuleBased())

    def fail_after_poi_counts(table: str) -> None:
        if table == POI_COUNTS:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        replace(run, lake=replace(run.lake, on_written=fail_after_poi_counts)).execute()
    run.execute()
    return run.status()


def monthly_rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three loads into the monthly table, replaying the last to exercise idempotency."""
    network = OutletNetwork(spark, data_dir)
    table = MonthlyTable(network.scratch_folder())
    loads = _split_into_loads(
        network.raw.read(TRANSACTIONS), _month_start(2025, 7), _month_start(2026, 1)
    )
    for load_id in (1, 2, 3, 3):
        table.merge(network.raw.recipe(TRANSACTIONS, loads[load_id]).checked(), load_id)
    return table.read()


def feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's stored purchase features and change type after a second load."""
    network = OutletNetwork(spark, data_dir)
    table = FeatureTable(
        network.scratch_folder(), bucket_count(network.raw.outlet_ids.table)
    )
    for load_id, load_df in _split_into_loads(
        network.raw.read(TRANSACTIONS), _month_start(2025, 10)
    ).items():
        table.refresh(network.raw.recipe(TRANSACTIONS, load_df).checked(), load_id)
    return table.read().select(
        "outlet_id", change_type(2), "distributor_id", *HISTORY_COLUMNS
    )


def neighbor_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored neighbour counts after upserting coordinates received from 2025 onward."""
    network = OutletNetwork(spark, data_dir)
    located_df = materialize(
        network.clean(COORDINATES).dropna(subset=["latitude", "longitude"])
    )
    table = DensityTable(network.scratch_folder(), bucket_count(located_df))
    for load_id, load_df in _split_into_loads(
        located_df, _month_start(2025, 1)
    ).items():
        table.add(load_df, load_id)
    return table.read().select("outlet_id", change_type(2), *DENSITY_RADII_KM)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean data received before 2025, then replay unknown-outlet rows against the current roster."""
    network = OutletNetwork(spark, data_dir)
    store = TransactionStore(network.scratch_folder())
    snapshot = network.raw.as_of(_month_start(2025, 1))
    store.add(snapshot.recipe(TRANSACTIONS).checked(), batch=1)
    replayed = store.replay_unknown_outlets(network.raw)
    return replayed.select(
        "row_id",
        "outlet_id",
        col(FAILURE_REASON_COL).isNull().alias("released"),
        FAILURE_REASON_COL,
    )


def release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the October 2025 and current releases and compare their predictions per outlet."""
    network = OutletNetwork(spark, data_dir)
    releases = ReleaseStore(network.scratch_folder())
    received_times = union_all(
        network.raw.read(d).select("received_at") for d in (OUTLETS, TRANSACTIONS)
    )
    max_epoch_seconds = received_times.select(
        zeroifnull(unix_seconds(F.max("received_at")))
    ).first()[0]
    previous = _month_start(2025, 10)
    current = datetime.fromtimestamp(max_epoch_seconds + 1, UTC)
    for cutoff in (previous, current, current):
        releases.build(network.raw, cutoff)
    return releases.compare(previous, current)


def incremental_release(
    spark: SparkSession, data_dir: str, *, ensemble: Learned = Learned()
) -> DataFrame:
    """Run on data received before October 2025, then merge the rest twice without retraining."""
    lake = OutletNetwork(spark, data_dir).scratch_lake()
    cutoff = _month_start(2025, 10)
    Run(Inputs(spark, data_dir, before=cutoff), lake, ensemble).execute()
    baseline_df = lake.read(ANALYSIS).selectExpr(
        "outlet_id", "ml_prediction AS previous_prediction"
    )
    baseline_df = materialize(baseline_df.withColumn("is_new", lit(False)))
    for _ in range(2):
        merge_delivery(Inputs(spark, data_dir, since=cutoff), lake)

    updated_df = lake.read(MODEL_READY).join(lake.read(ANALYSIS), "outlet_id")
    return (
        updated_df.join(baseline_df, "outlet_id", "left")
        .fillna({"is_new": True})
        .select(
            *["outlet_id", "is_new", col(P95_VOLUME_COLUMN).alias("p95")],
            *[
                "poi_total",
                "pop_outlets_2km",
                "pop_nearest_outlet_km",
                "is_constrained",
            ],
            *[
                "peer_cluster",
                "previous_prediction",
                "ml_prediction",
                *ESTIMATE_COLUMNS,
            ],
        )
    )


def _month_start(year: int, month: int) -> datetime:
    return datetime(year, month, 1, tzinfo=UTC)


def _split_into_loads(rows: DataFrame, *cutoffs: datetime) -> dict[int, DataFrame]:
    """Split rows into loads at the given ``received_at`` cutoffs, keyed by 1-based load id."""
    loads = {}
    for load_id, cutoff in enumerate(cutoffs, start=1):
        loads[load_id] = rows.where(col("received_at") < cutoff)
        rows = rows.where(col("received_at") >= cutoff)
    return loads | {len(cutoffs) + 1: rows}
