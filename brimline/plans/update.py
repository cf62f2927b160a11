"""Incrementally merges a new delivery into every layer of a completed run, without retraining.

The purchase history is by far the largest table, so it is only appended to, and features are
recomputed only for affected outlets, from stored monthly totals. Tables with one row per outlet
are fully rebuilt, because one new outlet can change a mode, a median or a nearest neighbour.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from brimline.cleaning.raw_data import RawData
from brimline.cleaning.recipes import get_file_order_columns, located
from brimline.enrichment.poi import POI_COLUMNS, count_nearby
from brimline.features.history import (
    HISTORY_COLUMNS,
    distributor_totals,
    purchase_features,
)
from brimline.operators.frames import materialize, union_all
from brimline.operators.lookup import Lookup
from brimline.operators.quality import Checked
from brimline.plans import bronze, external, gold, model, silver
from brimline.plans.run import require_finished_run
from brimline.reports.gate import enforce_gate
from brimline.session import run_concurrently
from brimline.sources import lake as tables
from brimline.sources.datasets import COORDINATES, OUTLETS, TRANSACTIONS, Dataset
from brimline.sources.inputs import Inputs
from brimline.sources.lake import LakeTransaction, Lake

log = logging.getLogger(__name__)

INCREMENTAL_DATASETS = (OUTLETS, COORDINATES, TRANSACTIONS)
_FUNNEL_COUNT_COLUMNS = ("rows_in", "rows_failed", "rows_passed")


def merge_delivery(
    delivery: Inputs, lake: Lake, *, must_pass_gate: bool = False
) -> DataFrame:
    """Update all layers, the predictions and the quality gate report, and return the report.

    ``delivery`` may contain the roster, coordinates or transactions, each in the format of its
    initial load. Afterwards silver, quarantine, external and gold match a full run over all
    delivered data. Scoring reuses the scaling parameters, cluster centroids and trees saved by
    the initial run.

    Rows already in the lake are skipped, so merging a delivery is idempotent.
    The update is committed atomically: if it fails, readers still see the previous tables. With
    ``must_pass_gate``, a failed gate check also aborts the update and raises ``GateFailure``.
    """
    require_finished_run(lake)
    new_rows = {
        dataset: new_df
        for dataset, incoming_df in bronze.read_delivered_tables(
            delivery, INCREMENTAL_DATASETS
        ).items()
        if not (new_df := _filter_new_rows(incoming_df, dataset, lake)).isEmpty()
    }
    if not new_rows:
        log.info("The delivery holds no new rows")
        return lake.read(tables.GATE_REPORT)

    with lake.change() as lake_txn:
        landed = {
            d: bronze.cast_to_schema(
                lake_txn.append(tables.bronze_path(d), new_rows[d]), d
            )
            for d in new_rows
        }
        raw_data = RawData(
            partial(bronze.read_bronze, lake_txn),
            partial(bronze.read_distributors, lake),
        )
        silver.build_silver(raw_data, lake_txn, [OUTLETS, COORDINATES])
        if TRANSACTIONS not in landed:
            landed[TRANSACTIONS] = raw_data.read(TRANSACTIONS).limit(0)
        history, ensemble, _ = run_concurrently(
            lake.spark,
            lambda: _update_purchases(landed[TRANSACTIONS], raw_data, lake, lake_txn),
            lambda: model.load_ensemble(lake),
            lambda: _update_external_features(lake, lake_txn),
        )
        gold.build_gold(raw_data.distributors, lake_txn, history)
        model.write_predictions(lake_txn, ensemble)
        report = model.audit_export(lake_txn)
        if must_pass_gate:
            enforce_gate(report)
    return lake.read(tables.GATE_REPORT)


def _filter_new_rows(incoming_df: DataFrame, dataset: Dataset, lake: Lake) -> DataFrame:
    """Return incoming rows whose key (row ID, or file and line) is not yet in the bronze table."""
    if not lake.has(tables.bronze_path(dataset)):
        return incoming_df
    bronze_df = lake.read(tables.bronze_path(dataset))
    key_columns = get_file_order_columns(incoming_df)
    if get_file_order_columns(bronze_df) != key_columns:
        raise ValueError(
            f"{dataset.name} cannot be delivered both as a table and as CSV files"
        )
    # Filter on the key range so the scan can use Parquet statistics to skip most of the history.
    min_key, max_key = incoming_df.agg(
        F.min(key_columns[0]), F.max(key_columns[0])
    ).first()
    keys_in_range = bronze_df.select(*key_columns).where(
        col(key_columns[0]).between(lit(min_key), lit(max_key))
    )
    existing_keys = Lookup.of(incoming_df.select(*key_columns), *key_columns).join(
        keys_in_range, "semi"
    )
    return Lookup.of(existing_keys, *key_columns).join(incoming_df, "anti")


def _update_purchases(
    incoming_df: DataFrame, raw_data: RawData, lake: Lake, lake_txn: LakeTransaction
) -> DataFrame:
    """Validate and route new transactions, and reprocess those of added or removed outlets.

    Returns the purchase features of every outlet that has valid transactions.
    """
    previous_ids = silver.read_silver(lake, OUTLETS).select("outlet_id")
    current_ids = raw_data.outlet_ids.table
    removed_outlets = Lookup.of(previous_ids.subtract(current_ids), "outlet_id")
    changed_outlets = Lookup.of(
        current_ids.subtract(previous_ids).union(removed_outlets.table), "outlet_id"
    )
    retracted_dfs = [lake_txn.take(tables.quarantine(TRANSACTIONS), changed_outlets)]
    if not removed_outlets.table.isEmpty():
        retracted_dfs.append(
            lake_txn.take(tables.silver(TRANSACTIONS), removed_outlets)
        )
        lake_txn.take(tables.MONTHLY_TOTALS, removed_outlets)

    retracted_df = union_all(retracted_dfs)
    validation = raw_data.recipe(
        TRANSACTIONS, incoming_df.union(retracted_df[incoming_df.columns])
    ).checked()
    routed = silver.route_rows(validation, TRANSACTIONS, lake_txn, append=True)
    _update_funnel(routed.funnel, replace(validation, rows=retracted_df), lake_txn)

    new_totals = lake_txn.append(tables.MONTHLY_TOTALS, distributor_totals(routed.kept))
    affected_outlets = Lookup.of_keys(
        new_totals.select("outlet_id").union(removed_outlets.table), "outlet_id"
    )
    recomputed_df = purchase_features(
        affected_outlets.join(lake_txn.read(tables.MONTHLY_TOTALS), "semi")
    )
    unchanged_df = affected_outlets.join(
        lake.read(tables.MODEL_READY).where("txn_months_active > 0"), "anti"
    )
    columns = ["outlet_id", "distributor_id", *HISTORY_COLUMNS]
    return materialize(recomputed_df[columns].union(unchanged_df[columns]))


def _update_funnel(
    new_counts: DataFrame, retracted: Checked, lake_txn: LakeTransaction
) -> None:
    """Add the new per-check counts to the funnel report, and subtract those of retracted rows."""
    report_path = silver.funnel_report_path(TRANSACTIONS)
    negated_counts = retracted.funnel().withColumns(
        {c: -col(c) for c in _FUNNEL_COUNT_COLUMNS}
    )
    grouped = union_all(
        [lake_txn.read_report(report_path), new_counts, negated_counts]
    ).groupBy("check_no", "check_kind")
    lake_txn.report(
        report_path,
        grouped.agg(*[F.sum(c).alias(c) for c in _FUNNEL_COUNT_COLUMNS]).orderBy(
            "check_no"
        ),
    )


def _update_external_features(lake: Lake, lake_txn: LakeTransaction) -> None:
    """Rebuild the external features, recomputing POI counts only for new or changed coordinates."""
    previous_coords, current_coords = (
        located(silver.read_silver(view, COORDINATES)) for view in (lake, lake_txn)
    )
    unchanged_df = lake.read(tables.EXTERNAL_FEATURES).join(
        current_coords.intersect(previous_coords), "outlet_id", "semi"
    )
    changed_coords = materialize(current_coords.subtract(previous_coords))
    recomputed_df = count_nearby(changed_coords, lake.read(tables.MAP_ELEMENTS))
    columns = ["outlet_id", *POI_COLUMNS]
    external.complete_external(
        lake_txn, unchanged_df[columns].union(recomputed_df[columns])
    )
