"""Tables that are updated incrementally, without a full rebuild.

The caller assigns each load a numeric ID, and replaying a load is a no-op. Every row records the
``first_load`` and ``last_load`` that affected it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from brimline.enrichment.density import DENSITY_RADII_KM, compute_outlet_density
from brimline.features.history import (
    HISTORY_COLUMNS,
    MONTH_INDEX_EXPR,
    distributor_totals,
    finalize_monthly_totals,
    merge_distributor_totals,
    merge_totals,
    aggregate_monthly_totals,
    purchase_features,
)
from brimline.operators.frames import materialize, materialize_with_count
from brimline.operators.lookup import Lookup
from brimline.operators.proximity import sum_within
from brimline.operators.quality import FAILURE_REASON_COL, Checked
from brimline.plans.partitioning import spatial_partition_expr, read_nearby_cells
from brimline.plans.transaction_store import TransactionStore
from brimline.session import run_concurrently
from brimline.sources.datasets import TRANSACTIONS
from brimline.sources.files import Folder
from brimline.sources.versioned import VersionedTable, hash_bucket


def change_type(load_id: int) -> Column:
    """Classify each row as inserted, updated or unchanged by the latest load, ``load_id``."""
    return (
        when(col("first_load") == load_id, "inserted")
        .when(col("last_load") == load_id, "updated")
        .otherwise("unchanged")
        .alias("change_kind")
    )


class MonthlyTable:
    """Outlet-month totals, partitioned by month so a load rewrites only the affected months."""

    def __init__(self, folder: Folder) -> None:
        self.totals = VersionedTable(folder / "monthly", MONTH_INDEX_EXPR)
        self.quarantine = VersionedTable(folder / "quarantine")

    def merge(self, validation: Checked, load_id: int) -> None:
        """Merge valid rows, including late arrivals, into the totals and quarantine rejected rows.

        The input is read only once: each rejected row forms its own group in the aggregation.
        """
        if self.quarantine.has_batch(load_id):
            return
        tracking_aggs = {
            "first_load": F.min("first_load"),
            "last_load": F.max("last_load"),
        }
        reject_struct = struct(*validation.rejects(TRANSACTIONS.name).columns)
        extra_cols = _load_tracking_columns(load_id) | {
            "reject": when(col(FAILURE_REASON_COL).isNotNull(), reject_struct)
        }
        transactions = validation.stamped(TRANSACTIONS.name).withColumns(extra_cols)
        aggregates = materialize(
            aggregate_monthly_totals(transactions, ["reject"], tracking_aggs)
        )
        totals = aggregates.where("reject IS NULL").drop("reject")
        self.totals.merge(totals, partial(merge_totals, extra=tracking_aggs), load_id)
        self.quarantine.append(
            aggregates.where("reject IS NOT NULL").select("reject.*"), load_id
        )

    def read(self) -> DataFrame:
        return finalize_monthly_totals(self.totals.read())


class FeatureTable:
    """Purchase features per outlet, stored with the clean history and its mergeable monthly totals.

    Totals and features are hash-partitioned by outlet into ``buckets``; see ``bucket_count``. A load
    reads only the partitions containing its outlets and does not scan the history.
    """

    def __init__(self, folder: Folder, buckets: int) -> None:
        self.history = TransactionStore(folder)
        self.totals = VersionedTable(
            folder / "totals", hash_bucket(buckets, "outlet_id")
        )
        self.features = VersionedTable(
            folder / "features", hash_bucket(buckets, "outlet_id")
        )

    def refresh(self, validation: Checked, load_id: int) -> None:
        """Add a validated load to the history and recompute features for affected outlets only."""
        if self.features.has_batch(load_id):
            return
        if self.features.exists() and not self.totals.exists():
            # One-time backfill from history for stores that predate the totals table.
            self.totals.append(distributor_totals(self.history.silver.read()))
        new_totals, buckets = self.totals.stage(
            distributor_totals(self.history.add(validation, load_id))
        )
        self.totals.merge(new_totals, merge_distributor_totals, load_id)
        affected_totals = Lookup.of_keys(new_totals, "outlet_id").join(
            self.totals.read(buckets), "semi"
        )
        features = purchase_features(affected_totals)
        tracking_cols = _load_tracking_columns(load_id)
        if self.features.exists():
            features, buckets = self.features.stage(features)
            existing_outlets = self.features.read(buckets).select(
                "outlet_id", "first_load"
            )
            features = features.join(existing_outlets, "outlet_id", "left")
            tracking_cols["first_load"] = coalesce(
                "first_load", tracking_cols["first_load"]
            )
        columns = ["outlet_id", "distributor_id", *HISTORY_COLUMNS, *tracking_cols]
        self.features.upsert(
            features.withColumns(tracking_cols).select(*columns), ["outlet_id"], load_id
        )

    def read(self) -> DataFrame:
        return self.features.read()


class DensityTable:
    """Neighbor counts, partitioned by grid cell so a load reads and rewrites only nearby data."""

    def __init__(self, folder: Folder, buckets: int) -> None:
        self.counts = VersionedTable(
            folder / "density", spatial_partition_expr(buckets)
        )
        self.ids = VersionedTable(folder / "ids", hash_bucket(buckets, "outlet_id"))

    def add(self, outlets: DataFrame, load_id: int) -> None:
        """Insert geolocated outlets that are not stored yet and update their neighbors' counts."""
        outlets, buckets = self.ids.stage(
            outlets.select("outlet_id", "latitude", "longitude")
        )
        if self.ids.exists():
            outlets = materialize(
                outlets.join(self.ids.read(buckets), "outlet_id", "anti")
            )
        if self.counts.exists():
            self._merge(outlets, load_id)
        else:
            density = outlets.join(compute_outlet_density(outlets), "outlet_id")
            self.counts.append(density.withColumns(_load_tracking_columns(load_id)))
        self.ids.upsert(outlets.select("outlet_id"), ["outlet_id"])

    def read(self) -> DataFrame:
        return self.counts.read()

    def _merge(self, outlets: DataFrame, load_id: int) -> None:
        existing_outlets = materialize(
            read_nearby_cells(self.counts, outlets, max(DENSITY_RADII_KM.values()))
        )
        # Skip outlets already written by a load that was interrupted before it recorded their IDs.
        new_outlets, new_count = materialize_with_count(
            outlets.join(existing_outlets, "outlet_id", "anti")
        )
        if new_count:
            inserted, updated = run_concurrently(
                outlets.sparkSession,
                lambda: _count_neighbors_of_new_outlets(
                    new_outlets, existing_outlets
                ).withColumns(_load_tracking_columns(load_id)),
                lambda: _increment_neighbor_counts(
                    existing_outlets, new_outlets
                ).withColumn("last_load", lit(load_id)),
            )
            self.counts.upsert(inserted.unionByName(updated), ["outlet_id"])


def _load_tracking_columns(load_id: int) -> dict[str, Column]:
    return {"first_load": lit(load_id), "last_load": lit(load_id)}


def _count_neighbors_of_new_outlets(
    new_outlets: DataFrame, existing_outlets: DataFrame
) -> DataFrame:
    all_outlets = existing_outlets.select(*new_outlets.columns).unionByName(new_outlets)
    sum_specs = {name: (lit(1), radius) for name, radius in DENSITY_RADII_KM.items()}
    density = new_outlets.join(
        sum_within(new_outlets, "outlet_id", all_outlets, sum_specs), "outlet_id"
    )
    return density.withColumns({name: col(name) - 1 for name in DENSITY_RADII_KM})


def _increment_neighbor_counts(
    existing_outlets: DataFrame, new_outlets: DataFrame
) -> DataFrame:
    """Return the existing outlets that have new neighbors, with their counts incremented."""
    sum_specs = {
        f"more_{name}": (lit(1), radius) for name, radius in DENSITY_RADII_KM.items()
    }
    increments = sum_within(
        existing_outlets, "outlet_id", new_outlets, sum_specs
    ).where(greatest(*sum_specs) > 0)
    updated_counts = {
        name: col(name) + col(f"more_{name}") for name in DENSITY_RADII_KM
    }
    return (
        existing_outlets.join(increments, "outlet_id")
        .withColumns(updated_counts)
        .drop(*sum_specs)
    )
