"""Peer benchmarking: estimate an outlet's ceiling from the upper quantiles of its peer group."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    sort_array,
    when,
)

from brimline.estimation.rules import P95_VOLUME_COLUMN, ConstraintRule, has_history
from brimline.features.matrix import TYPE_FLAGS
from brimline.operators.clustering import (
    PointSet,
    ZScoreScaler,
    fit_scalers,
    nearest_centre,
    with_z_scores,
)
from brimline.operators.frames import evaluate_once, union_all
from brimline.operators.lookup import Lookup
from brimline.operators.neighbors import nearest_neighbors
from brimline.operators.quantiles import approximate_quantiles, exact_quantiles
from brimline.session import run_concurrently

# Similarity features, as a mapping from z-score column to source column.
PEER_SCORES = {
    "z_size": "outlet_size_encoded",
    "z_coolers": "outlet_cooler_count",
    "z_density": "geo_outlet_density_2km",
    "z_sku_diversity": "txn_avg_sku_diversity",
    "z_poi_total": "poi_total",
} | {flag.replace("outlet_", "z_"): flag for flag in TYPE_FLAGS}


@dataclass(frozen=True)
class PeerSettings:
    """K-means settings: number of clusters, number of random initialisations and seed."""

    groups: int = 20
    starts: int = 10
    seed: int = 42


@dataclass(frozen=True)
class PeerGroupModel:
    """Fitted scalers and k-means centroids that assign outlets, including unseen ones, to peer groups."""

    scales: dict[str, ZScoreScaler]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features: DataFrame, settings: PeerSettings = PeerSettings()
    ) -> PeerGroupModel:
        scalers = fit_scalers(features, _get_available_scores(features))
        points = PointSet.of(with_z_scores(features, scalers), list(scalers))
        centroids = points.centres(
            settings.groups, seed=settings.seed, starts=settings.starts
        )
        return cls(scalers, centroids)

    @classmethod
    def from_json(cls, text: str) -> PeerGroupModel:
        payload = json.loads(text)
        scalers = {
            name: ZScoreScaler(*params) for name, params in payload["scales"].items()
        }
        return cls(scalers, payload["centres"])

    def to_json(self) -> str:
        return json.dumps(vars(self))

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``peer_cluster``, the index of the nearest centroid."""
        point = array(*[scaler.score() for scaler in self.scales.values()])
        return evaluate_once(
            features, {"peer_cluster": nearest_centre(point, self.centres)}
        )


def with_peer_frontier(
    features: DataFrame, group_column: str, *, exact: bool = True
) -> DataFrame:
    """Add the group's ``peer_p75`` and ``peer_p90`` and the ceiling ``m2_peer``.

    Outlets at or below ``peer_p75`` get that value; the rest get the greater of ``peer_p90`` and
    their own p95. Outlets with a null group key form a single peer group.
    """
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    frontiers_df = quantile_fn(
        features, P95_VOLUME_COLUMN, [0.75, 0.90], [group_column]
    ).select(
        group_column,
        col("quantiles")[0].alias("peer_p75"),
        col("quantiles")[1].alias("peer_p90"),
    )
    above_p75 = col(P95_VOLUME_COLUMN) > col("peer_p75")
    ceiling = when(above_p75, greatest(P95_VOLUME_COLUMN, "peer_p90")).otherwise(
        col("peer_p75")
    )
    joined_df = Lookup.of(frontiers_df, group_column, nulls_match=True).join(features)
    return joined_df.withColumn("m2_peer", ceiling)


def with_peer_scores(features: DataFrame) -> DataFrame:
    """Add the z-score columns used for peer clustering."""
    return with_z_scores(
        features, fit_scalers(features, _get_available_scores(features))
    )


def find_lookalikes(features: DataFrame, num_neighbors: int = 10) -> DataFrame:
    """Find each constrained outlet's nearest neighbors among unconstrained ones with enough history.

    Distance is measured on the peer z-scores. Each row includes both outlets' p95 monthly volumes
    as evidence of what the constrained outlet could sell.
    """
    scaled_df = with_peer_scores(features)
    is_constrained = ConstraintRule().constrained()
    constrained_df = scaled_df.where(is_constrained)
    unconstrained_df = scaled_df.where(has_history() & ~is_constrained)
    neighbors_df = nearest_neighbors(
        constrained_df,
        unconstrained_df,
        "outlet_id",
        list(_get_available_scores(features)),
        num_neighbors,
    )
    neighbor_p95_df = unconstrained_df.selectExpr(
        "outlet_id AS neighbor", f"{P95_VOLUME_COLUMN} AS lookalike_p95"
    )
    joined_df = (
        Lookup.of(neighbor_p95_df, "neighbor")
        .join(neighbors_df)
        .join(constrained_df, "outlet_id")
    )
    return joined_df.selectExpr(
        *[
            "outlet_id",
            "rank AS lookalike_rank",
            "neighbor AS lookalike_id",
            "distance",
        ],
        *[f"{P95_VOLUME_COLUMN} AS p95", "lookalike_p95"],
    )


def fit_peer_groups(
    features: DataFrame, settings: PeerSettings = PeerSettings()
) -> DataFrame:
    """Run k-means and add ``peer_cluster`` and ``distance_sq``."""
    clustered_df = _build_point_set(features).kmeans(
        settings.groups, seed=settings.seed, starts=settings.starts
    )
    return _to_peer_clusters(clustered_df)


def fit_deterministic_peer_groups(
    features: DataFrame, num_clusters: int = PeerSettings.groups
) -> DataFrame:
    """Run deterministic k-means, initialised from the centroids of the largest (type, size) segments."""
    points = _build_point_set(features)
    type_rank = coalesce(
        *[when(col(flag), rank) for rank, flag in enumerate(TYPE_FLAGS)]
    )
    segments_df = (
        points.rows.groupBy(type_rank.alias("type_rank"), "outlet_size_encoded")
        .agg(
            count("*").alias("outlets"),
            array(*map(avg, points.columns)).alias("centre"),
        )
        .orderBy(desc("outlets"), asc_nulls_last("type_rank"), "outlet_size_encoded")
    )
    return _to_peer_clusters(
        points.kmeans_from(
            [segment["centre"] for segment in segments_df.take(num_clusters)]
        )
    )


def sweep_group_counts(
    features: DataFrame,
    k_values: Sequence[int] = (5, 10, 20, 40),
    seed: int = PeerSettings.seed,
) -> DataFrame:
    """Cluster the outlets once for each cluster count ``k`` and union the results."""
    points = _build_point_set(features)
    centroids_by_k = points.centres_by_count(k_values, seed=seed)

    def assign_clusters(k: int) -> DataFrame:
        return _to_peer_clusters(points.around(centroids_by_k[k])).withColumn(
            "k", lit(k)
        )

    return union_all(
        run_concurrently(
            features.sparkSession, *[partial(assign_clusters, k) for k in k_values]
        )
    )


def summarize_sweep(sweep_df: DataFrame) -> DataFrame:
    """Return the inertia (total squared distance) and cluster sizes, largest first, for each ``k``."""
    return (
        sweep_df.groupBy("k", "peer_cluster")
        .agg(F.sum("distance_sq").alias("distance_sq"), count("*").alias("outlets"))
        .groupBy("k")
        .agg(
            F.sum("distance_sq").alias("total_distance_sq"),
            sort_array(collect_list("outlets"), asc=False).alias("cluster_sizes"),
        )
    )


def _get_available_scores(features: DataFrame) -> dict[str, str]:
    """Return ``PEER_SCORES``, omitting the points-of-interest score if ``poi_total`` is missing."""
    return {
        score: source
        for score, source in PEER_SCORES.items()
        if source != "poi_total" or source in features.columns
    }


def _build_point_set(features: DataFrame) -> PointSet:
    return PointSet.of(
        with_peer_scores(features), list(_get_available_scores(features))
    )


def _to_peer_clusters(clustered_df: DataFrame) -> DataFrame:
    return clustered_df.withColumnRenamed("cluster", "peer_cluster").drop(*PEER_SCORES)
