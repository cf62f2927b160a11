"""Gold stage: build one model-ready feature row per clean outlet."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from brimline.features.history import distributor_totals, purchase_features
from brimline.features.matrix import FeatureBuilder
from brimline.plans.external import load_external
from brimline.plans.silver import read_silver
from brimline.sources.datasets import TRANSACTIONS
from brimline.sources.lake import MODEL_READY, MONTHLY_TOTALS, OUTLET_FEATURES, Lake


def build_gold(
    distributors: Mapping[str, str], lake: Lake, history: DataFrame | None = None
) -> DataFrame:
    """Overwrite and return the model-ready table, and write a copy without ``distributor_id``.

    Pass precomputed purchase features as ``history`` to avoid reading the silver transactions.
    """
    builder = FeatureBuilder(partial(read_silver, lake), distributors, history=history)
    features = lake.write(
        MODEL_READY, builder.matrix(lambda: load_external(lake, builder.outlets))
    )
    lake.write(OUTLET_FEATURES, features.drop("distributor_id"))
    return features


def build_history(lake: Lake) -> DataFrame:
    """Overwrite the monthly totals that updates merge into, and return their purchase features."""
    totals = distributor_totals(read_silver(lake, TRANSACTIONS))
    return purchase_features(lake.write(MONTHLY_TOTALS, totals))
