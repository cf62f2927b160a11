"""Derived tables shared across queries, computed directly from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brimline.cleaning import recipes
from brimline.cleaning.raw_data import RawData
from brimline.enrichment.external import (
    join_external_features,
    build_weather_and_density_features,
)
from brimline.enrichment.poi import count_nearby
from brimline.enrichment.weather import aggregate_weather_by_cell
from brimline.estimation.ensemble import RuleBased, estimate
from brimline.features.matrix import FeatureBuilder
from brimline.operators.frames import materialize
from brimline.session import computed_once, run_concurrently, scratch_folder
from brimline.sources.datasets import COORDINATES, Dataset
from brimline.sources.files import Folder
from brimline.sources.inputs import Inputs
from brimline.sources.lake import Lake
from brimline.sources.responses import extract_map_elements


class OutletNetwork:
    """Per-query access to the outlet network's tables, each computed on demand."""

    def __init__(
        self, spark: SparkSession, data_dir: str, *, store_totals: bool = False
    ) -> None:
        self.spark = spark
        self._store_totals = store_totals
        self.inputs = Inputs(spark, data_dir)
        self.raw = RawData.from_tables(self.inputs)

    def scratch_folder(self) -> Folder:
        """Return a new scratch folder for a query's intermediate tables."""
        return Folder(self.spark, scratch_folder(self.spark, "query"))

    def scratch_lake(self) -> Lake:
        return Lake(self.spark, self.scratch_folder().path)

    def purchases(self) -> DataFrame:
        """Return transactions that pass all checks except the referential check on the roster.

        Aggregate them per outlet and pass the result to ``on_roster``. This is equivalent to
        aggregating the clean transactions, but avoids a transaction-level join or shuffle.
        """
        return self.raw.purchases()

    def on_roster(self, df: DataFrame) -> DataFrame:
        """Filter to clean outlets with a semi join. Intended for tables with few rows per outlet."""
        return df.join(self.raw.outlet_ids.table, "outlet_id", "semi")

    def clean(self, dataset: Dataset) -> DataFrame:
        return self.raw.recipe(dataset).kept()

    def located(self) -> DataFrame:
        """Return the clean outlets that have coordinates."""
        return recipes.located(self.clean(COORDINATES))

    def elements(self) -> DataFrame:
        return extract_map_elements(self.inputs.read("poi_responses"))

    def weather_responses(self) -> DataFrame:
        return self.inputs.read("weather_responses")

    def weather_cells(self) -> DataFrame:
        return aggregate_weather_by_cell(self.weather_responses())

    @computed_once
    def features(self) -> FeatureBuilder:
        return FeatureBuilder.from_raw(self.raw, store_totals=self._store_totals)

    def territories(self) -> DataFrame:
        """Return each clean outlet's distributor, with its January factor and province."""
        return self.features.territories(self.raw.outlet_ids.table)

    def surroundings(self, located_df: DataFrame | None = None) -> list[DataFrame]:
        """Build the POI, weather and density feature tables for the outlets in ``located_df``."""
        outlets = materialize(self.located()) if located_df is None else located_df
        poi_counts, weather_and_density = run_concurrently(
            self.spark,
            lambda: materialize(count_nearby(outlets, self.elements())),
            lambda: build_weather_and_density_features(outlets, self.weather_cells()),
        )
        return [poi_counts, *weather_and_density]

    def matrix(self) -> DataFrame:
        """Build and materialize the full feature matrix."""

        def build_external_features() -> DataFrame:
            feature_dfs = self.surroundings(recipes.located(self.features.coordinates))
            return join_external_features(self.raw.outlet_ids.table, feature_dfs)

        return materialize(self.features.matrix(build_external_features))

    def peer_features(self) -> DataFrame:
        """Build only the features used for peer clustering."""
        sales, positions, poi_counts = run_concurrently(
            self.spark,
            lambda: self.features.sales,
            lambda: self.features.positions,
            lambda: materialize(count_nearby(self.located(), self.elements())),
        )
        joined = sales.join(positions, "outlet_id", "left").join(
            poi_counts, "outlet_id", "left"
        )
        return materialize(joined.fillna(0))

    def potential(self) -> DataFrame:
        """Return each clean outlet's features, rule-based estimates and January prediction."""
        return estimate(self.features.seasonal, RuleBased())
