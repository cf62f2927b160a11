"""Access to the five raw datasets and the dependencies between their cleaning specs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from brimline.cleaning import recipes
from brimline.operators.lookup import Lookup
from brimline.operators.quality import Checked, aggregate_valid_rows
from brimline.session import computed_once, run_concurrently
from brimline.sources.datasets import (
    COORDINATES,
    DATASETS,
    HOLIDAYS,
    OUTLETS,
    SEASONALITY,
    TRANSACTIONS,
    Dataset,
)
from brimline.sources.inputs import Inputs

Result = TypeVar("Result")


@dataclass
class RawData:
    """Raw datasets loaded through ``read``, with lazily built shared lookups."""

    read: Callable[[Dataset], DataFrame]
    read_distributors: Callable[[], Mapping[str, str]]

    @classmethod
    def from_tables(cls, inputs: Inputs) -> RawData:
        return cls(lambda dataset: inputs.read(dataset.table), inputs.distributors)

    @property
    def spark(self) -> SparkSession:
        return self.read(OUTLETS).sparkSession

    @computed_once
    def distributors(self) -> Mapping[str, str]:
        """Mapping of each valid distributor to its province."""
        return self.read_distributors()

    @computed_once
    def outlet_ids(self) -> Lookup:
        return recipes.build_outlet_spec(self.read(OUTLETS)).kept_ids()

    def recipe(
        self, dataset: Dataset, df: DataFrame | None = None
    ) -> recipes.CleaningSpec:
        """Build the dataset's cleaning spec over ``df``, defaulting to the dataset's raw rows."""
        raw_df = self.read(dataset) if df is None else df
        builders = {
            OUTLETS: lambda: recipes.build_outlet_spec(raw_df),
            COORDINATES: lambda: recipes.build_coordinate_spec(raw_df, self.outlet_ids),
            TRANSACTIONS: lambda: recipes.build_transaction_spec(
                raw_df, self.outlet_ids, self.distributors
            ),
            SEASONALITY: lambda: recipes.build_seasonality_spec(
                raw_df, self.distributors
            ),
            HOLIDAYS: lambda: recipes.build_holiday_spec(raw_df),
        }
        return builders[dataset]()

    def purchases(self) -> DataFrame:
        """Return the valid transactions, skipping the outlet roster check."""
        return self._purchase_recipe().kept()

    def purchase_totals(self, agg_func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Aggregate ``purchases``. ``agg_func`` must group by at least outlet and distributor."""
        spec = self._purchase_recipe()
        return aggregate_valid_rows(
            spec.rows, spec.checks, agg_func, ["outlet_id", "distributor_id"]
        )

    def as_of(self, cutoff: datetime) -> RawData:
        """Return the data received before ``cutoff``. Datasets without timestamps are unfiltered."""

        def read(dataset: Dataset) -> DataFrame:
            df = self.read(dataset)
            return df.where(df["received_at"] < cutoff) if dataset.timed else df

        return RawData(read, lambda: self.distributors)

    def map_checked(
        self,
        func: Callable[[Dataset, Checked], Result],
        datasets: Sequence[Dataset] = DATASETS,
    ) -> list[Result]:
        """Validate the datasets concurrently and apply ``func`` to each result."""

        def process_dataset(dataset: Dataset) -> Result:
            return func(dataset, self.recipe(dataset).checked())

        return run_concurrently(
            self.spark, *[partial(process_dataset, dataset) for dataset in datasets]
        )

    def _purchase_recipe(self) -> recipes.CleaningSpec:
        return recipes.build_transaction_spec(
            self.read(TRANSACTIONS), None, self.distributors
        )
