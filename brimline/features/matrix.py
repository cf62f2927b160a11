"""Build the outlet feature groups and join them into a matrix with one row per outlet."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from brimline.cleaning.raw_data import RawData
from brimline.cleaning.recipes import located
from brimline.enrichment.external import get_external_columns
from brimline.features.calendar import (
    HOLIDAY_COLUMNS,
    JANUARY_FACTOR_COLUMN,
    summarize_january_holidays,
    get_january_ratings,
    with_january_factor,
)
from brimline.features.history import (
    HISTORY_COLUMNS,
    distributor_totals,
    find_main_distributors,
    purchase_features,
)
from brimline.functions.categories import encode, build_flag_names, one_hot_encode
from brimline.operators.frames import materialize
from brimline.operators.proximity import count_planar_neighbors
from brimline.operators.repair import impute_medians, impute_mode, impute_zeros
from brimline.session import computed_once, run_concurrently
from brimline.sources.datasets import (
    COORDINATES,
    HOLIDAYS,
    OUTLETS,
    SEASONALITY,
    TRANSACTIONS,
    Dataset,
)

# Valid categories: outlet sizes (with their ordinal ranks), outlet types and provinces.
SIZE_RANKS = {"Small": 1, "Medium": 2, "Large": 3, "Extra Large": 4}
OUTLET_TYPES = ["Bakery", "Eatery", "Grocery", "Hotel", "Kiosk", "Pharmacy", "SMMT"]
PROVINCES = ["Central", "North-Western", "Southern", "Western"]
# Assigned to every outlet when there are no purchases to impute a distributor from.
FALLBACK_DISTRIBUTOR = "DIST_W_01"
# About two kilometres near the equator.
DENSITY_RADIUS_DEGREES = 0.018

TYPE_FLAGS = build_flag_names("outlet_type_", OUTLET_TYPES)
PROVINCE_FLAGS = build_flag_names("province_", PROVINCES)
ATTRIBUTE_COLUMNS = ["outlet_cooler_count", "outlet_size_encoded", *TYPE_FLAGS]
GEO_COLUMNS = ["geo_latitude", "geo_longitude", "geo_outlet_density_2km"]


def encode_attributes(outlets: DataFrame) -> DataFrame:
    """Add the cooler count, ordinal-encoded size and one-hot encoded outlet type."""
    return outlets.withColumns(
        {
            "outlet_cooler_count": col("cooler_count"),
            "outlet_size_encoded": encode(col("outlet_size"), SIZE_RANKS, default=1),
            **one_hot_encode(col("outlet_type"), TYPE_FLAGS),
        }
    )


def build_geo_features(outlets: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the coordinates and planar neighbour density of every outlet.

    Nulls are imputed with the median only after density is computed, so outlets with missing
    coordinates do not form an artificial cluster.
    """
    density_df = count_planar_neighbors(
        located(coordinates),
        "outlet_id",
        "geo_outlet_density_2km",
        DENSITY_RADIUS_DEGREES,
    )
    coords_df = coordinates.withColumnsRenamed(
        {c: f"geo_{c}" for c in ("latitude", "longitude")}
    )
    geo_df = (
        outlets.select("outlet_id")
        .join(coords_df, "outlet_id", "left")
        .join(density_df, "outlet_id", "left")
        .select("outlet_id", *GEO_COLUMNS)
    )
    return impute_medians(materialize(geo_df), GEO_COLUMNS)


class FeatureBuilder:
    """Builds feature tables from cleaned data, computing shared intermediate results once.

    ``load_cleaned`` returns a dataset's cleaned rows. Transactions may reference outlets missing
    from the outlets table; these are dropped after aggregation.

    Set ``store_totals`` if the monthly ``totals`` are also needed, so the transactions are still
    scanned only once. Pass ``totals`` if they can be computed more cheaply elsewhere, and
    ``history`` to reuse precomputed purchase features.
    """

    def __init__(
        self,
        load_cleaned: Callable[[Dataset], DataFrame],
        provinces: Mapping[str, str],
        *,
        store_totals: bool = False,
        totals: DataFrame | None = None,
        history: DataFrame | None = None,
    ) -> None:
        self.clean = load_cleaned
        self.provinces = provinces
        self.transactions = load_cleaned(TRANSACTIONS)
        self.spark = self.transactions.sparkSession
        totals = distributor_totals(self.transactions) if totals is None else totals
        self.totals = materialize(totals) if store_totals else totals
        self._history = history

    @classmethod
    def from_raw(cls, data: RawData, *, store_totals: bool = False) -> FeatureBuilder:
        """Create a builder that cleans raw data on demand."""

        def load_cleaned(dataset: Dataset) -> DataFrame:
            return (
                data.purchases()
                if dataset == TRANSACTIONS
                else data.recipe(dataset).kept()
            )

        totals = data.purchase_totals(distributor_totals)
        return cls(
            load_cleaned, data.distributors, store_totals=store_totals, totals=totals
        )

    @computed_once
    def outlets(self) -> DataFrame:
        return materialize(self.clean(OUTLETS))

    @computed_once
    def coordinates(self) -> DataFrame:
        return materialize(self.clean(COORDINATES))

    @computed_once
    def sales(self) -> DataFrame:
        """Outlet attributes and purchase features, zero-filled for outlets without purchases."""
        encoded_df = encode_attributes(self.outlets)
        attributes_df = encoded_df.select(
            "outlet_id", "outlet_type", *ATTRIBUTE_COLUMNS
        )
        history_df = (
            purchase_features(self.totals) if self._history is None else self._history
        )
        return materialize(
            attributes_df.join(history_df, "outlet_id", "left").fillna(0)
        )

    @computed_once
    def seasonal(self) -> DataFrame:
        """``sales`` with missing distributors imputed, plus the January factor and province."""
        return self._with_territory(lambda: _impute_missing_distributors(self.sales))

    def served(self, outlet_ids: DataFrame) -> DataFrame:
        """Return each given outlet's main distributor without computing history features."""
        joined_df = outlet_ids.join(
            find_main_distributors(self.transactions), "outlet_id", "left"
        )
        return _impute_missing_distributors(materialize(joined_df.fillna(0)))

    def territories(self, outlet_ids: DataFrame) -> DataFrame:
        """Return the output of ``served`` with each distributor's January factor and province."""
        return self._with_territory(lambda: self.served(outlet_ids))

    @computed_once
    def positions(self) -> DataFrame:
        coordinates = self.coordinates
        return build_geo_features(self.outlets, coordinates)

    def matrix(self, load_external: Callable[[], DataFrame]) -> DataFrame:
        """Build the model-ready feature matrix, with no nulls.

        ``load_external`` runs concurrently with the other feature groups.
        """
        seasonal_df, geo_df, external_df, holiday_summary = run_concurrently(
            self.spark,
            lambda: self.seasonal,
            lambda: self.positions,
            load_external,
            lambda: summarize_january_holidays(self.clean(HOLIDAYS)).first(),
        )
        with_geo_df = seasonal_df.join(geo_df, "outlet_id", "left")
        joined_df = with_geo_df.join(external_df, "outlet_id", "left")
        return impute_zeros(
            joined_df.select(
                "outlet_id",
                "distributor_id",
                *HISTORY_COLUMNS,
                *ATTRIBUTE_COLUMNS,
                *GEO_COLUMNS,
                JANUARY_FACTOR_COLUMN,
                *PROVINCE_FLAGS,
                *get_external_columns(external_df),
                *[lit(holiday_summary[name]).alias(name) for name in HOLIDAY_COLUMNS],
            )
        )

    def _with_territory(self, load_outlets: Callable[[], DataFrame]) -> DataFrame:
        outlets, ratings = run_concurrently(
            self.spark,
            load_outlets,
            lambda: get_january_ratings(self.clean(SEASONALITY)),
        )
        province = encode(col("distributor_id"), self.provinces, default=None).cast(
            "string"
        )
        enriched_df = with_january_factor(outlets, ratings).withColumn(
            "province", province
        )
        return enriched_df.withColumns(one_hot_encode(col("province"), PROVINCE_FLAGS))


def _impute_missing_distributors(outlets: DataFrame) -> DataFrame:
    """Fill null distributors (outlets without purchases) with the mode and set ``imputed``."""
    flagged_df = outlets.withColumn("imputed", col("distributor_id").isNull())
    return impute_mode(flagged_df, "distributor_id", FALLBACK_DISTRIBUTOR)
