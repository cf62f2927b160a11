"""Input schema definitions. All fields are nullable so that invalid values reach validation."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition: name, raw type, CSV header name and optional type after cleaning."""

    name: str
    type: str
    header: str
    clean_type: str | None = None


@dataclass(frozen=True)
class Dataset:
    """One of the five raw datasets, with its name in the lake and its input table name.

    In addition to the data columns, each input table has a unique ``row_id`` representing file
    order and, if ``timed`` is set, a ``received_at`` timestamp.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    timed: bool = True

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def clean_schema(self) -> str:
        return ", ".join(
            f"{field.name} {field.clean_type or field.type}" for field in self.fields
        )

    @property
    def table_schema(self) -> str:
        cols = [f"{field.name} {field.type}" for field in self.fields]
        return ", ".join(
            ["row_id long", *cols, *(["received_at timestamp"] if self.timed else [])]
        )


OUTLETS = Dataset(
    "outlet_master",
    "outlet_master",
    (
        Field("outlet_id", "string", "Outlet_ID"),
        Field("outlet_size", "string", "Outlet_Size"),
        Field("outlet_type", "string", "Outlet_Type"),
        Field("cooler_count", "int", "Cooler_Count"),
    ),
)
COORDINATES = Dataset(
    "outlet_coordinates",
    "outlet_coordinates",
    (
        Field("outlet_id", "string", "Outlet_ID"),
        Field("latitude", "double", "Latitude"),
        Field("longitude", "double", "Longitude"),
    ),
)
TRANSACTIONS = Dataset(
    "transactions",
    "outlet_transactions",
    (
        Field("outlet_id", "string", "Outlet_ID"),
        Field("txn_year", "int", "Year"),
        Field("txn_month", "int", "Month"),
        Field("distributor_id", "string", "Distributor_ID"),
        Field("sku_id", "string", "SKU_ID"),
        Field("volume_liters", "double", "Volume_Liters"),
        Field("total_bill_value", "double", "Total_Bill_Value"),
    ),
)
SEASONALITY = Dataset(
    "seasonality",
    "distributor_seasonality",
    (
        Field("distributor_id", "string", "Distributor_ID"),
        Field("season_year", "int", "Year"),
        Field("season_month", "int", "Month"),
        Field("seasonality_index", "string", "Seasonality_Index"),
    ),
    timed=False,
)
HOLIDAYS = Dataset(
    "holidays",
    "holiday_list",
    (
        Field("holiday_date", "string", "Date", clean_type="timestamp"),
        Field("holiday_name", "string", "Holiday_Name"),
        Field("holiday_type", "string", "Holiday_Type"),
    ),
    timed=False,
)
DATASETS = (OUTLETS, COORDINATES, TRANSACTIONS, SEASONALITY, HOLIDAYS)

TABLE_SCHEMAS = {dataset.table: dataset.table_schema for dataset in DATASETS} | {
    "distributors": "distributor_id string, province string",
    "poi_responses": "response_id long, fetched_at timestamp, http_status int, body string",
    "weather_responses": (
        "response_id long, grid_lat double, grid_lon double, "
        "fetched_at timestamp, http_status int, body string"
    ),
    "extract_lines": "file_name string, line_no long, line_text string",
}
