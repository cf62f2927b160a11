"""Input tables for a small outlet network, covering every data quality issue the jobs must handle.

All data is synthetic, including the malformed IDs, JSON and CSV lines.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from brimline.sources.datasets import TABLE_SCHEMAS

NAN = float("nan")
EARLY = datetime(2023, 1, 5, tzinfo=UTC)
LATE = datetime(2025, 11, 5, tzinfo=UTC)
_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's declared schema."""
    fields = [column.split() for column in TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in fields]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _add_row_ids(rows: Sequence[tuple]) -> list[tuple]:
    """Prepend non-contiguous row IDs and reverse the rows so jobs cannot rely on file order."""
    return [(3 * index + 1, *row) for index, row in enumerate(rows)][::-1]


def _history(
    outlet: int, volumes: dict[int, float], distributor: str = "DIST_W_01"
) -> list[tuple]:
    rows = []
    for month_index, volume in volumes.items():
        year = 2023 + (month_index - 1) // 12
        month = (month_index - 1) % 12 + 1
        received_at = datetime(year, month, 28, 23, 30, tzinfo=UTC)
        sale_key = (f"OUT_{outlet:05d}", year, month, distributor)
        rows.append((*sale_key, "SKU_01", volume * 0.75, volume * 91.3, received_at))
        # Late-arriving data: every fourth month, the second SKU is received 180 days late.
        received_at += timedelta(days=180 * (month_index % 4 == 0))
        rows.append(
            (
                *sale_key,
                f"SKU_{month_index * 7 % 100:02d}",
                volume * 0.25,
                -3.0,
                received_at,
            )
        )
    return rows


def _make_transaction(**overrides: object) -> tuple:
    defaults = {
        "outlet": "OUT_00001",
        "year": 2024,
        "month": 3,
        "distributor": "DIST_W_01",
        "sku": "SKU_05",
        "volume": 1.37,
        "bill": 210.0,
        "received": datetime(2024, 3, 20, tzinfo=UTC),
    }
    return tuple((defaults | overrides).values())


def _make_element(
    element_id: int | None, lat: float | None, lon: float | None, **tags: str | None
) -> dict:
    return {"type": "node", "id": element_id, "lat": lat, "lon": lon, "tags": tags}


def _make_map_body(*elements: dict | None) -> str:
    return json.dumps({"version": 1, "elements": elements}, indent=1)


def _make_weather_body(
    days: list, temperatures: list | None, precipitation: list | None
) -> str:
    series = {
        "time": days,
        "temperature_2m_mean": temperatures,
        "precipitation_sum": precipitation,
    }
    return json.dumps(
        {"daily": {name: x for name, x in series.items() if x is not None}}
    )


def _file(path: str, *lines: str, first: int = 1) -> list[tuple]:
    return [
        (path, line_number, line) for line_number, line in enumerate(lines, start=first)
    ]


OUTLETS = [
    ("OUT_00001", "Small", "Grocery", 0, EARLY),
    ("\tOUT_00002\u00a0", " extra LARGE\n", "Grocry ", 20, EARLY),
    ("OUT_00003", None, "Grocery", None, EARLY),
    ("OUT_00004", "Large", "Bakry", 4, EARLY),
    ("OUT_00005", None, None, 2, EARLY),
    ("OUT_00006", "  ", "bakry", 1, LATE),
    ("OUT_00007", "énorme  extra-large", "Café", 3, EARLY),
    ("OUT_00008", None, "Hotel", 9, EARLY),
    ("OUT_123456", "Medium", None, 5, LATE),
    ("OUT_00001 ", "Large", "Kiosk", 3, EARLY),
    ("OUT_00009", None, "Grocery", 21, LATE),
    ("OUT_00009", "Small", "Grocery", 2, EARLY),
    ("OUT_0000١", "Small", "Grocery", 1, EARLY),
    ('out,"10"\r\nx', "Small", "Grocery", -1, EARLY),
    ("", "Small", "SMMT", 1, EARLY),
    ("null", "Small", "SMMT", 1, EARLY),
    (None, None, None, None, EARLY),
    (None, "Small", "Kiosk", 1, EARLY),
]
COORDINATES = [
    ("OUT_00001", 7.125, 80.0, EARLY),
    ("OUT_00002", 80.0, 7.125, LATE),
    ("OUT_00003", 7.129, 80.0, EARLY),
    ("OUT_00004", 7.143, 80.0, EARLY),
    ("OUT_00005", 9.9, 82.0, EARLY),
    ("OUT_00006", NAN, 80.5, LATE),
    ("OUT_00007", 0.0, 0.0, EARLY),
    ("OUT_00007", 7.0, 80.0, EARLY),
    ("OUT_00008", 81.0, None, EARLY),
    ("OUT_123456", 7.375, float("inf"), EARLY),
    (" OUT_00001", 7.0, 80.0, EARLY),
    ("OUT_00009", 80.0, 7.0, EARLY),
    (None, 7.0, 80.0, EARLY),
    (None, None, None, EARLY),
]
TRANSACTIONS = [
    *_history(1, {month: 100.3 + month % 3 for month in range(1, 37)}),
    *_history(2, {month: 20.17 * month for month in range(2, 37, 2)}, "DIST_C_01"),
    *_history(3, {1: 10.0, 2: 20.0, 5: 60.0}, "DIST_S_01"),
    *_history(4, {3: 45.71}, "DIST_W_01"),
    *_history(4, {30: 80.13}, "DIST_C_01"),
    *_history(5, {35: 12.53}),
    *_history(
        6, {month: 31.7 + month**2 % 23 * 9.1 for month in range(10, 30)}, "DIST_C_01"
    ),
    *_history(9, {4: 50.0}),
    _make_transaction(),
    _make_transaction(received=datetime(2023, 12, 31, 23, 59, tzinfo=UTC)),
    _make_transaction(received=datetime(2024, 4, 16, tzinfo=UTC)),
    _make_transaction(
        sku="SKU_99", received=datetime(2024, 4, 15, 23, 59, 59, tzinfo=UTC)
    ),
    _make_transaction(sku="SKU_49", received=datetime(2026, 1, 1, tzinfo=UTC)),
    _make_transaction(
        outlet="\u3000OUT_00001\n", distributor=" DIST_W_01", sku="SKU_00\u0085"
    ),
    *[_make_transaction(outlet=text) for text in (None, None, "", " ", "NaN", " nan ")],
    *[_make_transaction(outlet=text) for text in ("out_00001", "OUT_77777")],
    _make_transaction(outlet="OUT_" + "9" * 3000),
    *[_make_transaction(sku=text) for text in ("SKU_1", "SKU_001", None)],
    *[_make_transaction(distributor=text) for text in ("dist_w_01", None)],
    _make_transaction(outlet="OUT_00006", distributor="DIST_X_09"),
    *[_make_transaction(year=year) for year in (2022, 2**31 - 1, None)],
    *[_make_transaction(month=month) for month in (0, 13, -(2**31))],
    *[_make_transaction(volume=volume) for volume in (-5.0, 0.0, NAN, None)],
    _make_transaction(volume=-2.0, bill=-9.0, year=2025, distributor="DIST_S_01"),
    _make_transaction(volume=0.0, bill=0.0),
    _make_transaction(sku="nan", month=None, bill=NAN, year=1999),
]
SEASONALITY = [
    ("DIST_W_01", 2023, 1, "Moderate"),
    ("DIST_W_01 ", 2024, 1, "\tFavorable"),
    ("DIST_W_01", 2024, 3, "favorable"),
    ("DIST_C_01", 2023, 1, "Favorable"),
    ("DIST_C_01", 2026, 1, "Un-Favorable"),
    ("DIST_C_01", 2026, 1, "Un-Favorable"),
    ("DIST_C_01", 2024, 2, "Un-Favorable"),
    ("DIST_C_01", 2024, 2, "Moderate"),
    ("DIST_S_01", 2027, 1, "Favorable"),
    ("DIST_S_01", 2024, 13, "Favorable"),
    ("DIST_X_09", 2024, 1, "Favorable"),
    (None, None, 1, "NAN"),
]
HOLIDAYS = [
    ("2024-01-01", "New Year", "Public"),
    ("1/1/2024", "New Year", "Public"),
    ("2024-01-01T00:00:00Z", "New Year ", "Public"),
    ("2024-01-31T23:59:59Z", "Full Moon", "Poya Day"),
    ("01/13/2025", "Full Moon", "Poya Day"),
    ("2025-01-13", "Full Moon", "poya day"),
    ("2024-03-10T02:30:00Z", "Clock Change", "Trade"),
    ("2025-02-01", "Harvest", "Bank"),
    *[
        (text, "Impossible", "Bank")
        for text in ("2023-02-29", "13/1/2024", "2024-01-05T24:00:00Z")
    ],
    *[(text, "Unreadable", "Bank") for text in ("2024-1-5", " 2024-01-05", None)],
    ("2024-01-09", "\u00a0", "nAn"),
]
_SCHOOL = _make_element(1, 7.126, 80.001, amenity="school", name='A "quoted"\nname')
POI_RESPONSES = [
    (9, LATE, 200, _make_map_body(_make_element(1, 9.899, 81.999, shop="moved"))),
    (8, LATE, 200, _make_map_body(_make_element(2, 7.14, 80.0, amenity="atm"))),
    (
        4,
        EARLY,
        200,
        _make_map_body(
            _SCHOOL, _make_element(1, 8.0, 81.0, tourism="later in the list"), None
        ),
    ),
    (
        4,
        EARLY,
        200,
        _make_map_body(
            _SCHOOL, _make_element(1, 8.0, 81.0, tourism="later in the list"), None
        ),
    ),
    (
        5,
        EARLY,
        200,
        _make_map_body(
            _make_element(2, 0, 80.0, amenity="cafe"),
            _make_element(3, 7.125, 80.0, amenity="fuel", shop=""),
            _make_element(4, 7.125, 80.0, amenity="blood_bank;clinic", tourism=None),
            _make_element(
                5, 7.13, 80.0, amenity="driving_school", highway="bus_stop\n"
            ),
            _make_element(6, -33.9, -179.99, highway="bus_stop"),
            _make_element(None, 7.1, 80.0, shop="no id"),
            _make_element(1, 7.2, None, shop="no")
            | {"type": "way", "center": {"lat": 1, "lon": 80.3}},
            {"type": "relation", "id": 2**62, "center": {"lat": 9.91, "lon": 82}},
        ),
    ),
    (
        1,
        EARLY,
        200,
        _make_map_body(_make_element(7, 7.125, 80.0, shop="cut off"), _SCHOOL)[:-40],
    ),
    (
        2,
        EARLY,
        200,
        _make_map_body(_make_element(8, 7.125, 80.0, shop="unclosed"))[:-1],
    ),
    (
        3,
        EARLY,
        200,
        _make_map_body(_make_element(9, 7.125, 80.0, shop="followed by junk"))
        + " <html>",
    ),
    (6, EARLY, 503, _make_map_body(_make_element(10, 7.125, 80.0, shop="stale"))),
    *[
        (10 + n, LATE, 200, body)
        for n, body in enumerate(["{}", "[]", "null", "", None])
    ],
    (20, LATE, None, None),
]
_DAYS = [
    "2024-12-31",
    "2025-01-02",
    "2025-01-01",
    "2025-01-02",
    "soon",
    None,
    "2025-01-31",
]
WEATHER_RESPONSES = [
    (8, 7.1, 80.0, LATE, 200, _make_weather_body(["2025-01-01"], [99.0], [99.0])),
    (
        3,
        7.1,
        80.0,
        EARLY,
        200,
        _make_weather_body(_DAYS, [1, 26.5, None, 4, 5, 6, 28, 8], [1.0, 2.5]),
    ),
    (
        3,
        7.1,
        80.0,
        EARLY,
        200,
        _make_weather_body(_DAYS, [1, 26.5, None, 4, 5, 6, 28, 8], [1.0, 2.5]),
    ),
    (2, 7.1, 80.0, EARLY, 200, _make_weather_body(_DAYS, [1.0], [1.0])[:-1]),
    (1, 7.1, 80.0, EARLY, 429, '{"error": true}'),
    (4, 7.15, 80.0, EARLY, 200, _make_weather_body(["2025-01-05"], [21.0], None)),
    (5, 9.9, 82.0, EARLY, 200, "{}"),
    (6, 9.9, 82.0, EARLY, 200, _make_weather_body(["2025-01-05"], [30.0], [3.0])),
    (7, 8.0, 81.0, EARLY, 200, "[1]"),
    (9, NAN, 80.0, EARLY, 200, "{}"),
    (10, 6.0, float("inf"), EARLY, None, None),
]
HEADER = "Outlet_ID,Year,Month,Distributor_ID,SKU_ID,Volume_Liters,Total_Bill_Value"
VALID_LINE = "OUT_00001,2024,3,DIST_W_01,SKU_01,12.5,900"
EXTRACT_LINES = [
    *_file(
        "transactions/plain.csv",
        "\ufeff" + HEADER,
        VALID_LINE,
        VALID_LINE,
        "",
        " ",
        " OUT_00002 ,2024.0, +3 ,DIST_C_01,SKU_02,.5e1,-7.",
        'OUT_00001,2024.5,3000000000,NA,n/a,"1,250.50",ten',
        "OUT_00001,2024,3,DIST_W_01,SKU_01,1d,Infinity",
        "OUT_00001,2024",
        VALID_LINE + ",surplus,",
    ),
    *_file("transactions/plain.csv", "\ufeff" + HEADER, VALID_LINE),
    *_file(
        "transactions/re ordered+100%.csv",
        '"Year",Note,SKU_ID,Outlet_ID,Month,Volume_Liters,Distributor_ID,Total_Bill_Value,'
        "Year,Note",
        '2025,"a, ""b""",SKU_03,"OUT_00003",1,2,DIST_S_01,3,1999,""',
    ),
    *_file(
        "transactions/renamed.csv",
        HEADER.replace("Total_Bill_Value", "bill "),
        VALID_LINE,
    ),
    *_file("transactions/header_only.csv", HEADER),
    *_file("transactions/no_header.csv", VALID_LINE, first=5),
    *_file(
        "seasonality/a.csv",
        "Distributor_ID,Year,Month,Seasonality_Index",
        "D,2024,1,NA",
    ),
    *_file("notes/readme.csv", "not", "data"),
    *_file("transactions", HEADER, VALID_LINE),
]

TABLES = {
    "outlet_master": _add_row_ids(OUTLETS),
    "outlet_coordinates": _add_row_ids(COORDINATES),
    "outlet_transactions": _add_row_ids(TRANSACTIONS),
    "distributor_seasonality": _add_row_ids(SEASONALITY),
    "holiday_list": _add_row_ids(HOLIDAYS),
    "distributors": [
        ("DIST_W_01", "Western"),
        ("DIST_C_01", "Central"),
        ("DIST_S_01", "Southern"),
    ],
    "poi_responses": POI_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "extract_lines": EXTRACT_LINES,
}
