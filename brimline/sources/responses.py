"""Parsers for stored map and weather API responses. Failed or malformed ones never fail a job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    expr,
    from_json,
    get,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from brimline.functions.geo import to_grid_cell
from brimline.functions.numbers import is_finite
from brimline.operators.frames import evaluate_once

ELEMENT_KEY = ("element_type", "element_id")
TAGS = ("amenity", "highway", "shop", "tourism")
CELL_KEY = ("cell_lat", "cell_lon")
WEATHER_VARIABLES = ("temperature_2m_mean", "precipitation_sum")
WEATHER_PERIOD = (date(2025, 1, 1), date(2025, 1, 31))

_MAP_RESPONSE_SCHEMA = f"""elements: array<struct<
    type: string, id: long, lat: double, lon: double, center: struct<lat: double, lon: double>,
    tags: struct<{", ".join(f"{tag}: string" for tag in TAGS)}>>>"""
_WEATHER_RESPONSE_SCHEMA = """daily: struct<
    time: array<string>, temperature_2m_mean: array<double>, precipitation_sum: array<double>>"""


def parse_map_responses(responses: DataFrame) -> DataFrame:
    """Parse map elements that have a key and coordinates, with the array index as ``position``."""
    elements = posexplode(_parse_json_body(_MAP_RESPONSE_SCHEMA)["elements"]).alias(
        "position", "element"
    )
    exploded_df = responses.where("http_status = 200").select("response_id", elements)
    element = col("element")
    # Ways and relations only have a center point, and the API returns zero for unknown coordinates.
    coordinates = [
        expr(
            f"coalesce(nullif(element.{axis}, 0), nullif(element.center.{axis}, 0)) AS {axis}"
        )
        for axis in ("lat", "lon")
    ]
    return exploded_df.select(
        element["type"].alias("element_type"),
        element["id"].alias("element_id"),
        "response_id",
        "position",
        *coordinates,
        *[element["tags"][tag].alias(tag) for tag in TAGS],
    ).dropna(subset=[*ELEMENT_KEY, "lat", "lon"])


def deduplicate_elements(df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each element, ordered by ``response_id`` and ``position``."""
    sort_cols = ["response_id", "position"]
    value_cols = [name for name in df.columns if name not in (*ELEMENT_KEY, *sort_cols)]
    first_df = df.groupBy(*ELEMENT_KEY).agg(
        F.min(struct(*sort_cols, *value_cols)).alias("copy")
    )
    return first_df.select(*ELEMENT_KEY, "copy.*")


def extract_map_elements(responses: DataFrame) -> DataFrame:
    """Return one point per map element, deduplicated across responses."""
    return deduplicate_elements(parse_map_responses(responses)).drop("position")


def parse_weather_responses(
    responses: DataFrame, period: tuple[date, date] = WEATHER_PERIOD
) -> DataFrame:
    """Parse responses with finite coordinates into a ``usable`` flag and the period's ``days``."""
    lat, lon = col("grid_lat"), col("grid_lon")
    payload = when(
        col("http_status") == 200, _parse_json_body(_WEATHER_RESPONSE_SCHEMA)
    )
    parsed_df = evaluate_once(
        responses.where(is_finite(lat) & is_finite(lon)), {"answer": payload}
    )

    def get_observation(day: Column) -> Column:
        # Looking up each requested date skips malformed dates and keeps the first of duplicates.
        daily = col("answer")["daily"]
        index = array_position(daily["time"], day).cast("int") - 1
        values = [get(daily[name], index).alias(name) for name in WEATHER_VARIABLES]
        return when(index >= 0, struct(day.alias("obs_date"), *values))

    dates = sequence(lit(period[0]), lit(period[1])).cast("array<string>")
    return parsed_df.withColumns(to_grid_cell(lat, lon)).select(
        *CELL_KEY,
        "response_id",
        col("answer").isNotNull().alias("usable"),
        array_compact(transform(dates, get_observation)).alias("days"),
    )


def first_usable(value: Column | str) -> Column:
    """Aggregate ``parse_weather_responses`` rows to the earliest usable response's ``value``."""
    return min_by(value, when(col("usable"), col("response_id")))


def extract_daily_weather(
    responses: DataFrame, period: tuple[date, date] = WEATHER_PERIOD
) -> DataFrame:
    """Return one row per grid cell and reported day, from the cell's earliest usable response."""
    earliest_df = (
        parse_weather_responses(responses, period)
        .groupBy(*CELL_KEY)
        .agg(*[first_usable(name).alias(name) for name in ("response_id", "days")])
    )
    days = earliest_df.select(*CELL_KEY, "response_id", inline("days"))
    return days.select(
        *CELL_KEY, col("obs_date").cast("date"), "response_id", *WEATHER_VARIABLES
    )


def _parse_json_body(schema: str) -> Column:
    """Parse ``body`` as a struct. Returns null unless it is one JSON object matching ``schema``.

    ``from_json`` alone partially parses truncated input and ignores trailing content. Wrapping the
    body in an envelope turns both cases into parse errors.
    """
    envelope = from_json(
        concat(lit('{"body":'), "body", lit(',"whole":true}')),
        f"body struct<{schema}>, whole boolean, damage string",
        {
            "columnNameOfCorruptRecord": "damage",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        },
    )
    valid_envelopes = F.filter(
        array(envelope), lambda x: x["whole"] & x["damage"].isNull()
    )
    return get(valid_envelopes, 0)["body"]
