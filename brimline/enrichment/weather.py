"""January weather per grid cell and per outlet. Temperature and rainfall affect beverage demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    col,
    count,
    exists,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from brimline.functions.geo import GRID_CELLS_PER_DEGREE, to_grid_cell
from brimline.operators.frames import materialize
from brimline.operators.lookup import Lookup
from brimline.operators.repair import impute_medians
from brimline.sources.responses import CELL_KEY, first_usable, parse_weather_responses

WEATHER_COLUMNS = [
    "weather_temp_jan_avg",
    "weather_temp_jan_max",
    "weather_precip_jan_total",
]


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Reduce each response to mean and max temperature and total rainfall before any shuffle.

    Nulls are dropped from each series independently. An empty series yields null, not 0.
    """
    temperatures = array_compact("days.temperature_2m_mean")
    rainfall = array_compact("days.precipitation_sum")
    metrics = [
        try_divide(_array_sum(temperatures), size(temperatures)),
        array_max(temperatures),
        when(size(rainfall) > 0, _array_sum(rainfall)),
    ]
    return (
        parse_weather_responses(responses)
        .withColumns(dict(zip(WEATHER_COLUMNS, metrics)))
        .drop("days")
    )


def build_first_valid_response_aggs() -> list[Column]:
    """Build aggregate expressions that select a cell's earliest valid response summary."""
    return [
        first_usable(name).alias(name) for name in ["response_id", *WEATHER_COLUMNS]
    ]


def aggregate_weather_by_cell(responses: DataFrame) -> DataFrame:
    """Return one row per cell with a valid response, even if the response has no values."""
    valid_df = summarize_responses(responses).where("usable")
    return (
        valid_df.groupBy(*CELL_KEY)
        .agg(*build_first_valid_response_aggs())
        .drop("response_id")
    )


def get_cell_request_status(outlets: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the cells containing outlets, and whether each is ``answered`` or needs a retry."""
    answered_cells = aggregate_weather_by_cell(responses).select(
        *CELL_KEY, lit(True).alias("answered")
    )
    cells = _with_grid_cell(outlets).groupBy(*CELL_KEY).agg(count("*").alias("outlets"))
    return cells.join(answered_cells, list(CELL_KEY), "left").select(
        *CELL_KEY,
        (col("cell_lat") / GRID_CELLS_PER_DEGREE).alias("grid_lat"),
        (col("cell_lon") / GRID_CELLS_PER_DEGREE).alias("grid_lon"),
        "outlets",
        col("answered").isNotNull().alias("answered"),
    )


def join_weather_to_outlets(outlets: DataFrame, weather_cells: DataFrame) -> DataFrame:
    """Join weather to outlets by grid cell. Impute nulls with the median over outlets, not cells."""
    weather_lookup = Lookup.of(weather_cells, *CELL_KEY)
    has_nulls = exists(array(*WEATHER_COLUMNS), isnull).alias("imputed")
    joined_df = weather_lookup.join(_with_grid_cell(outlets)).select(
        "outlet_id", *WEATHER_COLUMNS, has_nulls
    )
    return impute_medians(materialize(joined_df), WEATHER_COLUMNS)


def _with_grid_cell(outlets: DataFrame) -> DataFrame:
    return outlets.withColumns(to_grid_cell(col("latitude"), col("longitude")))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
