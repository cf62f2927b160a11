"""Test column expressions against hand-computed values and their Python equivalents."""

import csv
import io
import random
import sys
from datetime import UTC, date, datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from brimline.functions import categories, dates, geo, numbers, text


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(expression(col("value"))).toArrow().column(0).to_pylist()


def test_strip_removes_only_unicode_whitespace(spark):
    # Python also treats the four ASCII separator controls as whitespace; Unicode does not.
    spaces = set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - set(
        "\x1c\x1d\x1e\x1f"
    )
    padded = [f"{space}a b{space}" for space in spaces]
    assert evaluate(spark, text.strip, padded) == ["a b"] * len(spaces)
    unchanged = [None, "", "é", "~x~", "\u200bx", "\x1cx"]
    assert evaluate(spark, text.strip, unchanged) == unchanged


def test_missing_text(spark):
    assert (
        evaluate(spark, text.is_missing_text, [None, "", " \xa0", "NaN"]) == [True] * 4
    )
    assert evaluate(spark, text.is_missing_text, [" nan", "nano", "é"]) == [False] * 3


def test_matches_requires_full_match(spark):
    cases = {
        "OUT_00001": True,
        "OUT_000011": False,
        "OUT_00001\n": False,
        "x": True,
        None: False,
    }
    assert evaluate(spark, lambda v: text.matches(v, r"OUT_\d{5}|x"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trips_python_csv_writer(spark, quoting):
    rng = random.Random(1)
    values = ["".join(rng.choices('a,," é', k=rng.randrange(5))) for _ in range(300)]
    records = [rng.choices(values, k=rng.randint(1, 6)) for _ in range(500)]
    records.append(['",' * 50_000, "after a very long value"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert evaluate(spark, text.csv_fields, buffer.getvalue().splitlines()) == records


def test_numbers_are_parsed_strictly(spark):
    doubles = {
        " -1.5e2 ": -150.0,
        ".5": 0.5,
        "7.": 7.0,
        "1,250.50": None,
        "1d": None,
        "inf": None,
    }
    assert evaluate(spark, numbers.parse_double, doubles) == list(doubles.values())
    integers = {
        "2024.0": 2024,
        "2.024e3": 2024,
        "2024.5": None,
        "3000000000": None,
        "1e999": None,
    }
    assert evaluate(spark, numbers.parse_int, integers) == list(integers.values())


def test_rounding_matches_numpy(spark):
    values = [1.015, 0.125, 0.375, 2.675, -0.005, 1234.565]
    rounded = evaluate(spark, lambda v: numbers.round_half_even(v, 2), values, "double")
    assert rounded == np.round(values, 2).tolist()


def test_clip_preserves_null(spark):
    clipped = evaluate(
        spark, lambda v: numbers.clip(v, 1.0, 2.0), [0.0, 1.5, 3.0, None], "double"
    )
    assert clipped == [1.0, 1.5, 2.0, None]


def test_parses_only_supported_date_formats_as_utc(spark):
    day = datetime(2024, 3, 9, tzinfo=UTC)
    cases = {
        "2024-03-09": day,
        "3/9/2024": day,
        "2024-03-09T14:30:00Z": day.replace(hour=14, minute=30),
        "2023-02-29": None,
        "2024-03-09 14:30:00": None,
        "9.3.2024": None,
    }
    assert evaluate(spark, dates.parse_utc_timestamp, cases) == list(cases.values())
    assert evaluate(spark, dates.utc_date, [day], "timestamp") == [date(2024, 3, 9)]


def test_haversine_matches_known_equatorial_distances(spark):
    zero = lit(0.0)
    distance_from_origin = partial(geo.haversine_km, zero, zero, zero)
    distances = evaluate(spark, distance_from_origin, [1.0, 180.0], "double")
    assert distances == pytest.approx([111.194927, 20015.086796])


def test_grid_cells_round_half_to_even(spark):
    latitudes = [7.125, 7.375, 1e300]
    cells = evaluate(
        spark, lambda v: geo.to_grid_cell(v, v)["cell_lat"], latitudes, "double"
    )
    assert cells == [142, 148, None]


def test_one_hot_flags_have_snake_case_names_and_are_never_null(spark):
    flags = categories.build_flag_names("in_", ["North-Western"])
    values = ["North-Western", "x", None]
    actual = evaluate(
        spark, lambda v: categories.one_hot_encode(v, flags)["in_north_western"], values
    )
    assert actual == [True, False, False]
