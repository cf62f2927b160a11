"""Exact quantiles match NumPy for all three computation strategies."""

import numpy as np
import pandas as pd
import pytest

from brimline.operators.frames import materialize
from brimline.operators.quantiles import (
    column_medians,
    column_quantiles,
    exact_quantiles,
)
from brimline.session import QUANTILE_BUFFER
from tests.support import collect_by_key, settings

PROBABILITIES = [0.9, 0.0, 0.25, 0.5, 0.5001, 1.0]
BUFFER_SIZE_BY_STRATEGY = {
    "buffered": 10**6,
    "bracketed": 20_000,
    "ranked in slices": 10,
}


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(7)
    return {
        "smooth": rng.lognormal(size=40_001),
        "one hot value": np.r_[np.full(12_000, 2.5), rng.normal(2.5, 3, size=13_000)],
        None: np.r_[np.zeros(6_000), np.full(6_000, 1e12)],
        "three": np.array([10.0, 20.0, 60.0]),
        "one": np.array([-4.0]),
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    values = pd.concat(
        pd.DataFrame({"name": name, "value": x}) for name, x in groups.items()
    )
    missing_values = [("three", None), ("three", float("nan")), ("only gaps", None)]
    schema = "name string, value double"
    dfs = [spark.createDataFrame(data, schema) for data in (values, missing_values)]
    return materialize(dfs[0].union(dfs[1]))


@pytest.mark.parametrize("way", BUFFER_SIZE_BY_STRATEGY)
def test_grouped_quantiles_match_numpy(spark, rows, groups, way):
    with settings(spark, {QUANTILE_BUFFER.setting: BUFFER_SIZE_BY_STRATEGY[way]}):
        actual = collect_by_key(
            exact_quantiles(rows, "value", PROBABILITIES, ["name"]), "name", "quantiles"
        )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12
        ), name


@pytest.mark.parametrize("way", BUFFER_SIZE_BY_STRATEGY)
def test_column_quantiles_match_numpy(spark, rows, groups, way):
    with settings(spark, {QUANTILE_BUFFER.setting: BUFFER_SIZE_BY_STRATEGY[way]}):
        actual = column_quantiles(rows, "value", PROBABILITIES)
    expected = np.quantile(np.concatenate(list(groups.values())), PROBABILITIES)
    assert actual == pytest.approx(expected, rel=1e-12)


def test_all_null_column_returns_none(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "gaps double, whole int")
    assert column_quantiles(df, "gaps", [0.1, 0.9]) == [None, None]
    assert column_medians(df, ["gaps", "whole"]) == {"gaps": None, "whole": 1.5}
