"""Shared Spark session and data fixtures for the test suite."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from brimline.cleaning.raw_data import RawData
from brimline.operators.frames import materialize
from brimline.queries import sql
from brimline.session import build_session
from brimline.sources.files import Folder
from brimline.sources.inputs import Inputs
from brimline.sources.lake import Lake
from tests import odd_tables
from tests.support import data_dir, run_sql


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, odd_dir: str) -> RawData:
    return RawData.from_tables(Inputs(spark, odd_dir))


@pytest.fixture(scope="session")
def features(spark: SparkSession) -> DataFrame:
    matrix = run_sql(sql.build_statement("feature_matrix"), data_dir("sf0.01"))
    return materialize(spark.createDataFrame(matrix))


@pytest.fixture(scope="session")
def points() -> np.ndarray:
    """Return the standardized feature matrix (z-scores), sorted by outlet id."""
    z_scores = run_sql(
        sql.build_statement("standardize"), data_dir("sf0.01")
    ).to_pandas()
    return z_scores.set_index("outlet_id").sort_index().to_numpy()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
