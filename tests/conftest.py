"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskfold.operators.skew import SLICE_ROWS_SETTING
from riskfold.runtime import build_session
from tests.awkward_tables import write_skewed_copy
from tests.helpers import session_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path of the dataset with 1,000 census records."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path of the dataset with 10,000 census records, enough to evaluate model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(
    spark: SparkSession, tiny_data: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Copy the tiny dataset, adding nulls, duplicates and hot keys that account for a third of the rows."""
    return write_skewed_copy(tiny_data, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task row threshold to 12 so that small datasets exercise the skew-handling code paths."""
    with session_setting(spark, SLICE_ROWS_SETTING, 12):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without hot group splitting."""
    if request.param == "split groups":
        request.getfixturevalue("hot_groups")
