"""Fixtures that exercise large-scale code paths on small datasets."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskfold.llm.rows import BROADCAST_BYTES_SETTING
from tests.helpers import session_setting


@pytest.fixture
def no_broadcast(spark: SparkSession, hot_groups: None) -> Iterator[None]:
    """Disable size-based broadcasts and treat a group of a dozen rows as skewed."""
    with session_setting(spark, BROADCAST_BYTES_SETTING, -1):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
            yield


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join(request: pytest.FixtureRequest) -> None:
    """Run a test with both broadcast and shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
