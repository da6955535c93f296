"""Fixtures for the Spark session and the datasets used in end-to-end query tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tweetloom.operators.skew import HOT_KEY_ROWS_CONF
from tweetloom.session import get_session, settings

# Simulate heavily skewed data that is too large to broadcast, in a time zone far from UTC.
STRESS_CONF = {
    HOT_KEY_ROWS_CONF: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        local_cores=4,
        overrides={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def strained(spark) -> Iterator[None]:
    with settings(spark, STRESS_CONF):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Provide the sample tables with default settings, then edge-case tables with `STRESS_CONF`."""
    if request.param == "odd":
        request.getfixturevalue("strained")
    return request.getfixturevalue(f"{request.param}_dir")
