"""Shared fixtures for Spark sessions, test data and warehouses."""

import os

import pytest
from pyspark.sql import SparkSession

from candlewick.operators.skew import HOT_ROWS_SETTING
from candlewick.runtime import start_spark
from candlewick.schemas import INPUTS
from candlewick.sources.scratch import CHECKPOINT_SETTING
from candlewick.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.messy import generate_messy_tables
from tests.rows import append_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = start_spark("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def skewed_spark(spark) -> SparkSession:
    """A session with a low hot-key threshold and no coalescing, so split ranges stay separate."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS_SETTING, "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "skewed_spark"])
def either_spark(request) -> SparkSession:
    """Run a test on both the default and the skew-handling code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("messy")
    for table, rows in generate_messy_tables(seed=1).items():
        append_input_file(folder, table, rows[::2])
        append_input_file(folder, table, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in INPUTS:
        append_input_file(folder, table, [])
    return str(folder)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that writes input tables, runs a query on them and checks the result."""

    def assert_query_result(query, expected: list[tuple], **inputs: list) -> None:
        for table, rows in inputs.items():
            append_input_file(tmp_path, table, rows)
        assert_same_rows(query(spark, str(tmp_path)).collect(), expected)

    return assert_query_result
