"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from starloom.catalog import QUERIES
from starloom.plans.warehouse import Warehouse
from starloom.session import build_session
from tests.support.odd_deliveries import generate_edge_case_tables
from tests.support.rows import write_deliveries
from tests.support.work import event_log_settings

# This zone's daylight saving transition skips midnight, which must not affect any result.
TIME_ZONE = "America/Santiago"

# The tests run many tiny jobs, for which the JVM's optimizing compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE} -Dderby.system.home={temp_dir} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            **event_log_settings(tmp_path_factory.mktemp("events")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def run_query(spark, tmp_path):
    return lambda name, **records: QUERIES[name](
        spark, write_deliveries(tmp_path / "deliveries", **records)
    )


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(test_data):
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def sample(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_deliveries(tmp_path_factory):
    return write_deliveries(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_deliveries(tmp_path_factory):
    return write_deliveries(tmp_path_factory.mktemp("empty"))
