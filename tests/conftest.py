"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from frostline.session import build_session, overridden
from frostline.sources.tables import READING_LINES, READINGS, TEXT_LINES, TOPIC_RECORDS
from tests.tables import (
    SPLIT_SETTINGS,
    LandingZone,
    generate_edge_case_tables,
    write_table,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[8,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={scratch_dir}",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone or Arrow batch boundaries.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    session = build_session("frostline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["whole", "split"])
def either_way(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with default settings, then with small splits and multiple batches."""
    with overridden(spark, SPLIT_SETTINGS if request.param == "split" else {}):
        yield


@pytest.fixture
def splitting(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, SPLIT_SETTINGS):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table, rows in generate_edge_case_tables().items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in generate_edge_case_tables():
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def readings_in(spark: SparkSession, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path, READINGS)


@pytest.fixture
def lines_in(spark: SparkSession, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path, READING_LINES)


@pytest.fixture
def text_in(spark: SparkSession, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path, TEXT_LINES)


@pytest.fixture
def topic_in(spark: SparkSession, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path, TOPIC_RECORDS)
