"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lotline.sources.scratch import ScratchDir
from tests.support.tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session in a time zone far from UTC to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    builder = SparkSession.builder.master("local[*]").config(map=spark_conf)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    with ScratchDir(spark, "test") as scratch_dir:
        yield scratch_dir


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with a few thousand rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, ties, malformed data and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
