import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_tables import write_dirty_tables
from tests.support import LARGE_INPUT_PLANS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a zone far from UTC to catch jobs that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_tables(Path(tiny_dir), dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def many_slices(spark):
    with settings(spark, LARGE_INPUT_PLANS):
        yield
