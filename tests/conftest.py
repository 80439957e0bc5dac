"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from corater.session import get_spark_session
from tests import odd_tables
from tests.support import large_data_paths

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session, tuned for many very small jobs, in a time zone far from UTC."""
    session = get_spark_session(
        "corater tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def get_test_dataset_dir(name: str) -> str:
    """Return the directory of the named dataset under ``TEST_DATA_DIR``."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the dataset {name}.", False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest of the supplied datasets."""
    return get_test_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A supplied dataset that is large enough to evaluate model accuracy."""
    return get_test_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small edge-case dataset with nulls, duplicates, extreme ids and malformed lines."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset whose tables are all empty."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force a test to use the code paths for large datasets."""
    with large_data_paths(spark):
        yield
