"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.builders import settings, write_tables
from txrisk.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "txrisk tests",
        {
            "spark.master": "local[3]",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler: its overhead outweighs the gain for short jobs on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(base_dir / "scratch"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Tests that count rows read and written need the metrics of completed stages.
            "spark.ui.retainedStages": "100000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module", autouse=True)
def far_from_utc(spark) -> Iterator[None]:
    """Run all tests with a fractional-hour UTC offset, since results must not depend on the session time zone."""
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, awkward.LARGE_INPUT_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
