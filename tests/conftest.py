"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward_tables import build_rows, write_tables
from twotrack.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Queries on small tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC",
        # The UTC+05:30 offset exposes date and hour calculations that wrongly depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as 'sf0.01' to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), build_rows())


@pytest.fixture(scope="session", params=["awkward", "sf0.01"])
def data_dir(
    request: pytest.FixtureRequest, awkward_dir: str, sample_dir: Callable[[str], str]
) -> str:
    """Parametrize a test over the edge-case and sample data directories."""
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)
