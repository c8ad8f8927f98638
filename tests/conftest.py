"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from decoytrail import settings
from tests.odd_tables import make_edge_case_rows, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.001",
        help="folder inside TEST_DATA_DIR on which the queries are checked",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session tuned for many small jobs. It uses a non-UTC time zone to expose zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory of sample tables, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample", "sf0.001")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables from ``odd_tables`` to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, object]], None]) -> None:
    """Lower all size thresholds so that a few dozen rows exercise the code paths for data too large for one task."""
    configure(
        {
            settings.TASK_ROWS_KEY: 12,
            settings.HUB_LINKS_KEY: 6,
            settings.CROWD_SIZE_KEY: 4,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
