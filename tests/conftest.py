"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterhouse.operators.ordered import MIN_SLICE_ROWS_SETTING
from meterhouse.session import create_session
from tests.made_up import DirtyDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone with daylight saving time, which must not affect results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.driver.memory": "4g",
        # Tests run a lot of generated code on few rows, so full JIT optimization would never pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to a standard dataset with a few thousand trips."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path to a standard dataset with enough trips for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the path to a standard dataset with enough trips to detect weather effects."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_rows() -> dict[str, list[dict]]:
    """Generate synthetic dirty rows, keyed by table name."""
    return DirtyDataGenerator().tables()


@pytest.fixture(scope="session")
def messy_dir(
    tmp_path_factory: pytest.TempPathFactory, messy_rows: dict[str, list[dict]]
) -> str:
    """Write the synthetic dirty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small tables exercise the skew-handling code path."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
