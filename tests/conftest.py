"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from larkspur.session import build_session, configured
from larkspur.settings import BROADCAST_BYTES, GROUP_ROWS

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    """Return the path to the small dataset, preferring the variant with extra nulls and duplicates if it exists."""
    return str(data_root / ("odd" if (data_root / "odd").is_dir() else "sf0.01"))


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    """Return the path to a dataset large enough to evaluate model quality."""
    return str(data_root / "sf0.1")


@pytest.fixture
def cluster_plans(spark):
    """Lower the size thresholds so that a few hundred rows trigger the plans for large groups and lookups."""
    overrides = {
        GROUP_ROWS.key: "40",
        BROADCAST_BYTES.key: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    with configured(spark, overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with the default plans and again with `cluster_plans`."""
    if request.param == "huge":
        request.getfixturevalue("cluster_plans")
