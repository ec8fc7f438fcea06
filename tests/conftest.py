"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.rough_tables import write_dirty_tables
from wattshed.config import Settings
from wattshed.runtime import build_session, cleanup_scratch
from wattshed.sources.lake import Lake

pytest.register_assert_rewrite("tests.support")

TEST_SESSION = {
    # Use a time zone with daylight saving time to catch results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/Denver",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # Test inputs are too small to justify the overhead of the optimizing JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("wattshed tests", "local[*]", TEST_SESSION)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    cleanup_scratch(session)


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables():
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def rough_tables(small_tables, tmp_path_factory):
    return write_dirty_tables(small_tables, str(tmp_path_factory.mktemp("rough")))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, Settings(root=str(tmp_path / "lake")))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small groups span partitions as they would at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
