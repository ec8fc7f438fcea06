"""Run all corpus tests with partition coalescing disabled and tiny Arrow batches, so groups split as at scale."""

import pytest

from tests.conftest import get_test_data_path


@pytest.fixture(scope="session")
def medium_tables():
    return get_test_data_path("sf0.1")


@pytest.fixture(autouse=True)
def small_batches(spark, many_partitions):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, "37")
    yield
    spark.conf.unset(conf_key)
