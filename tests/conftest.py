"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests import awkward_data
from tests.support import MULTI_PARTITION_CONF
from tillhouse.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop_dir():
    """Return a data directory with about 20,000 raw orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a small data directory with hot keys and edge-case values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_data.write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    data_dir = tmp_path_factory.mktemp("empty")
    awkward_data.write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session configuration for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(settings):
    """Keep small inputs in many partitions and disable automatic broadcast joins to mimic a full-scale run."""
    settings(MULTI_PARTITION_CONF)
