"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from tests import awkward_tables
from tests.support import override_spark_conf, write_tables
from tillbook.operators import joins
from tillbook.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return get_session(
        "tillbook-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            # A time zone with DST exposes accidental conversions of naive timestamps to timezone-aware ones.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Directory of small edge-case tables with nulls, duplicates, ties, hot keys and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.build())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing so small inputs get the same plans as large ones."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, overrides):
        yield
