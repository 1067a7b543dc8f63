"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rewardlens.session import build_session
from tests.support.session import settings
from tests.support.tables import MessyTableGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual time zone so that any time-zone-dependent result fails its test.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def cluster_like(spark):
    """Force production-like plans on small inputs: shuffle joins and many partitions."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        },
    ):
        yield spark


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic dataset of about five thousand referrals."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def mess_rows() -> dict:
    return MessyTableGenerator(seed=1).tables()


@pytest.fixture(scope="session")
def mess(tmp_path_factory, mess_rows) -> str:
    """Return the path to a small dataset with many ties, duplicates and malformed values."""
    return write_tables(tmp_path_factory.mktemp("mess"), **mess_rows)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
