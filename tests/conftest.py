"""Fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from haulsight.session import SESSION_SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.events import event_log_settings
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.driver.memory", "2g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC -Xms2g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config(map=event_log_settings(tmp_path_factory.mktemp("events")))
        # Results must not depend on the session time zone. This one has a DST gap on 2025-03-09.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a directory of realistic tables, large enough for model evaluation."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates, boundary values and malformed payloads."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table, rows in generate_edge_case_tables(seed=1).items():
        write_table(table.path(data_dir), table, rows)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory with an empty version of every input table."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in generate_edge_case_tables(seed=1):
        write_table(table.path(data_dir), table, [])
    return data_dir
