"""Shared fixtures for the Spark session and sample data directories."""

import os

import pytest

from tabwright.session import build_session
from tests.tables import copy_tables, damaged


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results are defined in UTC and must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # AQE would otherwise coalesce small test tables into one partition and hide bugs.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = build_session("tabwright-tests", cores=os.cpu_count(), settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def damaged_dir(tiny_dir, tmp_path_factory):
    return copy_tables(tiny_dir, tmp_path_factory.mktemp("damaged"), damaged)


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return copy_tables(
        tiny_dir, tmp_path_factory.mktemp("empty"), lambda _, table: table[:0]
    )
