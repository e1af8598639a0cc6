"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from faremill.session import build_session, overridden
from faremill.sources.data_folder import DataFolder
from faremill.sources.topics import FolderTopic
from faremill.streaming.workspace import Workspace
from tests.odd_tables import write_edge_case_tables
from tests.tables import ZONES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Has a DST gap at 2:00 on 2023-03-12, to verify that no result depends on the time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("faremill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def configure(spark):
    """Return a function that overrides session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes rows, keyed by table name, to a new data folder."""

    def write(**rows_by_table):
        folder = write_tables(
            tmp_path_factory.mktemp("tables"), **{"zone_lookup": ZONES} | rows_by_table
        )
        return DataFolder(spark, folder)

    return write


@pytest.fixture(scope="session")
def odd(spark, odd_dir):
    return DataFolder(spark, odd_dir)


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="session")
def zones(odd):
    return odd.zones()


@pytest.fixture
def workspace(tmp_path):
    return Workspace(str(tmp_path / "streams"), trigger_seconds=None)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")
