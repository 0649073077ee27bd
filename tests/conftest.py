"""Shared fixtures for the Spark session, sample tables and edge-case tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from roadpulse.session import BROADCAST_BYTES, MIN_CHUNK_ROWS, build_session
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def stressed(spark):
    """Configure the session to simulate a large cluster: chunked series, no broadcast joins, small file splits.

    The session time zone observes daylight saving time, which must not affect wall-clock timestamps.
    """
    overrides = {
        MIN_CHUNK_ROWS.key: 8,
        BROADCAST_BYTES.key: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.files.maxPartitionBytes": 2048,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
