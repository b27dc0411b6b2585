"""Shared fixtures: one local Spark session and the test-table folders.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable."""

from __future__ import annotations

import os
import tempfile

import pytest

from tidemark.session import build_session, default_checkpoint_dir


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tidemark-tests", master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    default_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.01")
