"""Shared fixtures: one local Spark session and the folder of input tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from quantlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="quantlake-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quantlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tables_odd() -> str:
    folder = f"{data_root()}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no folder of dirty tables next to the scale folders")
    return folder


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
