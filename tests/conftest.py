"""Fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from crossline.operators import skew
from crossline.session import build_session, session_options
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

DATA_DIR_ENV_VAR = "TEST_DATA_DIR"


def pytest_configure():
    if not os.environ.get(DATA_DIR_ENV_VAR):
        raise pytest.UsageError(
            f"set {DATA_DIR_ENV_VAR} to the folder that holds sf0.001 and sf0.01"
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Results must not depend on the session time zone. This one has a 45-minute offset and
            # switches to daylight-saving time on 2025-09-28, in the middle of the test data.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_pieces(spark):
    """Lower the hot-key threshold so that even keys with few rows are split and salted."""
    with session_options(spark, {skew.HOT_KEY_ROWS_SETTING: "5"}):
        yield


@pytest.fixture
def as_if_large(spark, tiny_pieces, monkeypatch):
    """Force the query plans used for large inputs: lower the hot-key threshold and disable broadcast joins."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ[DATA_DIR_ENV_VAR], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ[DATA_DIR_ENV_VAR], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
