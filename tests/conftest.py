"""Fixtures for the shared Spark session, sample tables and configs that force large-data paths."""

import os
from pathlib import Path

import pytest

from billsift.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    NON_DEFAULT_CONF,
    session_settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", options)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    with session_settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield


@pytest.fixture(params=["default", "unusual"])
def in_any_session(request, spark):
    with session_settings(
        spark, NON_DEFAULT_CONF if request.param == "unusual" else {}
    ):
        yield
