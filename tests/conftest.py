"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.messy_tables import generate_messy_feeds, generate_messy_lines
from tests.support import CLUSTER_PLAN_CONF, write_parquet_tables
from wreckoner.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving time to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_parquet_tables(
        tmp_path_factory.mktemp("messy"),
        generate_messy_feeds(1),
        generate_messy_lines(1),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_parquet_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture(params=["small", "cluster"])
def either_route(request):
    """Run a test twice: with the default small-input plan and with the cluster-scale plan."""
    if request.param == "cluster":
        request.getfixturevalue("as_on_a_cluster")
