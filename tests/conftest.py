"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from snapsift.layout import Layout
from snapsift.runtime.scratch import cleanup_scratch
from snapsift.runtime.session import build_local_session
from tests import awkward_site
from tests.support import write_tables

TEST_SETTINGS = {
    # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # The tests run thousands of short jobs, whose UI history would otherwise fill the default heap.
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
    "spark.driver.memory": "3g",
}


@pytest.fixture(scope="session")
def spark():
    session = build_local_session(8, TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    cleanup_scratch()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_site.tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def layout(tmp_path) -> Layout:
    return Layout(f"{tmp_path}/in/", f"{tmp_path}/out/")
