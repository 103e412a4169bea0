"""Shared fixtures: a session-scoped SparkSession and the datasets used to test the plans."""

import os
import uuid
from pathlib import Path

import pytest

from closebook.session import build_session
from tests.support.awkward import build_edge_case_tables, write_tables
from tests.support.datasets import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving to expose unintended date and timestamp shifts.
        "spark.sql.session.timeZone": "Europe/Paris",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("closebook-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session_settings(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return Dataset(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Dataset(
        write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request):
    return request.getfixturevalue(request.param)
