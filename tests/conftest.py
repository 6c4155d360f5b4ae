"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import awkward_folder
from tillstar.operators.quantiles import MAX_VALUES_IN_MEMORY_SETTING
from tillstar.operators.ranges import MIN_RANGE_ROWS_SETTING
from tillstar.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def large_input_settings():
    """Return settings that force the large-input code paths: salted joins, many ranges and distributed quantiles."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        MIN_RANGE_ROWS_SETTING: "3",
        MAX_VALUES_IN_MEMORY_SETTING: "0",
    }


@pytest.fixture
def as_if_large(spark, large_input_settings):
    with overridden(spark, large_input_settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Parametrize a test to run on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
