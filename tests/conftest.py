"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ordermill.runtime.session import get_session
from ordermill.sources.warehouse import Warehouse
from tests import awkward_data
from tests.builders import settings, write_data_folder


@pytest.fixture(scope="session")
def spark():
    """Return a local session with an unusual UTC offset to expose time-zone-dependent results."""
    return get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def as_at_scale(spark):
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large inputs."""
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_scale_conf):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_scale(request):
    """Run a test twice, with the query plans for small inputs and for large inputs."""
    if request.param == "large":
        request.getfixturevalue("as_at_scale")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a small, realistic dataset (sf0.001)."""
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Return the path to the sf0.01 dataset, which is large enough to test estimates and models."""
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def largest_sample_dir():
    """Return the path to the sf0.1 dataset, for models that learn from rare words or events."""
    return _sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return the path to a dataset with extreme values, ties and hot keys."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return the path to a dataset with dashboard views but no orders."""
    data_dir = tmp_path_factory.mktemp("empty")
    return write_data_folder(
        data_dir, dashboard_views=awkward_data.generate_tables()["dashboard_views"]
    )
