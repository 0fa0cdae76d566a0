"""Shared Spark session and dataset fixtures."""

import os

import pytest

from skyledger.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # On tables this small, file listing jobs, compilation and plan descriptions dominate runtime.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
    }
    session = build_session("skyledger tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the small sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def network_dir():
    """Return the path to a dataset large enough to evaluate statistical estimates."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    """Return the path to a copy of the sample dataset with edge-case rows added to every table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_dataset(sample_dir, data_dir)
    return str(data_dir)


@pytest.fixture
def at(tmp_path):
    """Return a function that builds paths in a temp directory whose name requires URI escaping."""
    return lambda name: str(tmp_path / "état 1+1" / name)
