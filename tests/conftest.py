"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from shelfcast.session import build_session
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # As on a cluster, workers must not be able to import the package from their working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-sized sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def seasonal_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("seasonal"), **datasets.make_seasonal_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))
