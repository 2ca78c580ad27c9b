"""Fixtures for the shared Spark session, sample datasets, and per-test input and output directories."""

import os
from pathlib import Path

import pytest

from riskweave.cluster import CHECKPOINT_DIR_KEY, build_session
from riskweave.sources.paths import SharedPath
from tests.support import InputTables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="the subfolder of TEST_DATA_DIR on which jobs are compared with SQL, or 'empty' for tables without rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # Tests run many short queries, so the JVM's optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.log.level": "ERROR",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    """Path to a sample dataset with about 500 borrowers and 3,000 transactions."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    """Path to a sample dataset with about 5,000 borrowers and 30,000 transactions."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, spark, data_root, tmp_path_factory):
    """Path to the ``--tables`` dataset. Defaults to the dirty dataset (``odd``) if present, else the medium sample."""
    dataset = request.config.getoption("tables", None) or (
        "odd" if (data_root / "odd").exists() else "sf0.01"
    )
    if dataset == "empty":
        return InputTables(
            tmp_path_factory.mktemp("empty"), data_root / "sf0.001"
        ).emptied()
    return str(data_root / dataset)


@pytest.fixture
def tables(tmp_path, small):
    return InputTables(tmp_path / "inputs", Path(small))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "outputs")


@pytest.fixture
def folder(spark, out):
    return SharedPath(spark, out)
