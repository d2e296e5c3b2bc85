"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barmill.schemas import DATASET_SCHEMAS
from barmill.session import build_session
from tests.awkward_dataset import write_edge_case_dataset
from tests.builders import make_arrow_table, write_test_file


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC session to expose time zone bugs. Failed tasks are retried once."""
    session = build_session(
        "barmill-tests",
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in DATASET_SCHEMAS:
        write_test_file(data_dir, f"{name}.parquet", make_arrow_table(name, []))
    return str(data_dir)
