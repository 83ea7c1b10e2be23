"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foldsmith.session import (
    BROADCAST_BYTES,
    CORES_PER_MERGE,
    HOT_GROUP_ROWS,
    build_session,
)
from foldsmith.sources.workspace import Workspace
from tests.awkward import write_edge_case_tables
from tests.helpers import settings_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_dir), data_dir, empty_features=True)
    return str(data_dir)


@pytest.fixture(scope="session")
def filled_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case tables without all-null features, for jobs that need complete rows."""
    data_dir = tmp_path_factory.mktemp("filled")
    write_edge_case_tables(Path(small_dir), data_dir, empty_features=False)
    return str(data_dir)


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    with settings_of(
        spark, {HOT_GROUP_ROWS: 20, BROADCAST_BYTES: 0, CORES_PER_MERGE: 1}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default size thresholds and once with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
