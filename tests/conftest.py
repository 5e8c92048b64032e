"""Shared fixtures for the Spark session and test directories."""

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from punctual.session import build_session
from punctual.sources.folders import Folder
from punctual.sources.warehouse import Warehouse
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot
from tests.samples import LandingFixture


class FlightHistory(NamedTuple):
    """A snapshot directory and its silver rows, used to compute expected results."""

    folder: str
    rows: list[dict]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        # Tests that delete shuffle output can trigger many consecutive retries of the same stage.
        "spark.stage.maxConsecutiveAttempts": "50",
        # Disable the C2 JIT compiler: its overhead outweighs the benefit for many tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use four cores and retry each failed task once.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the snapshots")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(
    data_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    return {
        "ordinary": data_dir / "sf0.001",
        "odd": write_snapshot(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["ordinary", "odd"])
def history(
    request: pytest.FixtureRequest, snapshots: dict[str, Path]
) -> FlightHistory:
    snapshot_dir = snapshots[request.param]
    return FlightHistory(
        str(snapshot_dir),
        pq.read_table(snapshot_dir / "silver_flights.parquet").to_pylist(),
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Folder:
    return Folder(spark, str(tmp_path / "folder"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFixture:
    return LandingFixture(spark, tmp_path / "warehouse" / "landing")
