"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.support.awkward import make_edge_case_tables
from tests.support.frames import write_tables
from wakeline.session import build_session
from wakeline.sources.tables import TARGET_INTERVALS

JVM_OPTIONS = (
    # Plans on small data run once, so optimising their bytecode costs more than it saves.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def recorded(test_data) -> str:
    """Path to a realistic dataset for a fleet of about 100 robots."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small fleet dataset of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def short_intervals(tmp_path_factory) -> str:
    """Path to the edge-case dataset with a few short intervals, leaving most samples unmatched."""
    intervals = [(1, -30, -10, "a"), (2, -8, 20, "a"), (3, 4090, 4100, "b")]
    tables = make_edge_case_tables() | {TARGET_INTERVALS: intervals}
    return write_tables(tmp_path_factory.mktemp("short_intervals"), tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )


@pytest.fixture(params=["recorded", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def many_partitions(spark):
    """Spark session configured to use many input splits and shuffle partitions on tiny inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)
