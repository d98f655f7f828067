"""Shared fixtures for the Spark session and the sample databases."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from keywarden import ResultStore, build_session
from keywarden.operators.skew import HOT_KEY_ROWS_SETTING
from tests.awkward import generate_edge_case_tables, write_database
from tests.helpers import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "keywarden-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # Tests run many tiny queries once each, so JIT optimization isn't worth the overhead.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Dderby.stream.error.file={base_dir / 'derby.log'}"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample databases sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_root) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    return str(
        write_database(
            output_dir, generate_edge_case_tables(), like=data_root / "sf0.001"
        )
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_root) -> str:
    return str(
        write_database(tmp_path_factory.mktemp("empty"), {}, like=data_root / "sf0.001")
    )


@pytest.fixture
def store(spark, tmp_path) -> ResultStore:
    return ResultStore(spark, tmp_path / "store")


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large tables: disable auto-broadcast and lower the hot key threshold to 3 rows."""
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["state left in parts", "state compacted at once"])
def any_compaction(request, monkeypatch):
    if request.param == "state compacted at once":
        monkeypatch.setattr("keywarden.sources.store.MAX_PARTS", 2)
