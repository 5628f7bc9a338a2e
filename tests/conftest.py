from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from tests.awkward_feeds import write_edge_case_feeds
from tidegate.session import BROADCAST_ROWS_KEY, ROWS_PER_TASK_KEY, build_session

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "tidegate tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Dderby.system.durability=test -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of sample feeds with a few thousand rows each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small generated feeds with a hot key, tied and out-of-order timestamps, and malformed records."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_feeds(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of feeds with no rows."""
    data_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_feeds(data_dir, rows=0)
    return str(data_dir)


@pytest.fixture
def cramped(spark: SparkSession) -> Iterator[SparkSession]:
    """Session that simulates large inputs by targeting 12 rows per task and disabling broadcasts."""
    conf_overrides = {
        ROWS_PER_TASK_KEY: "12",
        BROADCAST_ROWS_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield spark
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["spark", "cramped"])
def any_scale(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the query plans for small and large inputs."""
    return request.getfixturevalue(request.param)
