import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from filmledger.operators.skew import HOT_KEY_ROWS_CONF
from filmledger.session import start_session
from filmledger.settings import SparkSettings
from filmledger.sources.inputs import TABLES
from filmledger.sources.scratch import Workspace
from tests.effort import ShuffleMetrics
from tests.odd_tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # This zone has DST transitions within the test dates, which must not affect any result.
        "spark.sql.session.timeZone": "America/Havana",
    }
    return start_session(
        SparkSettings(master="local[*]", shuffle_partitions=8, log_level="OFF"), options
    )


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, duplicates and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in TABLES}, files=1
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_properties(properties: dict[str, str]) -> None:
        for key, value in properties.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_properties
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def properties_of_large_tables() -> dict[str, str]:
    """Return config that forces large-table plans: many partitions, salted keys, shuffle joins."""
    return {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_CONF: "10",
    }


@pytest.fixture
def as_if_large(configure, properties_of_large_tables) -> None:
    """Apply ``properties_of_large_tables`` for the duration of one test."""
    configure(properties_of_large_tables)


@pytest.fixture
def effort(monkeypatch: pytest.MonkeyPatch) -> ShuffleMetrics:
    """Collect shuffle metrics for every DataFrame passed to ``Workspace.store`` during a test."""
    metrics = ShuffleMetrics()
    original_store = Workspace.store

    def measure_and_store(workspace, df):
        metrics.add(df)
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", measure_and_store)
    return metrics
