from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.builders import TopicFeeder
from tickloom.plans.sampling import ROWS_PER_PIECE_SETTING, VALUES_PER_GROUP_SETTING
from tickloom.queries import catalogue
from tickloom.session import default_settings

# The inputs are too small for the JVM's optimising compiler to pay off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Plan compilation dominates the run time, so share the codegen cache across all tests and streams.
CODEGEN_CACHE_CONFIG = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=CODEGEN_CACHE_CONFIG)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the test data root, which contains one directory of tables per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def query_on(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that runs the named query on the tables given as keyword arguments."""

    def run_query(query_name: str, **tables: pa.Table) -> DataFrame:
        for table_name, table in tables.items():
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        return catalogue()[query_name](spark, str(tmp_path))

    return run_query


@pytest.fixture
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task size thresholds so that small inputs exercise the code paths for large inputs."""
    with default_settings(
        spark, {ROWS_PER_PIECE_SETTING: "40", VALUES_PER_GROUP_SETTING: "40"}
    ):
        yield


@pytest.fixture
def feed(tmp_path: Path) -> TopicFeeder:
    return TopicFeeder(tmp_path / "feed")
