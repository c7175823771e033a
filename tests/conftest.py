from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_rows
from tests.support import Dataset, write_tables
from topicmill.plans import catalog

# Task startup and code compilation dominate the runtime on tables this small.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
SMALL_TABLE_SPARK_CONF = {
    "spark.default.parallelism": "2",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A SparkSession with a Turkish locale and a half-hour UTC offset, to catch results that depend on either."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Duser.language=tr -Duser.country=TR {FAST_JVM_OPTIONS}",
        )
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SMALL_TABLE_SPARK_CONF)
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def open_dataset(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[Path], Dataset]:
    """A Dataset factory. When most of the suite is selected, it runs all queries concurrently up front for speed."""

    def load_dataset(data_dir: Path) -> Dataset:
        dataset = Dataset(spark, data_dir)
        if len(request.session.items) > 2 * len(catalog.queries()):
            dataset.run_side_by_side(catalog.queries().values())
        return dataset

    return load_dataset


@pytest.fixture(scope="session")
def generated(open_dataset: Callable[[Path], Dataset]) -> Dataset:
    """Generated tables with enough rows to train models on."""
    return open_dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(
    open_dataset: Callable[[Path], Dataset], tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """Small hand-written tables covering malformed records, ties and duplicates."""
    return open_dataset(
        write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows.TABLES)
    )


@pytest.fixture(scope="session")
def empty(
    open_dataset: Callable[[Path], Dataset], tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    return open_dataset(
        write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(awkward_rows.TABLES, ())
        )
    )


@pytest.fixture(params=["awkward", "generated"])
def data(request: pytest.FixtureRequest) -> Dataset:
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
