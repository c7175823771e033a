"""Test helpers for writing small tables, running queries on them and comparing rows."""

from __future__ import annotations

import math
from collections import defaultdict, namedtuple
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.sources import tables
from topicmill.sources.snapshots import Snapshot, SnapshotTable

TABLES_BY_NAME = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}

Query = Callable[[SparkSession, str], DataFrame]


def write_table(path: Path, name: str, rows: Iterable[tuple]) -> str:
    """Write rows to Parquet with the schema of table ``name``, using naive timestamps as the generated tables do."""
    schema = to_arrow_schema(
        StructType.fromDDL(
            TABLES_BY_NAME[name].columns.replace("timestamp", "timestamp_ntz")
        )
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> Path:
    for name, rows in rows_by_table.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return folder


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as named tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row_type = namedtuple("Row", table.column_names, rename=True)

    def to_naive_utc(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return [
        row_type(*map(to_naive_utc, values))
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


class Dataset:
    """A directory of Parquet tables. Query results are cached and shared across tests."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder
        self._results = {}

    def location(self, name: str) -> str:
        return str(self.folder / f"{name}.parquet")

    def table(self, name: str) -> list[tuple]:
        return collect_rows(pq.read_table(self.location(name)))

    def run(self, query: Query) -> list[tuple]:
        if query not in self._results:
            self._results[query] = self.run_again(query)
        return self._results[query]

    def run_side_by_side(self, queries: Iterable[Query]) -> None:
        """Warm the cache concurrently. A failed query is not cached, so its test reruns it and reports the error."""
        with ThreadPoolExecutor(6) as pool:
            for query in queries:
                pool.submit(self.run, query)

    def run_again(self, query: Query) -> list[tuple]:
        return collect_rows(query(self.spark, str(self.folder)))

    def sql(self, statement: str) -> list[tuple]:
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
            return collect_rows(connection.sql(statement).to_arrow_table())


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-8
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def group_by_key(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def read_snapshot_rows(spark: SparkSession, location: str) -> list[tuple]:
    return collect_rows(SnapshotTable(spark, location).read())


def count_snapshot_versions(spark: SparkSession, location: str) -> int:
    return len(list(SnapshotTable(spark, location).history()))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crash_before_publishing(name: str, version: int = 1) -> Iterator[None]:
    """Inject a single failure after a snapshot of table ``name`` is written but before it becomes visible."""
    original_show = SnapshotTable.show
    pending_failures = [InjectedFailure()]

    def patched_show(table: SnapshotTable, snapshot: Snapshot) -> None:
        if (
            pending_failures
            and table.location.endswith(f"/{name}")
            and snapshot.version == version
        ):
            raise pending_failures.pop()
        original_show(table, snapshot)

    with patch.object(SnapshotTable, "show", patched_show):
        yield
