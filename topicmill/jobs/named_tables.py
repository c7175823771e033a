"""Jobs that register published tables in a catalog for SQL access, refresh them and query them.

``catalog`` is the directory that stores the registrations. Each job leaves the session's views at the latest refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.sources.files import Folder
from topicmill.sources.names import Catalog
from topicmill.sources.snapshots import SnapshotTable


def name_table(spark: SparkSession, catalog: str, name: str, table: str) -> None:
    """Register a published table under ``name``, pinned to its current snapshot until refreshed."""
    Catalog(spark, catalog).register(**{name: Folder(spark, table).absolute()})
    Catalog(spark, catalog).attach()


def refresh_tables(spark: SparkSession, catalog: str, name: str = "") -> None:
    """Refresh one registered table, or all of them at once, to make the latest writes visible."""
    Catalog(spark, catalog).refresh(*name.split())
    Catalog(spark, catalog).attach()


def refresh_project(
    spark: SparkSession, catalog: str, name: str, project_id: str
) -> None:
    """Refresh one project's rows in a registered table without exposing writes to other projects."""
    Catalog(spark, catalog).refresh_project(name, project_id)
    Catalog(spark, catalog).attach()


def read_table(spark: SparkSession, catalog: str, name: str) -> DataFrame:
    """Return all rows and columns of a registered table as of its latest refresh."""
    return Catalog(spark, catalog).read(name)


def run_sql(spark: SparkSession, catalog: str, statement: str) -> DataFrame:
    """Run a SQL query against the registered tables."""
    Catalog(spark, catalog).attach()
    return spark.sql(statement)


def export_table(
    spark: SparkSession, catalog: str, name: str, output: str
) -> DataFrame:
    """Export an exact copy of a registered table. Publishes it under the same name after validating the row count."""
    return SnapshotTable(spark, f"{output}/{name}").publish_copy(
        read_table(spark, catalog, name)
    )
