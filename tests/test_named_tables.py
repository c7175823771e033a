"""Named tables resolve to the snapshot of their last refresh, in any Spark session."""

import pytest

from tests.support import assert_same_rows, collect_rows
from topicmill.jobs import index, named_tables
from topicmill.sources.names import Catalog
from topicmill.sources.snapshots import SnapshotTable


def test_writes_are_visible_only_in_refreshed_projects_and_sessions(spark, output):
    def publish_state(state, projects):
        table.publish(
            spark.createDataFrame(
                [(name, state) for name in projects], "project_id string, state int"
            )
        )

    def read_states(reader_session):
        return dict(reader_session.sql("SELECT * FROM docs").collect())

    session = spark.newSession()
    table = SnapshotTable(spark, f"{output}/a table")
    publish_state(1, ["a", "b", "gone", None])
    named_tables.name_table(session, output, "docs", table.location)
    publish_state(2, ["a", "b", "it's new", None])
    assert read_states(session) == {"a": 1, "b": 1, "gone": 1, None: 1}
    named_tables.refresh_project(session, output, "docs", "a")
    publish_state(3, ["a", "b", "it's new"])
    for project in "gone", "it's new":
        named_tables.refresh_project(session, output, "docs", project)
    other_session = spark.newSession()
    Catalog(other_session, output).attach()
    assert (
        read_states(session)
        == read_states(other_session)
        == {"a": 2, "b": 1, "it's new": 3, None: 1}
    )
    assert dict(
        named_tables.export_table(spark, output, "docs", f"{output}/copy").collect()
    ) == read_states(session)

    named_tables.refresh_tables(session, output)
    assert (
        read_states(session)
        == {"a": 3, "b": 3, "it's new": 3}
        != read_states(other_session)
    )
    assert not spark.catalog.tableExists("docs")


def test_registering_multiple_tables_fails_atomically(spark, output):
    catalog = Catalog(spark, output)
    SnapshotTable(spark, f"{output}/one").publish(spark.range(1))
    with pytest.raises(FileNotFoundError):
        catalog.register(one=f"{output}/one", two=f"{output}/two")
    with pytest.raises(LookupError, match="no table one"):
        catalog.refresh("one")
    with pytest.raises(ValueError, match="table names"):
        catalog.register(**{"a.b": f"{output}/one"})


def test_exports_clusters_by_table_name(spark, awkward, output):
    session = spark.newSession()
    session.read.parquet(awkward.location("clusters")).createTempView("runs")
    assert_same_rows(
        collect_rows(index.export_clusters(session, "table:runs", output)),
        awkward.table("clusters"),
    )
