"""Tests for schema validation, snapshot tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.errors import PythonException

from tests.awkward_rows import CLUSTERS as CLUSTER_ROWS
from tests.support import write_table
from topicmill.sources import post_tree, snapshots, workspace
from topicmill.sources.files import Folder
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import CLUSTERS, SchemaMismatchError, fingerprint


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "a table"))


def test_schema_mismatch_error_lists_differences(spark, tmp_path):
    location = str(tmp_path / "clusters")
    spark.sql(
        "SELECT 1 AS doc_id, 'p' AS project_id, 1 AS run_no, 1 AS cluster_no, 2 AS extra"
    ).write.parquet(location)
    message = "doc_id should be string but is int; assigned_at should be timestamp but is missing; extra is not declared"
    with pytest.raises(SchemaMismatchError, match=message):
        CLUSTERS.read(spark, location, "refuse")


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    location = write_table(
        tmp_path / "with space" / "clusters.parquet", "clusters", CLUSTER_ROWS
    )
    original_fingerprint = fingerprint(CLUSTERS.read(spark, location))
    assert (
        fingerprint(CLUSTERS.read(spark, location, spread=True)) == original_fingerprint
    )
    write_table(Path(location), "clusters", CLUSTER_ROWS[:3])
    assert fingerprint(CLUSTERS.read(spark, location)) != original_fingerprint


def test_staged_rows_are_invisible_and_old_snapshots_stay_readable(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    first_df = table.publish(spark.range(2), "first")
    staged = table.stage(spark.range(5, 7), "second")
    assert ids(table.read()) == [0, 1]
    table.commit(staged)
    assert (ids(table.read()), ids(first_df)) == ([5, 6], [0, 1])
    assert [snapshot.label for snapshot in table.history()] == ["second", "first"]


def test_commit_fails_on_concurrent_write_conflict(spark, table):
    staged = table.stage(spark.range(1))
    table.publish(spark.range(2))
    with pytest.raises(FileExistsError):
        table.commit(staged)
    assert ids(table.read()) == [0, 1]


def test_writes_with_same_label_are_idempotent(spark, table):
    for label in ("one", "one", "two", "two"):
        table.append(spark.range(1), label)
    table.merge(
        spark.range(1),
        ["id"],
        lambda stored_df, updates_df: stored_df.union(updates_df),
        "two",
    )
    assert ids(table.publish_once("two", pytest.fail)) == [0, 0]


def test_merge_writes_only_changed_rows(spark, table):
    def sum_counts(stored_df, updates_df):
        return stored_df.union(updates_df).groupBy("id").sum("n").toDF("id", "n")

    original_files = set(
        table.publish(
            spark.range(0, 100_000, 1, 64).selectExpr("id", "1L AS n")
        ).inputFiles()
    )
    table.merge(
        spark.range(0, 100_000, 200).selectExpr("id", "1L AS n"),
        ["id"],
        sum_counts,
        "scattered",
    )
    merged_df = table.read()
    assert (
        spark.read.parquet(
            *map(unquote, set(merged_df.inputFiles()) - original_files)
        ).count()
        == 500
    )
    assert dict(merged_df.groupBy("n").count().collect()) == {1: 99_500, 2: 500}


def test_deltas_are_merged_on_read_and_compacted_at_thresholds(
    spark, table, monkeypatch
):
    def increment(keys, note):
        changes_df = spark.createDataFrame(
            [(key, 1, note) for key in keys], "id long, n long, note string"
        )
        rows = (
            table.accumulate(changes_df, ["id"], {"n": "sum(n)"}, note)
            .filter("note != 'start'")
            .collect()
        )
        return {row.id: row[1:] for row in rows}, len(table.latest().deltas)

    for name, limit in {
        "REWRITE_ALL_FILES": 2,
        "MAX_DELTAS": 2,
        "MAX_DELTA_SHARE": 9,
    }.items():
        monkeypatch.setattr(snapshots, name, limit)
    table.publish(
        spark.range(0, 40, 1, 4).selectExpr("id", "1L AS n", "'start' AS note")
    )
    assert (
        increment([3, None], "a")
        == increment([3, None], "a")
        == ({3: (2, "a"), None: (1, "a")}, 1)
    )
    assert increment([None, 99], "b") == (
        {3: (2, "a"), None: (2, "b"), 99: (1, "b")},
        2,
    )
    assert increment([3], "c") == ({3: (3, "c"), None: (2, "b"), 99: (1, "b")}, 1)
    monkeypatch.setattr(snapshots, "MAX_DELTA_SHARE", 0)
    assert increment([99], "d") == ({3: (3, "c"), None: (2, "b"), 99: (2, "d")}, 0)
    assert table.read().count() == 42


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_shared_filesystem_requires_checkpoint_dir(spark):
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_scratch_dir(
            SimpleNamespace(
                conf={}, sparkContext=fake_context, _jvm=spark._jvm, _jsc=spark._jsc
            )
        )


def test_release_deletes_only_intermediate_results(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = workspace.materialize(spark.range(3))
    materialized_dir = Folder(spark, materialized_df.inputFiles()[0].rpartition("/")[0])
    workspace.release(input_df, materialized_df)
    assert materialized_dir.is_empty() and input_df.count() == 3
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_directory_tree_round_trips(spark, tmp_path):
    files = {
        "a/1": "é\r\n",
        "a/empty": "",
        "_b/.hidden": "x",
        "c d/e/1:%41.gz": "plain",
        "top": "y",
    }
    root = str(tmp_path / "a tree")
    assert (
        post_tree.write_tree(
            spark.createDataFrame(files.items(), "file_path string, raw_text string"),
            root,
        )
        == 5
    )
    rows = post_tree.read_files(post_tree.list_tree(spark, root), root).collect()
    assert {row.file_path: row.raw_text for row in rows} == files
    assert {row.folder for row in rows} == {"a", "_b", "c d/e", ""}


def test_write_tree_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a plain relative"):
        post_tree.write_tree(
            spark.sql("SELECT '../escaped' AS file_path, '' AS raw_text"),
            str(tmp_path / "tree"),
        )
    assert not (tmp_path / "escaped").exists()
