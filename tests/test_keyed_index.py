"""Tests that sharding the index preserves its documents and that keyed operations open only the owning shards."""

import os
from bisect import bisect_right
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_rows import START, make_index_request
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_before_publishing,
    read_snapshot_rows,
    collect_rows,
    count_snapshot_versions,
    write_table,
)
from topicmill.jobs import index as index_jobs
from topicmill.jobs import keyed_index
from topicmill.plans import index, index_sql
from topicmill.plans.common_sql import REQUESTS_CTE
from topicmill.sources.shards import Shard, ShardedTable
from topicmill.streaming import index as streams


def paper(number):
    return (
        f"{number:04d}",
        f"p{number % 3}",
        "pdf",
        f"title {number}",
        "body",
        "en",
        None,
        1,
        START,
    )


@pytest.fixture
def table(spark, tmp_path, output):
    keyed_index.shard_index(
        spark,
        write_table(tmp_path / "papers", "papers", map(paper, range(1500))),
        output,
    )
    return keyed_index.open_index(spark, output)


@pytest.fixture
def only_owners_readable(table):
    """Provide a function that makes all shards not owning the given keys unreadable and returns a restore callback."""

    def corrupt_other_shards(*keys):
        shards = table.shards()
        owners = {
            bisect_right([shard.first_key for shard in shards], list(key)) - 1
            for key in keys
        }
        shard_dirs = (
            Path(table.location, shard.path)
            for shard_no, shard in enumerate(shards)
            if shard_no not in owners
        )
        backups = {
            file: file.read_bytes()
            for shard_dir in shard_dirs
            for file in shard_dir.glob("*.parquet")
        }
        assert len(backups) >= 64
        for file, content in backups.items():
            file.write_bytes(bytes(len(content)))
        return lambda: [file.write_bytes(content) for file, content in backups.items()]

    return corrupt_other_shards


def test_keyed_index_matches_reference_with_ordered_balanced_shards(data):
    rows = sorted(data.run(index.keyed_index_job))
    documents = {
        row[:2]: (True, row.title, row.doc_version)
        for row in data.sql(index_sql.INDEXED_DOCUMENTS)
    }
    lookup_counts = Counter(
        row[1:3] for row in data.table("doc_lookups") if None not in row[1:3]
    )
    expected = [
        (*key, *documents.get(key, (False, None, None)), lookup_counts[key])
        for key in documents | lookup_counts
    ]
    assert_same_rows([row[:6] for row in rows], expected)

    shard_numbers = [row.shard_no for row in rows]
    shard_sizes = Counter(row.shard_no for row in rows if row.found)
    assert shard_numbers == sorted(shard_numbers) and shard_numbers[0] == 0
    assert (
        len(documents) < 500
        or len(shard_sizes) >= 64
        and max(shard_sizes.values()) <= len(documents) / 20
    )
    last_hour_filter = (
        "received_at > (SELECT max(received_at) FROM index_requests) - INTERVAL 1 HOUR"
    )
    written_keys = set(
        data.sql(
            f"WITH {REQUESTS_CTE} SELECT project_id, doc_id FROM writes WHERE {last_hour_filter}"
        )
    )
    touched_shards = {row.shard_no for row in rows if row[:2] in written_keys}
    assert all(row.touched == (row.shard_no in touched_shards) for row in rows)


def test_spark_shard_routing_matches_python_key_order(spark, output, capsys):
    key_parts = ["", "\x00", '"', "A", "a", "a\\", "é", "￮", "\U0001f600"]
    keys = [[first, second] for first in key_parts for second in key_parts]
    shards = [Shard(key, 1) for key in [[], *keys[1::6]]]
    owner_col = ShardedTable(spark, output, ["a", "b"]).owner(shards)
    owners_df = spark.createDataFrame(keys, "a string, b string").select(
        "a", "b", owner_col.alias("owner")
    )
    assert owners_df.collect() == [(*key, (i + 5) // 6) for i, key in enumerate(keys)]
    owners_df.explain()
    assert "from_json" not in capsys.readouterr().out


def test_lookups_read_only_owning_shards(
    spark, tmp_path, table, only_owners_readable, capsys
):
    keys = [("p1", "0700"), ("p2", "0005"), ("zz", "unknown")]
    only_owners_readable(*keys)
    document_df = index_jobs.fetch_document(spark, table.location, *keys[0])
    assert [row.title for row in document_df.collect()] == ["title 700"] and len(
        document_df.inputFiles()
    ) == 1
    document_df.explain("formatted")
    assert "EqualTo(doc_id,0700)" in capsys.readouterr().out
    lookups_path = write_table(
        tmp_path / "lookups",
        "doc_lookups",
        [(n, *key, START) for n, key in enumerate(keys)],
    )
    results = sorted(
        collect_rows(index_jobs.fetch_documents(spark, table.location, lookups_path))
    )
    assert [row.title for row in results] == ["title 700", "title 5", None]


def test_list_documents_prunes_shards_by_project(spark, output, table):
    for project_no in range(3):
        documents_df = keyed_index.list_documents(spark, output, f"p{project_no}")
        assert sorted(row.doc_id for row in documents_df.collect()) == [
            f"{n:04d}" for n in range(project_no, 1500, 3)
        ]
        assert len(documents_df.inputFiles()) <= len(table.shards()) / 3 + 2
    unknown_project_df = keyed_index.list_documents(spark, output, "p10")
    assert (
        unknown_project_df.collect() == [] and len(unknown_project_df.inputFiles()) == 1
    )


def test_upsert_is_atomic_idempotent_and_rewrites_only_affected_shards(
    spark, tmp_path, output, table, only_owners_readable
):
    hot_shard_requests = [
        make_index_request(n, "p0", {"id": f"0300-{n}"}, 1) for n in range(200)
    ]
    other_requests = [
        make_index_request(200, "p1", {"id": "0700", "title": "new"}, 1),
        make_index_request(201, "p1", "{", 1),
    ]
    batch = write_table(
        tmp_path / "batch", "index_requests", hot_shard_requests + other_requests
    )
    shards_before = table.shards()
    restore_shards = only_owners_readable(("p0", "0300"), ("p1", "0700"))
    with crash_before_publishing("index", 2), pytest.raises(InjectedFailure):
        keyed_index.write_documents(spark, batch, output)
    assert table.shards() == shards_before
    keyed_index.write_documents(spark, batch, output)
    document = keyed_index.write_document(
        spark, "p1", '{"id": "0700", "title": "newer"}', output, 5
    ).first()
    keyed_index.write_documents(spark, batch, output)
    assert (
        document.title,
        document.doc_version,
        count_snapshot_versions(spark, table.location),
    ) == ("newer", 3, 3)
    assert [
        row.reason for row in read_snapshot_rows(spark, f"{output}/rejected_requests")
    ] == ["bad_json"]

    shards_after = table.shards()
    assert (
        sum(shard not in shards_after for shard in shards_before) == 2
        and max(shard.rows for shard in shards_after) <= 1700 // 64
    )
    restore_shards()
    file_row_counts = (
        table.read()
        .groupBy("_metadata.file_path", table.owner(shards_after).alias("number"))
        .count()
        .collect()
    )
    assert sorted(row[1:] for row in file_row_counts) == [
        (shard_no, shard.rows) for shard_no, shard in enumerate(shards_after)
    ]
    with pytest.raises(ValueError, match="bad_id"):
        keyed_index.write_document(spark, "p1", "{}", output)


def test_micro_batch_reads_only_owning_shards_and_writes_delta(
    spark, tmp_path, output, table, only_owners_readable
):
    shards_before = table.shards()
    input_dir = tmp_path / "inbox"
    write_table(
        input_dir / "1.parquet",
        "index_requests",
        [make_index_request(1, "p1", {"id": "0700", "title": "streamed"}, 1)],
    )
    restore_shards = only_owners_readable(("p1", "0700"), ("p2", "0005"))
    streams.upsert_documents(spark, os.devnull, str(input_dir), output)
    assert table.shards() == shards_before and len(table.current().deltas) == 1
    assert table.get("p1", "0700").first().title == "streamed"

    keyed_index.write_document(spark, "p2", '{"id": "0005", "title": "direct"}', output)
    restore_shards()
    title_counts = Counter(
        row.title.split()[0] for row in read_snapshot_rows(spark, table.location)
    )
    assert (
        title_counts == {"title": 1498, "streamed": 1, "direct": 1}
        and not table.current().deltas
    )


def test_duplicate_keys_stay_in_one_shard(spark, output):
    table = ShardedTable(spark, output, ["key"], max_rows=4)
    assert (
        table.publish(
            spark.range(30).selectExpr("string(greatest(id, 20)) AS key")
        ).count()
        == 30
    )
    assert table.get("20").count() == 21 and len(table.shards()) == 4


def test_large_shards_are_range_partitioned_across_tasks(spark, output, monkeypatch):
    monkeypatch.setattr("topicmill.sources.shards.TASK_BYTES", 20_000)
    df = spark.range(3000).selectExpr(
        "string(id) AS key", "sha2(string(id), 512) AS body"
    )
    table = ShardedTable(spark, output, ["key"], max_rows=2000)
    assert_same_rows(collect_rows(table.publish(df)), collect_rows(df))
    files_by_shard = [
        Path(table.location, shard.path).glob("*.parquet") for shard in table.shards()
    ]
    keys_by_shard = [
        sorted(pq.read_table(file)["key"].to_pylist() for file in files)
        for files in files_by_shard
    ]
    keys_by_file = [keys for files in keys_by_shard for keys in files]
    assert (
        [sum(map(len, files)) for files in keys_by_shard]
        == [shard.rows for shard in table.shards()]
        == [1500, 1500]
    )
    assert [key for keys in keys_by_file for key in keys] == sorted(
        map(str, range(3000))
    )
    assert max(map(len, keys_by_file)) < 400 and table.get("2999").count() == 1
