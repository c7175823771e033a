from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_by_key, collect_rows
from topicmill.llm import queries, sharding

ROWS = [(n, generate_text(n, n % 40)) for n in range(400)] + [
    (400, generate_text(0, 2000))
]


def size(row):
    return len((row.text or "").encode())


def split(rows, max_bytes, shard=1):
    """Compute reference shard assignments by recursively splitting one bucket with extendible hashing."""
    depth = shard.bit_length() - 1
    total_bytes = sum(map(size, rows))
    if total_bytes <= max_bytes or len(rows) == 1:
        return [(row.doc_id, shard, depth, total_bytes) for row in rows]
    child_buckets = group_by_key(rows, lambda row: row.hash >> (63 - depth) & 1)
    return [
        assignment
        for bit, bucket in child_buckets.items()
        for assignment in split(bucket, max_bytes, 2 * shard + bit)
    ]


@pytest.mark.parametrize("levels_per_pass", [12, 3])
def test_splits_only_oversized_buckets(spark, monkeypatch, levels_per_pass):
    monkeypatch.setattr(sharding, "LEVELS_PER_PASS", levels_per_pass)
    docs = documents(spark, ROWS)
    sharded_df = sharding.assign_shards(docs, 3000)
    hashed_rows = collect_rows(docs.withColumn("hash", F.xxhash64("doc_id", "text")))
    assert_same_rows(collect_rows(sharded_df.drop("text")), split(hashed_rows, 3000))
    assert_no_python_udfs(sharded_df)


def test_written_shards_keep_all_rows_and_respect_size_limit_with_duplicates(
    spark, output
):
    rows = EDGE_CASE_DOCS + [(9, generate_text(9, 20))] * 300
    written_df = sharding.write_shards(
        with_conflicting_columns(documents(spark, rows)), output, 2000
    )
    assert_same_rows(collect_rows(written_df.select("doc_id", "text")), rows)
    assert_conflicting_columns_preserved(written_df)
    for shard, shard_rows in group_by_key(
        written_df.collect(), lambda row: row.shard
    ).items():
        assert {row.shard_bytes for row in shard_rows} == {sum(map(size, shard_rows))}
        assert shard_rows[0].shard_bytes <= 2000 or len(shard_rows) == 1
        assert len(list(Path(output, f"shard={shard}").glob("*.parquet"))) == 1


def test_handles_empty_input(spark, output):
    assert sharding.write_shards(documents(spark, []), output).collect() == []


def test_query_reports_byte_sizes_of_generated_documents(generated):
    bytes_by_id = {
        row.doc_id: row.n_bytes for row in generated.run(queries.document_shards)
    }
    assert bytes_by_id == {
        row.doc_id: size(row) for row in generated.table("documents")
    }
