"""Jobs for the document index, range-sharded by project and document ID for cheap lookups and small writes.

All jobs operate on ``<output>/index``. Any other job can read that table, and the two lookup jobs and the index streams
read only the shards they need.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from topicmill.operators import index_writes
from topicmill.operators.frames import create_local_df, with_missing_columns
from topicmill.operators.papers import PAPER_KEY
from topicmill.sources.shards import MAX_SHARD_ROWS, ShardedTable
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import INDEX_REQUESTS, PAPERS, fingerprint
from topicmill.sources.workspace import materialize


def shard_index(
    spark: SparkSession,
    papers: str,
    output: str,
    min_shards: int = 64,
    max_rows: int = MAX_SHARD_ROWS,
) -> DataFrame:
    """Write full documents to key-range shards and return the shard metadata.

    Publishes ``index``. Reloading the same papers is a no-op, so a restart does not overwrite later writes.
    """
    documents = with_missing_columns(
        PAPERS.read(spark, papers, "keep"), index_writes.PROVENANCE_COLUMNS
    )
    index = ShardedTable(spark, f"{output}/index", PAPER_KEY, min_shards, max_rows)
    label = f"{fingerprint(documents)} min_shards={min_shards} max_rows={max_rows}"
    if not index.find(label):
        index.publish(documents, label)
    return list_shards(spark, output)


def list_shards(spark: SparkSession, output: str) -> DataFrame:
    """Return each shard's number, start key (project and document ID), document count and path."""
    rows = (
        (shard_no, *shard)
        for shard_no, shard in enumerate(open_index(spark, output).shards())
    )
    return create_local_df(
        spark,
        rows,
        "shard_no int, first_key array<string>, documents bigint, path string",
    )


def list_documents(spark: SparkSession, output: str, project_id: str) -> DataFrame:
    """Return all documents in a project, reading only the consecutive shards that contain them."""
    return open_index(spark, output).get(project_id)


def write_documents(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Upsert full documents, reading and rewriting only the affected shards.

    The batch is atomic and idempotent. Invalid requests are added to ``rejected_requests``.
    Returns each request's key or its rejection ``reason``.
    """
    batch = INDEX_REQUESTS.read(spark, requests)
    return _apply_write_requests(batch, output, fingerprint(batch))


def write_document(
    spark: SparkSession,
    project_id: str,
    doc_json: str,
    output: str,
    request_id: int = 0,
) -> DataFrame:
    """Upsert one full JSON document by its ``id`` and return the stored row.

    The call is idempotent when given a ``request_id``; otherwise every call writes a new version.
    """
    now = datetime.now(UTC)
    request_id = request_id or round(now.timestamp() * 1e6)
    request = create_local_df(
        spark, [(request_id, project_id, doc_json, now, now)], INDEX_REQUESTS.columns
    )
    parsed = index_writes.parse_requests(request).select("doc_id", "reason").first()
    if parsed.reason:
        raise ValueError(f"the document cannot be indexed: {parsed.reason}")
    _apply_write_requests(request, output, f"request-{request_id}")
    return open_index(spark, output).get(project_id, parsed.doc_id)


def open_index(spark: SparkSession, output: str) -> ShardedTable:
    return ShardedTable(spark, f"{output}/index", PAPER_KEY)


def _apply_write_requests(requests: DataFrame, output: str, label: str) -> DataFrame:
    index = open_index(requests.sparkSession, output)
    parsed = materialize(
        index_writes.parse_requests(requests.distinct()).drop("fields")
    )
    if not index.has_applied(label):
        rejected_table = SnapshotTable(
            requests.sparkSession, f"{output}/rejected_requests"
        )
        rejected_table.accumulate(
            index_writes.get_rejected_requests(parsed), ["request_id"], {}, label
        )
        index.rewrite(
            index_writes.get_latest_writes(parsed), index_writes.apply_writes, label
        )
    return parsed.select("request_id", *PAPER_KEY, "reason")
