"""Streaming jobs for index requests and cluster assignments that may be late, duplicated or out of order.

The index is sharded by key. Each batch reads only the shards containing its keys and writes only the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.times import HOUR_MICROS, utc_hour
from topicmill.operators import cluster_runs, index_updates, index_writes
from topicmill.operators.frames import with_missing_columns
from topicmill.operators.papers import PAPER_KEY
from topicmill.sources.shards import ShardedTable
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import CLUSTERS, INDEX_REQUESTS, PAPERS
from topicmill.sources.workspace import cached, default_setting
from topicmill.streaming.inbox import drain

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Field order matters: it determines precedence between two assignments for the same document.
_ASSIGNMENT_COLUMN_TYPES = {
    "assignment": "struct<run_no: int, assigned_at: timestamp, cluster_no: int>"
}
_LATEST_ASSIGNMENT_EXPR = "max(struct(run_no, assigned_at, cluster_no))"
_LATEST_ASSIGNMENT_AGGS = {
    name: f"{_LATEST_ASSIGNMENT_EXPR}.{name}"
    for name in ("run_no", "assigned_at", "cluster_no")
}


def upsert_documents(
    spark: SparkSession, papers: str, inbox: str, output: str
) -> DataFrame:
    """Upsert documents from a stream of index requests; an older request never overwrites a newer one.

    Maintains ``index``, initialized from ``papers``, and ``rejected_requests``. Each document records its
    latest request, so no other state is needed. Its version increases when a newer request is applied.
    """
    index = _open_index(spark, papers, output, index_writes.PROVENANCE_COLUMNS)
    rejected_table = SnapshotTable(spark, f"{output}/rejected_requests")

    def merge_writes(existing_df: DataFrame, writes_df: DataFrame) -> DataFrame:
        return index_writes.apply_writes(existing_df, writes_df, count_superseded=False)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            rejected_table.accumulate(
                index_writes.get_rejected_requests(batch_df), ["request_id"], {}, label
            )
            index.merge(
                index_writes.get_latest_writes(batch_df), PAPER_KEY, merge_writes, label
            )

    drain(
        index_writes.parse_requests(INDEX_REQUESTS.stream(spark, inbox)).drop("fields"),
        output,
        "requests",
        process_batch,
    )
    return index.read()


def set_clusters(
    spark: SparkSession, papers: str, inbox: str, output: str
) -> DataFrame:
    """Apply a stream of cluster assignments to the index; an older run never overwrites a newer one.

    Maintains ``index``, which is initialized from ``papers`` and stores each document's latest ``assignment``,
    and ``unknown_documents``, which holds the latest assignment for each document missing from the index.
    """
    index = _open_index(spark, papers, output, _ASSIGNMENT_COLUMN_TYPES)
    unmatched_table = SnapshotTable(spark, f"{output}/unknown_documents")

    def merge_assignments(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = existing_df.join(updates_df, PAPER_KEY, "left").withColumn(
            "assignment", F.greatest("assignment", "offer")
        )
        return index_updates.with_assigned_cluster(
            merged_df, "assignment.cluster_no"
        ).select(existing_df.columns)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = batch_df.groupBy(PAPER_KEY).agg(
            F.expr(f"{_LATEST_ASSIGNMENT_EXPR} AS offer")
        )
        matched_df = index.holding(updates_df).join(updates_df, PAPER_KEY, "left_semi")
        unmatched_table.accumulate(
            updates_df.join(matched_df, PAPER_KEY, "left_anti").select(
                *PAPER_KEY, "offer.*"
            ),
            PAPER_KEY,
            _LATEST_ASSIGNMENT_AGGS,
            label,
        )
        index.merge(updates_df, PAPER_KEY, merge_assignments, label)

    drain(
        cluster_runs.filter_complete_assignments(CLUSTERS.stream(spark, inbox)),
        output,
        "clusters",
        process_batch,
    )
    return index.read()


def monitor_requests(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Count requests, rejections, distinct documents and late arrivals by the UTC hour of ``sent_at``.

    Maintains ``hourly_counts``. Deduplication has no time limit, so there is no watermark and Spark's
    state store keeps a small key on disk for every request and every (hour, document) pair.
    """
    table = SnapshotTable(spark, f"{output}/hourly_counts")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.groupBy("hour_start").agg(
            F.expr("count(request) AS requests"),
            F.expr("count_if(request.is_rejected) AS rejected"),
            F.expr("count(document) AS documents"),
            F.expr("count_if(request.is_late) AS late"),
        )
        with cached(counts_df):
            # Force evaluation so the state store advances even when a replayed batch skips the merge.
            counts_df.count()
            table.accumulate(
                counts_df,
                ["hour_start"],
                {name: f"sum({name})" for name in counts_df.columns[1:]},
                label,
            )

    is_late_expr = (
        f"unix_micros(received_at) - unix_micros(sent_at) > {HOUR_MICROS} AS is_late"
    )
    requests_df = index_writes.parse_requests(
        INDEX_REQUESTS.stream(spark, inbox)
    ).select(
        utc_hour("sent_at").alias("hour_start"),
        F.expr(
            f"struct(request_id, reason IS NOT NULL AS is_rejected, {is_late_expr}) AS request"
        ),
        F.expr("IF(reason IS NULL, struct(project_id, doc_id), NULL) AS document"),
    )
    # Split each row into a request event and a document event so they are deduplicated independently.
    events_df = requests_df.selectExpr(
        "hour_start", "stack(2, request, NULL, NULL, document) AS (request, document)"
    )
    with default_setting(
        spark,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_STATE_STORE_PROVIDER,
    ):
        drain(_deduplicate_stream(events_df), output, "hourly_counts", process_batch)
    return table.read()


def _open_index(
    spark: SparkSession, papers: str, output: str, required_columns: dict[str, str]
) -> ShardedTable:
    """Open the index under ``output``, initializing it from ``papers`` if new and adding any missing columns."""
    index = ShardedTable(spark, f"{output}/index", PAPER_KEY)
    latest = index.latest()
    if not (
        latest
        and latest.layout
        and required_columns.keys()
        <= {field["name"] for field in latest.schema["fields"]}
    ):
        index.publish(
            with_missing_columns(
                index.read(latest) if latest else PAPERS.read(spark, papers, "keep"),
                required_columns,
            )
        )
    return index


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines them
    map-side. This relies on ``current_timestamp`` being constant within a batch, including on replay.
    """
    is_new_expr = F.expr("min(seen_at) = max(seen_at) AS is_new")
    return (
        stream_df.withColumn("seen_at", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg(is_new_expr)
        .filter("is_new")
    )
