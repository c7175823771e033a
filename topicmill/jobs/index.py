"""Jobs that write to and read from the document index.

Write jobs publish ``<output>/index``, sharded by key, and never modify the input snapshot. ``papers`` may be plain
Parquet or a sharded index. If it is the job's own output index, the job adds a new snapshot to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import words
from topicmill.functions.times import utc_week_start
from topicmill.operators import (
    cluster_runs,
    index_updates,
    index_writes,
    json_documents,
    tfidf,
)
from topicmill.operators.frames import with_missing_columns
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import salted_join
from topicmill.sources.shards import ShardedTable
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import (
    CATALOG_TABLE_PREFIX,
    CLUSTERS,
    DOC_LOOKUPS,
    INDEX_REQUESTS,
    PAPERS,
    UPDATE_REQUESTS,
    fingerprint,
)
from topicmill.sources.workspace import materialize

DOCUMENT_COLUMNS = ["doc_type", "title", "body", "lang", "cluster_no", "doc_version"]


def index_documents(
    spark: SparkSession, papers: str, requests: str, output: str
) -> DataFrame:
    """Upsert documents by project and ID, fully replacing existing ones.

    Publishes ``index``, which also stores the full JSON of each upserted document, and ``rejected_requests``.
    """
    requests_df = INDEX_REQUESTS.read(spark, requests)

    def apply_batch(index_df: DataFrame) -> DataFrame:
        return index_writes.apply_writes(index_df, _prepare_writes(requests_df, output))

    return _apply_batch_idempotently(spark, papers, output, [requests_df], apply_batch)


def update_documents(
    spark: SparkSession, papers: str, updates: str, output: str
) -> DataFrame:
    """Apply partial updates, changing only the specified fields. Publishes ``index`` and ``rejected_updates``."""
    updates_df = UPDATE_REQUESTS.read(spark, updates)

    def apply_batch(index_df: DataFrame) -> DataFrame:
        return index_updates.apply_updates(
            index_df,
            _prepare_updates(
                updates_df, index_updates.get_document_lifetimes(index_df), output
            ),
        )

    return _apply_batch_idempotently(spark, papers, output, [updates_df], apply_batch)


def replay_logs(
    spark: SparkSession, papers: str, requests: str, updates: str, output: str
) -> DataFrame:
    """Rebuild the index from a snapshot by replaying the request and update logs in chronological order.

    A full replacement overwrites earlier updates, and updates to documents that do not exist yet are dropped.
    Publishes ``index``, ``rejected_requests`` and ``rejected_updates``.
    """
    requests_df = INDEX_REQUESTS.read(spark, requests)
    updates_df = UPDATE_REQUESTS.read(spark, updates)

    def apply_batch(index_df: DataFrame) -> DataFrame:
        writes_df = materialize(_prepare_writes(requests_df, output))
        parsed_updates_df = _prepare_updates(
            updates_df,
            index_updates.get_document_lifetimes(index_df, writes_df),
            output,
        )
        return index_updates.apply_updates(
            index_writes.apply_writes(index_df, writes_df), parsed_updates_df
        )

    return _apply_batch_idempotently(
        spark, papers, output, [requests_df, updates_df], apply_batch
    )


def merge_documents(
    spark: SparkSession, papers: str, requests: str, updates: str, output: str
) -> DataFrame:
    """Replay the request and update logs on full JSON documents, so updates can patch fields at any depth.

    Publishes ``index``, where every document has its merged ``doc_json`` and columns consistent with it,
    ``rejected_requests`` and ``rejected_updates``.
    """
    requests_df = INDEX_REQUESTS.read(spark, requests)
    updates_df = UPDATE_REQUESTS.read(spark, updates)

    def apply_batch(index_df: DataFrame) -> DataFrame:
        writes_df = materialize(_prepare_writes(requests_df, output))
        parsed_updates_df = _prepare_updates(
            updates_df,
            index_updates.get_document_lifetimes(index_df, writes_df),
            output,
        )
        return json_documents.apply_patches(
            index_writes.apply_writes(index_df, writes_df), parsed_updates_df
        )

    return _apply_batch_idempotently(
        spark, papers, output, [requests_df, updates_df], apply_batch, "merged "
    )


def fetch_merged_documents(
    spark: SparkSession,
    papers: str,
    requests: str,
    updates: str,
    lookups: str,
    output: str,
) -> DataFrame:
    """Run merge-documents, then look up each document in the published index and return one row per JSON leaf.

    An unmatched lookup returns one row with an empty ``path`` and null values.
    """
    index_df = merge_documents(spark, papers, requests, updates, output)
    lookups_df = DOC_LOOKUPS.read(spark, lookups).select("lookup_id", *PAPER_KEY)
    matched_df = index_df.join(
        lookups_df.select(PAPER_KEY).distinct(), PAPER_KEY, "left_semi"
    )
    documents_df = materialize(
        matched_df.select(
            *PAPER_KEY, "doc_version", json_documents.leaves("doc_json").alias("leaves")
        )
    )
    results_df = salted_join(lookups_df, documents_df, PAPER_KEY, "left").selectExpr(
        "lookup_id", "inline_outer(leaves)", "doc_version"
    )
    return results_df.fillna("", "path")


def write_back_clusters(
    spark: SparkSession, papers: str, clusters: str, output: str
) -> DataFrame:
    """Apply each project's latest clustering run to its documents. Publishes ``index`` and ``unknown_documents``."""
    clusters_df = CLUSTERS.read(spark, clusters)

    def apply_batch(index_df: DataFrame) -> DataFrame:
        assignments_df = materialize(cluster_runs.get_latest_run(clusters_df))
        SnapshotTable(spark, f"{output}/unknown_documents").publish(
            assignments_df.join(index_df, PAPER_KEY, "left_anti")
        )
        return index_updates.apply_cluster_assignments(index_df, assignments_df)

    return _apply_batch_idempotently(spark, papers, output, [clusters_df], apply_batch)


def index_by_week(
    spark: SparkSession, papers: str, requests: str, output: str, stop_in_batch: int = 0
) -> DataFrame:
    """Backfill the index from a complete request log, with one snapshot per UTC week of arrival, oldest first.

    Each ``index`` snapshot is labelled with its week's Monday, and a restart resumes after the last one.
    ``stop_in_batch`` simulates a crash: that batch (1-based) is staged but not committed.
    Returns the documents of all published weeks, with their ``week_start``.
    """
    requests_df = INDEX_REQUESTS.read(spark, requests)
    index_table = SnapshotTable(spark, f"{output}/index")

    def parse_requests_by_week() -> DataFrame:
        parsed_df = index_writes.parse_requests(requests_df.distinct()).drop("fields")
        return parsed_df.withColumn(
            "week_start", utc_week_start("received_at")
        ).sortWithinPartitions("week_start")

    label = fingerprint(requests_df)
    parsed_df = SnapshotTable(spark, f"{output}/requests").publish_once(
        label, parse_requests_by_week
    )
    SnapshotTable(spark, f"{output}/rejected_requests").publish_once(
        label, lambda: index_writes.get_rejected_requests(parsed_df)
    )
    weeks = sorted(
        str(row.week_start)
        for row in parsed_df.select("week_start").distinct().collect()
    )

    committed_snapshots = {
        snapshot.label: snapshot for snapshot in index_table.history()
    }
    current_df = with_missing_columns(
        PAPERS.read(spark, papers, "keep"), index_writes.PROVENANCE_COLUMNS
    )
    published_df = current_df.selectExpr("date(NULL) AS week_start", "*").limit(0)
    for batch_no, week in enumerate(weeks, 1):
        if week in committed_snapshots:
            current_df = index_table.read(committed_snapshots[week])
        else:
            writes_df = index_writes.get_latest_writes(
                parsed_df.filter(f"week_start = DATE '{week}'")
            )
            staged_snapshot = index_table.stage(
                index_writes.apply_writes(current_df, writes_df), week
            )
            if batch_no == stop_in_batch:
                break
            current_df = index_table.commit(staged_snapshot)
        published_df = published_df.unionByName(
            current_df.selectExpr(f"DATE '{week}' AS week_start", "*")
        )
    return published_df


def fetch_documents(spark: SparkSession, papers: str, lookups: str) -> DataFrame:
    """Look up a batch of documents by project and ID. Unmatched lookups have ``found`` set to false and null fields.

    For a sharded index, only the shards for the requested keys are read.
    """
    lookups_df = DOC_LOOKUPS.read(spark, lookups).select("lookup_id", *PAPER_KEY)
    index_table = _open_if_sharded(spark, papers)
    papers_df = (
        index_table.holding(lookups_df) if index_table else PAPERS.read(spark, papers)
    )
    results_df = salted_join(
        lookups_df,
        papers_df.selectExpr(*PAPER_KEY, *DOCUMENT_COLUMNS, "true AS found"),
        PAPER_KEY,
        "left",
    )
    return results_df.selectExpr(
        "lookup_id", "found IS NOT NULL AS found", *DOCUMENT_COLUMNS
    )


def fetch_document(
    spark: SparkSession, papers: str, project_id: str, doc_id: str
) -> DataFrame:
    """Fetch one document with all its stored columns, or an empty DataFrame if it does not exist.

    For a sharded index, only the shard for the requested key is read.
    """
    if index_table := _open_if_sharded(spark, papers):
        return index_table.get(project_id, doc_id)
    return PAPERS.read(spark, papers, "keep").filter(
        (F.col("project_id") == project_id) & (F.col("doc_id") == doc_id)
    )


def refresh_term_statistics(
    spark: SparkSession, papers: str, requests: str, output: str
) -> DataFrame:
    """Incrementally update each project's document frequencies, tokenising only the documents a request batch affects.

    Publishes ``frequencies`` before and after the batch, and ``changes``, the counts that differ.
    """
    papers_df = PAPERS.read(spark, papers, spread=True)
    requests_df = INDEX_REQUESTS.read(spark, requests)
    frequencies_table = SnapshotTable(spark, f"{output}/frequencies")
    base_fingerprint = fingerprint(papers_df)
    base_snapshot = frequencies_table.find(base_fingerprint)
    full_counts_df = tfidf.document_frequencies(
        papers_df.withColumn("terms", words("body")), ["project_id"]
    )
    base_counts_df = (
        frequencies_table.read(base_snapshot)
        if base_snapshot
        else frequencies_table.publish(full_counts_df, base_fingerprint)
    )

    writes_df = index_writes.get_latest_writes(
        index_writes.parse_requests(requests_df)
    ).join(papers_df, PAPER_KEY, "left")
    bodies_df = writes_df.selectExpr(
        "project_id", "stack(2, winner.body, 1, body, -1) AS (body, step)"
    )
    signed_terms_df = tfidf.distinct_terms(bodies_df.withColumn("terms", words("body")))
    term_key = ["project_id", "term"]
    deltas_df = (
        signed_terms_df.groupBy(term_key)
        .agg(F.expr("sum(step) AS change"))
        .filter("change != 0")
    )

    def compute_changed_counts() -> DataFrame:
        joined_df = salted_join(
            materialize(deltas_df), base_counts_df, term_key, "left"
        ).fillna(0)
        return joined_df.selectExpr(
            *term_key, "df AS df_before", "df + change AS df_after"
        )

    label = f"{base_fingerprint}+{fingerprint(requests_df)}"
    changes_df = SnapshotTable(spark, f"{output}/changes").publish_once(
        label, compute_changed_counts
    )
    updated_counts_df = changes_df.filter("df_after > 0").selectExpr(
        *term_key, "df_after AS df"
    )
    frequencies_table.publish_once(
        label,
        lambda: base_counts_df.join(changes_df, term_key, "left_anti").unionByName(
            updated_counts_df
        ),
    )
    return changes_df


def export_clusters(spark: SparkSession, clusters: str, output: str) -> DataFrame:
    """Copy the cluster assignments table unchanged. Publishes ``clusters`` after verifying that the row counts match.

    Like any input, the source may be a catalog table, such as ``table:clusters``.
    """
    return SnapshotTable(spark, f"{output}/clusters").publish_copy(
        CLUSTERS.read(spark, clusters, "refuse")
    )


def _open_if_sharded(spark: SparkSession, papers: str) -> ShardedTable | None:
    if papers.startswith(CATALOG_TABLE_PREFIX):
        return None
    index_table = ShardedTable(spark, papers, PAPER_KEY)
    latest_snapshot = index_table.latest()
    return index_table if latest_snapshot and latest_snapshot.layout else None


def _apply_batch_idempotently(
    spark: SparkSession,
    papers: str,
    output: str,
    batch_dfs: list[DataFrame],
    apply_batch: Callable[[DataFrame], DataFrame],
    label_prefix: str = "",
) -> DataFrame:
    """Run ``apply_batch`` on the ``papers`` table and publish the result, unless this batch was already applied."""
    index_table = ShardedTable(spark, f"{output}/index", PAPER_KEY)
    papers_df = PAPERS.read(spark, papers, "keep")
    label = label_prefix + fingerprint(*batch_dfs)
    base_fingerprint = fingerprint(papers_df)
    if latest_snapshot := index_table.latest():
        current_df = index_table.read(latest_snapshot)
        is_in_place = sorted(current_df.inputFiles()) == sorted(papers_df.inputFiles())
        is_rerun = (latest_snapshot.label, latest_snapshot.details.get("base")) == (
            label,
            base_fingerprint,
        )
        if is_rerun or (is_in_place and index_table.find(label)):
            return current_df
    return index_table.publish(apply_batch(papers_df), label, base=base_fingerprint)


def _prepare_writes(requests_df: DataFrame, output: str) -> DataFrame:
    parsed_df = materialize(
        index_writes.parse_requests(requests_df.distinct()).drop("fields")
    )
    SnapshotTable(requests_df.sparkSession, f"{output}/rejected_requests").publish(
        index_writes.get_rejected_requests(parsed_df)
    )
    return index_writes.get_latest_writes(parsed_df)


def _prepare_updates(
    updates_df: DataFrame, lifetimes_df: DataFrame, output: str
) -> DataFrame:
    parsed_df = materialize(index_updates.parse_updates(updates_df, lifetimes_df))
    SnapshotTable(updates_df.sparkSession, f"{output}/rejected_updates").publish(
        index_updates.get_rejected_updates(parsed_df)
    )
    return parsed_df
