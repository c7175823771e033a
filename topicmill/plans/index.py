"""Queries on the document index and its write logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.jobs import index as jobs
from topicmill.jobs import keyed_index, keyword_search, named_tables
from topicmill.jobs.index import DOCUMENT_COLUMNS
from topicmill.operators import index_history, index_writes
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import lookup_join
from topicmill.plans.arrivals import older_and_newer
from topicmill.sources.names import Catalog
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import (
    CLUSTERS,
    DOC_LOOKUPS,
    INDEX_REQUESTS,
    PAPERS,
    SEARCH_QUERIES,
    UPDATE_REQUESTS,
)
from topicmill.sources.workspace import new_temp_location

_PROJECT_TOTALS_SQL = """
WITH assigned AS (SELECT project_id, doc_id, count(*) AS copies FROM clusters GROUP BY project_id, doc_id)
SELECT project_id, count(doc_version) AS documents, coalesce(sum(doc_version), 0) AS version_sum,
       coalesce(sum(copies), 0) AS assignments, coalesce(sum(copies) FILTER (WHERE doc_version IS NULL), 0) AS orphans
FROM paper_index FULL JOIN assigned USING (project_id, doc_id)
WHERE project_id IS NOT NULL GROUP BY project_id"""


def index_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published index after applying all upsert requests."""
    input_paths = PAPERS.location(data_dir), INDEX_REQUESTS.location(data_dir)
    return jobs.index_documents(
        spark, *input_paths, new_temp_location(spark, "index")
    ).select(*PAPER_KEY, *DOCUMENT_COLUMNS)


def index_batches_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly index snapshots after simulating a mid-batch failure and resuming the load."""
    paths = (
        PAPERS.location(data_dir),
        INDEX_REQUESTS.location(data_dir),
        new_temp_location(spark, "weekly-index"),
    )
    jobs.index_by_week(spark, *paths, stop_in_batch=2)
    return jobs.index_by_week(spark, *paths).select(
        "week_start", *PAPER_KEY, "request_id", "title", "doc_version"
    )


def index_partial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published index after applying all partial updates, with an update count per document."""
    input_paths = PAPERS.location(data_dir), UPDATE_REQUESTS.location(data_dir)
    updated = jobs.update_documents(
        spark, *input_paths, new_temp_location(spark, "index")
    )
    previous_versions = PAPERS.load(spark, data_dir).selectExpr(
        *PAPER_KEY, "doc_version AS version_before"
    )
    with_counts = updated.join(previous_versions, PAPER_KEY).selectExpr(
        "*", "doc_version - version_before AS updates"
    )
    return with_counts.select(*PAPER_KEY, *index_writes.JSON_FIELD_NAMES, "updates")


def index_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published index after replaying upserts and partial updates in ``sent_at`` order."""
    input_paths = (
        table.location(data_dir) for table in (PAPERS, INDEX_REQUESTS, UPDATE_REQUESTS)
    )
    return jobs.replay_logs(
        spark, *input_paths, new_temp_location(spark, "index")
    ).select(*PAPER_KEY, *DOCUMENT_COLUMNS)


def index_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome: created, replaced or the rejection reason."""
    return index_history.get_request_outcomes(
        PAPERS.load(spark, data_dir), INDEX_REQUESTS.load(spark, data_dir)
    )


def index_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each project's schema from its JSON documents and flag fields with conflicting types."""
    return index_writes.profile_field_types(INDEX_REQUESTS.load(spark, data_dir))


def index_term_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the document frequencies changed by the requests."""
    input_paths = PAPERS.location(data_dir), INDEX_REQUESTS.location(data_dir)
    return jobs.refresh_term_statistics(
        spark, *input_paths, new_temp_location(spark, "term-statistics")
    )


def fetch_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored document for each lookup, flagging lookups with no match."""
    return jobs.fetch_documents(
        spark, PAPERS.location(data_dir), DOC_LOOKUPS.location(data_dir)
    )


def fetch_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document version as of each lookup, assuming writes are immediately visible."""
    return index_history.fetch_as_of(
        *(
            table.load(spark, data_dir)
            for table in (DOC_LOOKUPS, PAPERS, INDEX_REQUESTS)
        )
    )


def fetch_merged_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf values of each looked-up JSON document after merging updates to arbitrary fields."""
    input_paths = (
        table.location(data_dir)
        for table in (PAPERS, INDEX_REQUESTS, UPDATE_REQUESTS, DOC_LOOKUPS)
    )
    return jobs.fetch_merged_documents(
        spark, *input_paths, new_temp_location(spark, "index")
    )


def index_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the updated index and return the top 10 documents by BM25 per keyword query and project."""
    output_path = new_temp_location(spark, "index")
    jobs.index_documents(
        spark, PAPERS.location(data_dir), INDEX_REQUESTS.location(data_dir), output_path
    )
    keyword_search.build_search_index(spark, f"{output_path}/index", output_path)
    return keyword_search.search_all_projects(
        spark, output_path, SEARCH_QUERIES.location(data_dir)
    )


def keyed_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored or looked-up key, its shard and whether the last hour's writes affected that shard."""
    history_path, last_batch_path = older_and_newer(
        spark, data_dir, INDEX_REQUESTS, "received_at", days=1 / 24
    )
    staging_path = new_temp_location(spark, "index")
    output_path = new_temp_location(spark, "keyed-index")
    jobs.index_documents(spark, PAPERS.location(data_dir), history_path, staging_path)
    keyed_index.shard_index(spark, f"{staging_path}/index", output_path)
    accepted_writes = keyed_index.write_documents(
        spark, last_batch_path, output_path
    ).filter("reason IS NULL")

    index = keyed_index.open_index(spark, output_path)
    shard_no = index.owner(index.shards()).alias("shard_no")
    lookup_counts = (
        DOC_LOOKUPS.load(spark, data_dir)
        .dropna(subset=PAPER_KEY)
        .groupBy(PAPER_KEY)
        .agg(F.expr("count(*) AS lookups"))
    )
    documents = index.read().selectExpr(
        *PAPER_KEY, "true AS found", "title", "doc_version"
    )
    keys = documents.join(lookup_counts, PAPER_KEY, "full").select("*", shard_no)
    affected_shards = accepted_writes.select(
        shard_no, F.expr("true AS touched")
    ).distinct()
    report = lookup_join(keys, affected_shards, ["shard_no"], "left").select(
        *keys.columns, "touched"
    )
    return report.fillna({"found": False, "lookups": 0, "touched": False})


def named_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query project totals through the catalog before a refresh, after a partial refresh and after a full refresh.

    The partial refresh covers only the project with the most valid requests.
    """
    output_path = new_temp_location(spark, "names")
    papers_path = PAPERS.location(data_dir)
    requests_path = INDEX_REQUESTS.location(data_dir)
    SnapshotTable(spark, f"{output_path}/index").publish(
        PAPERS.read(spark, papers_path, "keep")
    )
    SnapshotTable(spark, f"{output_path}/clusters").publish(
        CLUSTERS.load(spark, data_dir).filter("run_no <= 1")
    )
    catalog = Catalog(spark, output_path)
    reader_session = spark.newSession()
    catalog.register(
        paper_index=f"{output_path}/index", clusters=f"{output_path}/clusters"
    )

    def snapshot_totals(stage: str) -> DataFrame:
        named_tables.run_sql(
            reader_session, output_path, _PROJECT_TOTALS_SQL
        ).write.parquet(f"{output_path}/{stage}")
        return spark.read.parquet(f"{output_path}/{stage}").select(
            F.lit(stage).alias("stage"), "*"
        )

    jobs.index_documents(spark, papers_path, requests_path, output_path)
    jobs.export_clusters(spark, CLUSTERS.location(data_dir), output_path)
    pending_totals = snapshot_totals("pending")
    valid_requests = index_writes.parse_requests(
        INDEX_REQUESTS.load(spark, data_dir)
    ).filter("reason IS NULL")
    request_counts = (
        valid_requests.select("project_id", "request_id")
        .distinct()
        .groupBy("project_id")
        .count()
    )
    if top_project := request_counts.orderBy(F.desc("count"), "project_id").first():
        catalog.refresh_project("paper_index", top_project.project_id)
    partial_totals = snapshot_totals("partial")
    catalog.refresh()
    return pending_totals.union(partial_totals).union(snapshot_totals("refreshed"))
