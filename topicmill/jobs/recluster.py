"""Job that reclusters stale projects while keeping their cluster numbers stable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.jobs.index import index_documents
from topicmill.models.project_kmeans import cluster_projects
from topicmill.operators import cluster_runs
from topicmill.operators.index_updates import apply_cluster_assignments
from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.operators.skew import Lookup
from topicmill.sources.names import Catalog
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import CLUSTERS, INDEX_REQUESTS, PAPERS, fingerprint
from topicmill.sources.workspace import materialize


def recluster_projects(
    spark: SparkSession,
    papers: str,
    requests: str,
    clusters: str,
    output: str,
    due_share: float = 0.25,
    max_clusters: int = 6,
) -> DataFrame:
    """Apply the index requests and recluster each project whose fraction of stale documents is at least ``due_share``.

    Each new cluster inherits the number of the previous cluster it overlaps most. ``clusters`` (with the new runs
    appended) and ``paper_index`` are registered atomically in a catalog at ``output``. A restart resumes from the last
    completed step, and a rerun on the same input is a no-op. Returns one row per document in the reclustered projects.
    """
    stored_papers = PAPERS.read(spark, papers)
    request_log = INDEX_REQUESTS.read(spark, requests)
    runs = CLUSTERS.read(spark, clusters, "keep")
    label = f"{fingerprint(stored_papers, request_log, runs)} due_share={due_share} max_clusters={max_clusters}"
    documents = index_documents(spark, papers, requests, f"{output}/written")

    def fit_stale_projects() -> DataFrame:
        stale_projects = cluster_runs.compute_staleness(
            stored_papers, request_log, runs
        ).filter(F.col("outdated_share") >= due_share)
        return _compute_next_runs(
            documents, runs, stale_projects.select("project_id"), max_clusters
        )

    tables = {
        name: SnapshotTable(spark, f"{output}/tables/{name}")
        for name in ("clusters", "paper_index")
    }
    new_runs = SnapshotTable(spark, f"{output}/tables/new_runs").publish_once(
        label, fit_stale_projects
    )
    assignments = new_runs.filter("cluster_no IS NOT NULL")
    new_records = assignments.selectExpr(
        *PAPER_KEY, "run_no", "cluster_no", "current_timestamp() AS assigned_at"
    )
    tables["clusters"].publish_once(
        label, lambda: runs.unionByName(new_records, allowMissingColumns=True)
    )
    tables["paper_index"].publish_once(
        label, lambda: apply_cluster_assignments(documents, assignments)
    )
    Catalog(spark, output).register(
        **{name: table.location for name, table in tables.items()}
    )
    return new_runs


def _compute_next_runs(
    documents: DataFrame, runs: DataFrame, projects: DataFrame, max_clusters: int
) -> DataFrame:
    last_runs = runs.groupBy("project_id").agg(F.expr("max(run_no) AS last_run"))
    next_runs = projects.join(last_runs, "project_id", "left").selectExpr(
        "project_id", "nvl(last_run, 0) + 1 AS run_no"
    )
    next_run_lookup = Lookup(next_runs, ["project_id"])
    papers = next_run_lookup.join(
        documents.select(*PAPER_KEY, "body", "lang", "cluster_no")
    )
    last_run_assignments = next_run_lookup.join(
        cluster_runs.get_latest_run(runs).selectExpr(
            *PAPER_KEY, "cluster_no AS previous_cluster"
        )
    )
    previous_assignments = materialize(last_run_assignments.drop("run_no"))
    new_assignments = materialize(
        cluster_projects(project_weights(papers), max_clusters)
    )
    renumbered = cluster_runs.align_cluster_numbers(
        new_assignments, previous_assignments, max_clusters
    )
    all_papers = (
        papers.select(*PAPER_KEY, "run_no")
        .join(previous_assignments, PAPER_KEY, "left")
        .join(renumbered, PAPER_KEY, "left")
    )
    return all_papers.select(
        *PAPER_KEY, "run_no", "previous_cluster", "cluster_no", "sq_distance"
    )
