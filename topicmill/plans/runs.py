"""Queries on stored clustering runs and the cluster assignments in the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.numbers import score_desc
from topicmill.jobs import index as jobs
from topicmill.operators import cluster_runs, term_centres
from topicmill.operators.agreement import compute_agreement_scores
from topicmill.operators.cluster_runs import RUN_KEY
from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.operators.skew import top_n_per_group
from topicmill.sources.tables import CLUSTERS, INDEX_REQUESTS, PAPERS
from topicmill.sources.workspace import materialize, new_temp_location

_CLUSTER_KEY = ["project_id", "cluster_no"]


def clusters_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full cluster assignments table and return the validated copy."""
    return jobs.export_clusters(
        spark, CLUSTERS.location(data_dir), new_temp_location(spark, "clusters-export")
    )


def cluster_writeback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published index after writing back the assignments from each project's latest run."""
    input_paths = PAPERS.location(data_dir), CLUSTERS.location(data_dir)
    return jobs.write_back_clusters(
        spark, *input_paths, new_temp_location(spark, "index")
    ).select(*PAPER_KEY, *jobs.DOCUMENT_COLUMNS)


def cluster_index_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index with the latest run, reporting matches, mismatches and missing documents."""
    return cluster_runs.reconcile_assignments(
        PAPERS.load(spark, data_dir), CLUSTERS.load(spark, data_dir)
    )


def projects_to_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each project's documents added or replaced since its latest run."""
    return cluster_runs.compute_staleness(
        *(table.load(spark, data_dir) for table in (PAPERS, INDEX_REQUESTS, CLUSTERS))
    )


def cluster_run_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every cluster in every run."""
    return cluster_runs.compute_cluster_sizes(CLUSTERS.load(spark, data_dir))


def cluster_run_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count document transitions between clusters in consecutive runs and flag each new cluster's largest source."""
    size_window = "OVER (PARTITION BY project_id, run_no, cluster_no ORDER BY documents DESC, previous_cluster)"
    transitions = cluster_runs.count_cluster_transitions(CLUSTERS.load(spark, data_dir))
    return transitions.drop("previous_run").selectExpr(
        "*", f"row_number() {size_window} = 1 AS main_source"
    )


def cluster_run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each project's clustering stability between consecutive runs by adjusted Rand index and NMI."""
    transitions = cluster_runs.count_cluster_transitions(CLUSTERS.load(spark, data_dir))
    run_pair_key = [*RUN_KEY, "previous_run"]
    scores = compute_agreement_scores(
        transitions, run_pair_key, "cluster_no", "previous_cluster", "documents"
    )
    return scores.filter("items >= 2").selectExpr(
        *run_pair_key, "items AS documents", "adjusted_rand", "nmi"
    )


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stems by mean weight for each cluster in the index."""
    papers = PAPERS.load(spark, data_dir, spread=True)
    weights, clustered_papers = (
        df.filter("cluster_no IS NOT NULL") for df in (project_weights(papers), papers)
    )
    centroids = term_centres.means(weights, clustered_papers, _CLUSTER_KEY)
    top_terms = top_n_per_group(
        centroids, _CLUSTER_KEY, [score_desc("centre_weight"), "term"], 10
    )
    return top_terms.selectExpr(
        *_CLUSTER_KEY,
        "rank",
        "term AS stem",
        "centre_weight AS mean_weight",
        "size AS cluster_size",
    )


def cluster_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three papers closest to the centroid of each cluster in the index."""
    papers = PAPERS.load(spark, data_dir, spread=True)
    clustered_weights = project_weights(papers).filter("cluster_no IS NOT NULL")
    weights = materialize(
        clustered_weights.select(*PAPER_KEY, "cluster_no", "term", "unit_weight")
    )
    centroids = term_centres.compute_unit_centroids(weights, _CLUSTER_KEY)
    similarities = term_centres.dot_products(
        weights, centroids, _CLUSTER_KEY, [*PAPER_KEY, "cluster_no"]
    )
    top_papers = top_n_per_group(
        similarities, _CLUSTER_KEY, [score_desc("dot"), "doc_id"], 3
    ).join(papers.select(*PAPER_KEY, "title"), PAPER_KEY)
    return top_papers.selectExpr(
        *_CLUSTER_KEY, "rank", "doc_id", "title", "dot AS cosine"
    )
