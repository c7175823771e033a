"""Clean the cluster assignments table, compare its runs and reconcile it with the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.index_writes import parse_requests
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import lookup_join, top_n_per_group

RUN_KEY = ["project_id", "run_no"]


def filter_complete_assignments(clusters: DataFrame) -> DataFrame:
    """Drop rows with a null ``project_id``, ``doc_id`` or ``cluster_no``."""
    return clusters.filter(
        "project_id IS NOT NULL AND doc_id IS NOT NULL AND cluster_no IS NOT NULL"
    )


def assignments(clusters: DataFrame) -> DataFrame:
    """Deduplicate to the latest assignment per run and document.

    Ties are broken by highest cluster number. Null timestamps sort as oldest.
    """
    latest_df = (
        filter_complete_assignments(clusters)
        .groupBy(*PAPER_KEY, "run_no")
        .agg(F.expr("max(struct(assigned_at, cluster_no)) AS latest"))
    )
    return latest_df.select(
        *PAPER_KEY, "run_no", "latest.cluster_no", "latest.assigned_at"
    )


def get_latest_run(clusters: DataFrame) -> DataFrame:
    """Return the assignments from each project's highest-numbered run."""
    latest_runs = (
        filter_complete_assignments(clusters)
        .groupBy("project_id")
        .agg(F.expr("max(run_no) AS run_no"))
    )
    return lookup_join(assignments(clusters), latest_runs, RUN_KEY)


def compute_cluster_sizes(clusters: DataFrame) -> DataFrame:
    """Return each cluster's document count, share of the run and rank by size."""
    sizes = (
        assignments(clusters)
        .groupBy(*RUN_KEY, "cluster_no")
        .agg(F.expr("count(*) AS documents"))
    )
    return sizes.selectExpr(
        "*",
        "documents / sum(documents) OVER (PARTITION BY project_id, run_no) AS share",
        "row_number() OVER (PARTITION BY project_id, run_no ORDER BY documents DESC, cluster_no) AS size_rank",
    )


def count_cluster_transitions(clusters: DataFrame) -> DataFrame:
    """Count the ``documents`` that each cluster in a run shares with each cluster in the project's previous run."""
    consecutive_runs = (
        filter_complete_assignments(clusters)
        .select(RUN_KEY)
        .distinct()
        .selectExpr(
            *RUN_KEY,
            "lag(run_no) OVER (PARTITION BY project_id ORDER BY run_no) AS previous_run",
        )
    )
    doc_window = "OVER (PARTITION BY project_id, doc_id ORDER BY run_no)"
    transitions = assignments(clusters).selectExpr(
        *RUN_KEY,
        "cluster_no",
        f"lag(run_no) {doc_window} AS previous_run",
        f"lag(cluster_no) {doc_window} AS previous_cluster",
    )
    transition_counts = (
        transitions.filter("previous_run IS NOT NULL")
        .groupBy(transitions.columns)
        .agg(F.expr("count(*) AS documents"))
    )
    # A document missing from a run produces a transition between non-consecutive runs, which this join drops.
    return lookup_join(transition_counts, consecutive_runs, [*RUN_KEY, "previous_run"])


def align_cluster_numbers(
    current_df: DataFrame, previous_df: DataFrame, max_clusters: int
) -> DataFrame:
    """Renumber each project's new clusters to match the ``previous_cluster`` of their documents.

    New and previous clusters are matched greedily by descending document overlap, breaking ties by lowest previous
    and then lowest new cluster number. Unmatched new clusters are numbered in order after the highest previous number.
    A new cluster competes only with the other new clusters, so only its top ``max_clusters`` candidates matter.
    """
    cluster_key = ["project_id", "cluster_no"]
    overlaps = (
        current_df.join(previous_df, PAPER_KEY, "left")
        .groupBy(*cluster_key, "previous_cluster")
        .count()
    )
    top_overlaps = top_n_per_group(
        overlaps, cluster_key, [F.desc("count"), "previous_cluster"], max_clusters + 1
    )
    candidates = top_overlaps.groupBy("project_id").agg(
        F.expr(
            "sort_array(collect_list(struct(-count AS lost, previous_cluster, cluster_no))) AS pairs"
        ),
        F.expr("sort_array(collect_set(cluster_no)) AS clusters"),
    )
    greedy_match_expr = """aggregate(pairs, slice(pairs, 1, 0), (taken, pair) -> IF(
        pair.previous_cluster IS NULL OR array_contains(taken.previous_cluster, pair.previous_cluster)
        OR array_contains(taken.cluster_no, pair.cluster_no), taken, array_append(taken, pair))) AS matched"""
    mapping_expr = """inline(concat(
        transform(matched, pair -> struct(pair.cluster_no, pair.previous_cluster AS number)),
        transform(array_except(clusters, matched.cluster_no),
                  (own, i) -> struct(own AS cluster_no, coalesce(last_number + 1, 0) + i AS number))))"""
    max_numbers = previous_df.groupBy("project_id").agg(
        F.expr("max(previous_cluster) AS last_number")
    )
    matches = candidates.join(max_numbers, "project_id", "left").selectExpr(
        "*", greedy_match_expr
    )
    renumbered_df = lookup_join(
        current_df, matches.selectExpr("project_id", mapping_expr), cluster_key
    )
    return renumbered_df.withColumn("cluster_no", F.col("number")).select(
        current_df.columns
    )


def reconcile_assignments(papers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each document's cluster in the index and in the latest run, with a reconciliation ``status``."""
    indexed_df = papers.selectExpr(
        *PAPER_KEY, "cluster_no AS index_cluster", "true AS stored"
    )
    assigned_df = get_latest_run(clusters).selectExpr(
        *PAPER_KEY, "cluster_no AS table_cluster"
    )
    return indexed_df.join(assigned_df, PAPER_KEY, "full").selectExpr(
        *PAPER_KEY,
        "index_cluster",
        "table_cluster",
        """CASE WHEN stored IS NULL THEN 'no_document'
                WHEN index_cluster IS NULL AND table_cluster IS NULL THEN 'unclustered'
                WHEN table_cluster IS NULL THEN 'not_in_run'
                WHEN index_cluster IS NULL THEN 'not_written'
                WHEN index_cluster = table_cluster THEN 'agrees' ELSE 'differs' END AS status""",
    )


def compute_staleness(
    papers: DataFrame, requests: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Count each project's documents that are missing from its latest run or were updated after being assigned."""
    valid_writes = (
        parse_requests(requests).filter("reason IS NULL").select(*PAPER_KEY, "sent_at")
    )
    documents = (
        valid_writes.unionByName(papers.select(PAPER_KEY), allowMissingColumns=True)
        .groupBy(PAPER_KEY)
        .agg(F.expr("max(sent_at) AS written_at"))
    )
    is_stale = (
        "written_at IS NOT NULL AND (assigned_at IS NULL OR written_at > assigned_at)"
    )
    return (
        documents.join(get_latest_run(clusters), PAPER_KEY, "left")
        .groupBy("project_id")
        .agg(
            F.expr("count(*) AS documents"),
            F.expr("count_if(cluster_no IS NULL) AS unassigned"),
            F.expr(f"count_if(cluster_no IS NOT NULL AND {is_stale}) AS stale"),
        )
        .withColumn("outdated_share", F.expr("(unassigned + stale) / documents"))
    )
