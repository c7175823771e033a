"""Jobs that cluster each project's papers and write the assignments to the index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.models.project_kmeans import cluster_projects
from topicmill.operators import term_centres
from topicmill.operators.index_updates import apply_cluster_assignments
from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import PAPERS, fingerprint
from topicmill.sources.workspace import materialize


def cluster_papers(
    spark: SparkSession, papers: str, output: str, clusters: int = 6, run_no: int = 1
) -> DataFrame:
    """Cluster each project's papers by stem TF-IDF, ignoring existing assignments.

    Publishes ``clusters`` (the assignments schema plus ``sq_distance``), then ``index`` with the new
    assignments applied. A restart skips any table that is already published.
    Returns one row per paper, with a null cluster and distance for papers with a zero vector.
    """
    index = PAPERS.read(spark, papers, "keep", spread=True)
    label = f"{fingerprint(index)} clusters={clusters} run={run_no}"

    def fit() -> DataFrame:
        fitted = cluster_projects(project_weights(index), clusters)
        return fitted.selectExpr(
            "*", f"{run_no} AS run_no", "current_timestamp() AS assigned_at"
        )

    assignments = SnapshotTable(spark, f"{output}/clusters").publish_once(label, fit)
    updated_index = SnapshotTable(spark, f"{output}/index").publish_once(
        label, lambda: apply_cluster_assignments(index, assignments)
    )
    return (
        updated_index.select(PAPER_KEY)
        .join(assignments, PAPER_KEY, "left")
        .select(*PAPER_KEY, "cluster_no", "sq_distance")
    )


def assign_unclustered(spark: SparkSession, papers: str, output: str) -> DataFrame:
    """Assign unclustered papers to the nearest existing cluster in their project, without refitting.

    Publishes ``assignments`` (returned; null where no cluster shares a stem with the paper) and ``index``.
    """
    index = PAPERS.read(spark, papers, "keep", spread=True)
    weights = materialize(
        project_weights(index).select(*PAPER_KEY, "cluster_no", "term", "unit_weight")
    )
    centroids = term_centres.compute_unit_centroids(
        weights.filter("cluster_no IS NOT NULL"), ["project_id", "cluster_no"]
    )
    unclustered_weights = weights.filter("cluster_no IS NULL").drop("cluster_no")
    nearest_clusters = term_centres.find_nearest_centroid(
        unclustered_weights, centroids, ["project_id"], PAPER_KEY, "cluster_no"
    )
    new_assignments = (
        index.filter("cluster_no IS NULL")
        .select(PAPER_KEY)
        .join(nearest_clusters, PAPER_KEY, "left")
    )
    assignments = SnapshotTable(spark, f"{output}/assignments").publish(new_assignments)
    SnapshotTable(spark, f"{output}/index").publish(
        apply_cluster_assignments(index, assignments)
    )
    return assignments
