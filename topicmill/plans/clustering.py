"""Clustering queries for vectors, documents, posts and papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.vectors import is_usable
from topicmill.jobs import papers, post_clusters, recluster, vectors
from topicmill.models import text_clusters
from topicmill.models.corpus import Corpus
from topicmill.models.kmeans_sweep import sweep_cluster_counts
from topicmill.models.points import DenseLayout
from topicmill.operators import hashing
from topicmill.operators.documents import (
    tokenize_documents,
    top_terms_by_document_frequency,
)
from topicmill.plans.arrivals import older_and_newer
from topicmill.sources.tables import (
    CLUSTERS,
    DOCUMENTS,
    FEATURE_VECTORS,
    INDEX_REQUESTS,
    PAPERS,
    POST_FILES,
    VECTOR_LENGTH,
)
from topicmill.sources.workspace import new_temp_location


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the dense vectors into ten k-means clusters."""
    return vectors.cluster_vectors(
        spark,
        FEATURE_VECTORS.location(data_dir),
        new_temp_location(spark, "vector-clusters"),
    )


def kmeans_from_label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a cluster using k-means initialised from the class centroids."""
    return vectors.refine_class_centres(
        spark,
        FEATURE_VECTORS.location(data_dir),
        new_temp_location(spark, "class-centres"),
    )


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report centroids, cost and silhouette score for k from 2 to 12, to help choose k."""
    valid_vectors = FEATURE_VECTORS.load(spark, data_dir).filter(
        is_usable("features", VECTOR_LENGTH)
    )
    return sweep_cluster_counts(
        valid_vectors, "vector_id", DenseLayout("features", VECTOR_LENGTH), range(2, 13)
    ).selectExpr(
        "k",
        "cluster_no",
        "posexplode(centre) AS (pos, center_value)",
        "cluster_size",
        "cost",
        "silhouette",
    )


def gmm_dct_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's memberships in a ten-component Gaussian mixture over the first eight DCT coefficients."""
    memberships = vectors.fit_mixture(
        spark, FEATURE_VECTORS.location(data_dir), new_temp_location(spark, "mixture")
    )
    return memberships.selectExpr(
        "vector_id", "posexplode(probabilities) AS (component, probability)"
    )


def new_vector_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each vector's memberships and log density with a saved mixture fitted on all but the last seven days."""
    train_path, recent_path = older_and_newer(
        spark, data_dir, FEATURE_VECTORS, "created_at"
    )
    model_path = new_temp_location(spark, "mixture")
    fitted = vectors.fit_mixture(spark, train_path, model_path).withColumn(
        "is_new", F.lit(False)
    )
    scored = vectors.score_memberships(
        spark, recent_path, model_path, model_path
    ).withColumn("is_new", F.lit(True))
    by_component = fitted.unionByName(scored).selectExpr(
        "*", "posexplode(probabilities) AS (component, probability)"
    )
    return by_component.select(
        "vector_id", "component", "is_new", "probability", "log_density"
    )


def kmeans_cosine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group multilingual documents into four clusters by cosine similarity, with each cluster's size and top terms."""
    hashed = hashing.hashed_tfidf(
        tokenize_documents(DOCUMENTS.load(spark, data_dir, spread=True)),
        ["doc_id", "terms"],
    )
    corpus = Corpus(
        hashed.filter("array_max(unit_weights) > 0").drop("terms"),
        "doc_id",
        "buckets",
        "unit_weights",
    )
    assignments, _ = text_clusters.cluster(corpus, 4, text_clusters.CosineRule)
    cluster_summaries = top_terms_by_document_frequency(
        hashed.join(assignments, "doc_id"), "cluster_no", 5
    )
    enriched = assignments.join(F.broadcast(cluster_summaries), "cluster_no")
    return enriched.select(
        "doc_id", "cluster_no", "cosine", "cluster_size", "top_terms"
    )


def post_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group raw posts into twenty topic clusters after stop word removal, stemming and tf-idf weighting."""
    return post_clusters.cluster_posts(
        spark, POST_FILES.location(data_dir), new_temp_location(spark, "post-clusters")
    )


def post_cluster_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trending topics by assigning the last seven days of posts to saved clusters fitted on older posts."""
    return post_clusters.report_trends(
        spark, POST_FILES.location(data_dir), new_temp_location(spark, "post-clusters")
    )


def bisecting_post_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to a leaf in a hierarchy of at most twenty topics."""
    assignments = post_clusters.build_post_tree(
        spark, POST_FILES.location(data_dir), new_temp_location(spark, "post-tree")
    )
    return assignments.drop("cluster_no")


def new_post_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post to a leaf in a saved hierarchy fitted on all but the last seven days."""
    train_path, recent_path = older_and_newer(
        spark, data_dir, POST_FILES, "modified_at"
    )
    model_path = new_temp_location(spark, "post-tree")
    fitted = POST_FILES.read(spark, train_path).join(
        post_clusters.build_post_tree(spark, train_path, model_path),
        "file_path",
        "left",
    )
    routed = post_clusters.route_posts(
        spark, recent_path, model_path, model_path
    ).withColumn("is_new", F.lit(True))
    return fitted.selectExpr(
        "file_path", "false AS is_new", "tree_path", "sq_distance"
    ).unionByName(routed)


def post_clustering_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well k-means, bisecting k-means and a topic model recover the newsgroup labels."""
    return post_clusters.compare_methods(
        spark, POST_FILES.location(data_dir), new_temp_location(spark, "post-methods")
    )


def paper_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each project's papers into at most six clusters and write the assignments back to the index."""
    return papers.cluster_papers(
        spark, PAPERS.location(data_dir), new_temp_location(spark, "paper-clusters")
    )


def assign_unclustered_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unclustered paper to the nearest existing cluster."""
    return papers.assign_unclustered(
        spark, PAPERS.location(data_dir), new_temp_location(spark, "paper-clusters")
    )


def project_recluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recluster every project that is at least 25% stale, carrying its cluster numbers over to the new run."""
    input_paths = (
        table.location(data_dir) for table in (PAPERS, INDEX_REQUESTS, CLUSTERS)
    )
    return recluster.recluster_projects(
        spark, *input_paths, new_temp_location(spark, "reclustered")
    )
