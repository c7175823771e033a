"""Cosine similarity queries on vectors, texts and newsgroups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.numbers import ZERO_TOLERANCE
from topicmill.functions.text import english_terms
from topicmill.functions.vectors import euclidean_norm, is_usable_nonzero
from topicmill.jobs import folders, neighbors
from topicmill.jobs.index import index_documents
from topicmill.jobs.related_refresh import refresh_related
from topicmill.operators import dct, term_centres, text_search, tfidf, vector_search
from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.operators.posts import extract_post_terms, split_by_age
from topicmill.operators.related import find_related_papers
from topicmill.operators.similar_pairs import find_similar_pairs
from topicmill.operators.skew import lookup_join
from topicmill.operators.vector_index import approximate_neighbors
from topicmill.plans.arrivals import older_and_newer
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import (
    FEATURE_VECTORS,
    INDEX_REQUESTS,
    PAPERS,
    POST_FILES,
    PROBE_VECTORS,
    SEARCH_QUERIES,
    VECTOR_LENGTH,
    Table,
)
from topicmill.sources.workspace import new_temp_location


def _load_nonzero_vectors(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    vectors = table.load(spark, data_dir, spread=table is FEATURE_VECTORS)
    return vectors.filter(is_usable_nonzero("features", VECTOR_LENGTH)).selectExpr(
        f"{table.key[0]} AS id", "features"
    )


def vector_cosine_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 stored vectors by cosine similarity for each probe."""
    probes, vectors = (
        _load_nonzero_vectors(spark, data_dir, table).selectExpr(
            "0 AS cell", "id", "features AS vector"
        )
        for table in (PROBE_VECTORS, FEATURE_VECTORS)
    )
    top_k = vector_search.exact_top_k(probes, vectors, 10)
    return top_k.selectExpr("id AS probe_id", "rank", "neighbor AS vector_id", "cosine")


def vector_neighbors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbors for each stored vector."""
    vectors = _load_nonzero_vectors(spark, data_dir, FEATURE_VECTORS).withColumnRenamed(
        "features", "vector"
    )
    top_k = approximate_neighbors(vectors, 5)
    return top_k.selectExpr(
        "id AS vector_id", "rank", "neighbor AS neighbor_id", "cosine"
    )


def vector_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 neighbors for each vector from the last seven days, at 90% and 99% target recall.

    Neighbors come from a saved index of the older vectors.
    """
    history_path, recent_path = older_and_newer(
        spark, data_dir, FEATURE_VECTORS, "created_at"
    )
    index_path = new_temp_location(spark, "vector-index")
    neighbors.build_vector_index(spark, history_path, index_path)

    def search_at_recall(target_pct: int) -> DataFrame:
        results = neighbors.find_neighbors(
            spark,
            index_path,
            recent_path,
            f"{index_path}/at-{target_pct}",
            10,
            target_pct,
        )
        return results.selectExpr(f"{target_pct} AS target_pct", "*")

    return search_at_recall(90).union(search_at_recall(99))


def neighbor_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five neighbors per vector after incrementally adding the last seven days to a saved k-NN graph."""
    history_path, recent_path = older_and_newer(
        spark, data_dir, FEATURE_VECTORS, "created_at"
    )
    index_path = new_temp_location(spark, "neighbor-graph")
    neighbors.build_vector_index(spark, history_path, index_path)
    neighbors.link_vectors(spark, index_path, index_path)
    neighbors.add_vectors(spark, recent_path, index_path)
    return neighbors.link_vectors(spark, index_path, index_path)


def dct_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each probe's 10 nearest neighbors are retrieved using only 4, 8 or 16 DCT coefficients."""

    def load_full_and_truncated_vectors(table: Table) -> DataFrame:
        return (
            dct.transform(
                _load_nonzero_vectors(spark, data_dir, table),
                "features",
                "coefficients",
            )
            .withColumn("cell", F.expr(f"explode(array(4, 8, 16, {VECTOR_LENGTH}))"))
            .withColumn("cut", F.expr("slice(coefficients, 1, cell)"))
            .withColumn("length", euclidean_norm("cut"))
            .withColumn(
                "cut",
                F.expr(f"IF(length < {ZERO_TOLERANCE}, array_repeat(0D, cell), cut)"),
            )
            .selectExpr(
                "cell", "id", f"IF(cell = {VECTOR_LENGTH}, features, cut) AS vector"
            )
        )

    top_k = vector_search.exact_top_k(
        load_full_and_truncated_vectors(PROBE_VECTORS),
        load_full_and_truncated_vectors(FEATURE_VECTORS),
        10,
    )
    return (
        top_k.withColumn(
            "is_true",
            F.expr(f"max(cell) OVER (PARTITION BY id, neighbor) = {VECTOR_LENGTH}"),
        )
        .filter(f"cell < {VECTOR_LENGTH}")
        .groupBy(F.expr("id AS probe_id"), F.expr("cell AS kept"))
        .agg(F.expr("count_if(is_true) AS hits"))
    )


def post_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts by cosine similarity for each search query."""
    queries = SEARCH_QUERIES.load(spark, data_dir).select(
        "search_id", english_terms("query_text").alias("terms")
    )
    posts = extract_post_terms(POST_FILES.load(spark, data_dir, spread=True))
    return text_search.search(posts, "file_path", queries, 10).select(
        "search_id", "rank", "file_path", "cosine"
    )


def text_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 posts for each search query from a saved index, skipping its longest posting lists."""
    index_path = new_temp_location(spark, "text-index")
    neighbors.build_text_index(spark, POST_FILES.location(data_dir), index_path)
    return neighbors.find_posts(
        spark, index_path, SEARCH_QUERIES.location(data_dir), index_path
    )


def post_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of posts with a TF-IDF cosine similarity of at least 0.8."""
    posts = extract_post_terms(POST_FILES.load(spark, data_dir, spread=True)).drop(
        "modified_at"
    )
    return find_similar_pairs(posts, "file_path", threshold=0.8).selectExpr(
        "a.file_path AS path_a",
        "b.file_path AS path_b",
        "cosine",
        "a.folder = b.folder AS same_folder",
    )


def related_papers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three related papers from the same project for each paper."""
    weights = project_weights(PAPERS.load(spark, data_dir, spread=True))
    return find_related_papers(weights, 3).select(
        *PAPER_KEY, "rank", "related_id", "cosine"
    )


def related_papers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three related papers per paper after the last hour's writes, flagging the recomputed results."""
    _, last_hour_path = older_and_newer(
        spark, data_dir, INDEX_REQUESTS, "received_at", days=1 / 24
    )
    output_path = new_temp_location(spark, "related")
    refresh_related(spark, PAPERS.location(data_dir), output_path)
    index_documents(spark, PAPERS.location(data_dir), last_hour_path, output_path)
    related = refresh_related(spark, f"{output_path}/index", output_path)
    projects = SnapshotTable(spark, f"{output_path}/related_projects").read()
    return lookup_join(related, projects, ["project_id"], popularity="papers").select(
        *related.columns, "searched"
    )


def folder_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between newsgroup centroids to identify easily confused topics."""
    weights = tfidf.compute_tfidf(
        extract_post_terms(POST_FILES.load(spark, data_dir, spread=True)), ["file_path"]
    )
    return term_centres.pairwise_cosines(
        term_centres.compute_unit_centroids(weights.filter("idf > 0"), ["folder"]),
        "folder",
    )


def new_post_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign posts from the last seven days to the nearest folder using a saved model trained on older posts."""
    training_posts, recent_posts = split_by_age(
        POST_FILES.load(spark, data_dir, spread=True), days=7
    )
    model_path = new_temp_location(spark, "folder-model")
    folders.save_folder_model(training_posts, model_path)
    return folders.predict_folders(recent_posts, model_path)
