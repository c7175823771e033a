"""Jobs for nearest neighbour search by cosine similarity. Target recall is a percentage; 100 means exact search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import english_terms
from topicmill.functions.vectors import is_usable_nonzero
from topicmill.operators import neighbor_graph
from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.operators.posts import extract_post_terms
from topicmill.operators.related import find_related_papers
from topicmill.operators.text_index import TextIndex
from topicmill.operators.vector_index import VectorIndex, add_to_saved
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import (
    FEATURE_VECTORS,
    PAPERS,
    POST_FILES,
    SEARCH_QUERIES,
    VECTOR_LENGTH,
    fingerprint,
)


def build_vector_index(
    spark: SparkSession, vectors: str, output: str, length: int = VECTOR_LENGTH
) -> DataFrame:
    """Build and save an index of all finite, non-zero vectors of dimension ``length``, and return its cell sizes.

    Publishes ``members`` and ``centres``. Searches read both from the same build, even during a concurrent rebuild.
    """
    index = VectorIndex.build(_read_indexable_vectors(spark, vectors, length))
    index.save(output)
    return index.centres.table.selectExpr("id AS cell", "size")


def add_vectors(
    spark: SparkSession, vectors: str, output: str, length: int = VECTOR_LENGTH
) -> DataFrame:
    """Upsert vectors into the index at ``output`` without a full rebuild, and return its cell sizes.

    Centroids are refitted whenever the index doubles in size. Replaying the latest batch is a no-op.
    """
    batch = FEATURE_VECTORS.read(spark, vectors)
    add_to_saved(
        get_latest_indexable_vectors(batch, length), output, fingerprint(batch)
    )
    return VectorIndex.load(spark, output).centres.table.selectExpr(
        "id AS cell", "size"
    )


def find_neighbors(
    spark: SparkSession,
    index: str,
    vectors: str,
    output: str,
    count: int = 10,
    target_pct: float = 95.0,
) -> DataFrame:
    """Find each vector's nearest neighbours in a saved index.

    Publishes ``neighbors``, with ``estimated_recall`` measured against exact results for a sample.
    Vectors that are zero, non-finite or do not match the index dimension are skipped.
    """
    vector_index = VectorIndex.load(spark, index)
    result = vector_index.search(
        _read_indexable_vectors(spark, vectors, vector_index.length),
        count,
        target_pct / 100,
    )
    neighbors = result.rows.selectExpr(
        "id AS vector_id", "rank", "neighbor AS neighbor_id", "cosine"
    )
    return SnapshotTable(spark, f"{output}/neighbors").publish(
        neighbors.withColumn("estimated_recall", F.lit(result.estimated_recall)),
        target_pct=target_pct,
        visited_cells=result.visited_cells,
        cells=vector_index.centres.count,
    )


def link_vectors(
    spark: SparkSession,
    index: str,
    output: str,
    count: int = 5,
    target_pct: float = 95.0,
) -> DataFrame:
    """Build or incrementally update the k-nearest-neighbour graph of a saved index.

    Publishes ``nearest``, whose snapshot records the measured recall after each step, and ``links``, which seeds the
    next run. Only new and changed vectors start from scratch; updates reach existing vectors through their neighbours.
    """
    links_table = SnapshotTable(spark, f"{output}/links")
    previous_links = links_table.read() if links_table.latest() else None
    graph = neighbor_graph.build_neighbor_graph(
        VectorIndex.load(spark, index), count, target_pct / 100, previous_links
    )
    links_table.publish(graph.links)
    return SnapshotTable(spark, f"{output}/nearest").publish(
        graph.rows.toDF("vector_id", "rank", "neighbor_id", "cosine"),
        target_pct=target_pct,
        fresh_vectors=graph.fresh_vectors,
        recalls=graph.recalls,
        needed_search=graph.needed_search,
    )


def relate_papers(
    spark: SparkSession,
    papers: str,
    output: str,
    count: int = 3,
    target_pct: float = 95.0,
) -> DataFrame:
    """Find each paper's most similar papers within its project, using stem TF-IDF. Publishes ``related``."""
    related = find_related_papers(
        project_weights(PAPERS.read(spark, papers, spread=True)),
        count,
        target_pct / 100,
    )
    return SnapshotTable(spark, f"{output}/related").publish(
        related.select(*PAPER_KEY, "rank", "related_id", "cosine")
    )


def build_text_index(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Build and save a cosine similarity index of the posts' TF-IDF vectors, and return its terms.

    Publishes ``postings``, ``vectors``, ``copies`` and ``terms``. Searches read all four from the same build.
    """
    documents = extract_post_terms(POST_FILES.read(spark, posts, spread=True))
    index = TextIndex.build(documents.withColumnRenamed("file_path", "id"))
    index.save(output)
    return index.terms.drop("champions")


def find_posts(
    spark: SparkSession, index: str, searches: str, output: str, count: int = 10
) -> DataFrame:
    """Find the most similar posts for each query by exact search of a saved index, without reading the source posts.

    Publishes ``matches``, whose snapshot records the number of postings visited and skipped.
    """
    queries = SEARCH_QUERIES.read(spark, searches).withColumn(
        "terms", english_terms("query_text")
    )
    result = TextIndex.load(spark, index).search(
        queries.withColumnRenamed("search_id", "id"), count
    )
    return SnapshotTable(spark, f"{output}/matches").publish(
        result.rows.toDF("search_id", "rank", "file_path", "cosine"),
        visited_postings=result.visited_postings,
        skipped_postings=result.skipped_postings,
    )


def get_latest_indexable_vectors(df: DataFrame, length: int) -> DataFrame:
    """Return the latest indexable ``vector`` for each ``id``, breaking ties by the greatest vector."""
    valid_vectors = df.filter(is_usable_nonzero("features", length))
    return valid_vectors.groupBy(F.expr("vector_id AS id")).agg(
        F.expr("max((created_at, features)).features AS vector")
    )


def _read_indexable_vectors(
    spark: SparkSession, vectors: str, length: int
) -> DataFrame:
    df = FEATURE_VECTORS.read(spark, vectors, spread=True)
    return df.filter(is_usable_nonzero("features", length)).selectExpr(
        "vector_id AS id", "features AS vector"
    )
