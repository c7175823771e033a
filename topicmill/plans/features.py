"""Term counts, vocabularies and tf-idf vectors, exact and hashed."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.numbers import score_desc, snap_to_zero
from topicmill.functions.text import coalesce_to_empty_array
from topicmill.jobs import feature_model
from topicmill.jobs import posts as jobs
from topicmill.models import text_features
from topicmill.operators import dct, hashing, sketches, text_search, tfidf
from topicmill.operators.documents import tokenize_documents
from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.operators.posts import extract_post_bodies, extract_post_terms
from topicmill.operators.skew import top_n_per_group
from topicmill.sources.tables import (
    DOCUMENTS,
    PAPERS,
    POST_FILES,
    SEARCH_QUERIES,
    TOKEN_ROWS,
)
from topicmill.sources.workspace import new_temp_location


def _load_post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_post_terms(POST_FILES.load(spark, data_dir, spread=True))


def post_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each post."""
    return tfidf.term_counts(
        _load_post_terms(spark, data_dir).select("file_path", "terms")
    )


def post_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an indexed vocabulary of the most frequent terms within the document frequency bounds."""
    return jobs.build_vocabulary(
        spark, POST_FILES.location(data_dir), new_temp_location(spark, "vocabulary")
    )


def post_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's document frequency and idf. Terms that occur in only one post get an idf of 0."""
    return tfidf.compute_idf(_load_post_terms(spark, data_dir), min_df=2)


def post_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's raw and L2-normalised tf-idf weights."""
    return tfidf.compute_tfidf(_load_post_terms(spark, data_dir), ["file_path"]).select(
        "file_path", "term", "weight", "unit_weight"
    )


def post_stem_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the stem counts and L2-normalised tf-idf weights that the clustering and topic jobs train on."""
    stem_vectors = jobs.build_stem_vectors(
        spark, POST_FILES.location(data_dir), new_temp_location(spark, "stem-vectors")
    )
    entries = "inline(arrays_zip(stems, occurrences, unit_weights)) AS (stem, occurrences, unit_weight)"
    return stem_vectors.selectExpr("file_path", entries)


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sentence's raw tokens by hash bucket, without normalising them."""
    sentences = TOKEN_ROWS.load(spark, data_dir).withColumn(
        "terms", coalesce_to_empty_array(F.array_compact("raw_tokens"))
    )
    entries = "inline(arrays_zip(buckets, CAST(occurrences AS array<bigint>))) AS (bucket, occurrences)"
    return hashing.hashed_counts(sentences).selectExpr("sentence_id", entries)


def hashed_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert multilingual documents to L2-normalised hashed tf-idf vectors."""
    vectors = hashing.hashed_tfidf(
        tokenize_documents(DOCUMENTS.load(spark, data_dir, spread=True)), ["doc_id"]
    )
    return vectors.selectExpr(
        "doc_id", "inline(arrays_zip(buckets, unit_weights)) AS (bucket, unit_weight)"
    )


def hash_width_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions at several vector widths, to help choose one."""
    return hashing.collision_report(
        _load_post_terms(spark, data_dir), [1 << 10, 1 << 14, 1 << 18, 1 << 20]
    )


def post_dct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each post's high-dimensional hashed tf-idf vector to its first 32 DCT coefficients."""
    coefficients = dct.sparse_coefficients(
        "buckets", "unit_weights", hashing.DEFAULT_WIDTH, 32
    )
    vectors = hashing.hashed_tfidf(_load_post_terms(spark, data_dir), ["file_path"])
    exploded = vectors.select(
        "file_path", F.posexplode(coefficients).alias("k", "coefficient")
    )
    return exploded.withColumn("coefficient", snap_to_zero("coefficient"))


def paper_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's top five stems by tf-idf weight within its project."""
    weights = project_weights(PAPERS.load(spark, data_dir, spread=True))
    top_stems = top_n_per_group(weights, PAPER_KEY, [score_desc("weight"), "term"], 5)
    return top_stems.selectExpr(*PAPER_KEY, "rank", "term AS stem", "weight")


def recency_weighted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newsgroup's top twenty trending terms, with post weights decaying by a factor of e per week."""
    top_terms = text_search.find_trending_terms(
        _load_post_terms(spark, data_dir), fade_days=7, count=20
    )
    return top_terms.select("folder", "rank", "term", "score")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per newsgroup and overall."""
    return sketches.estimate_vocabulary_sizes(
        _load_post_terms(spark, data_dir), "folder"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that make up at least 0.1% of the corpus, as candidates for additional stop words."""
    return sketches.find_frequent_terms(
        _load_post_terms(spark, data_dir), support=0.001
    )


def post_feature_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every post and search query to a sparse vector using a saved and reloaded Spark ML pipeline."""
    output_dir = new_temp_location(spark, "feature-model")
    feature_model.fit_feature_model(
        spark, POST_FILES.location(data_dir), f"{output_dir}/model"
    )
    posts = extract_post_bodies(POST_FILES.load(spark, data_dir, spread=True))
    queries = SEARCH_QUERIES.load(spark, data_dir).selectExpr(
        "'search'", "string(search_id)", "query_text"
    )
    posts.selectExpr("'post' AS kind", "file_path AS item", "text").union(
        queries
    ).write.parquet(f"{output_dir}/texts")
    vectors = feature_model.vectorize_texts(
        spark, f"{output_dir}/model", f"{output_dir}/texts", output_dir
    )
    vocabulary = text_features.vocabulary(
        spark, PipelineModel.load(f"{output_dir}/model")
    )
    entries = text_features.entries(vectors, vocabulary).withColumn(
        "vector_size", F.lit(vocabulary.count())
    )
    return entries.select(
        "kind",
        "item",
        "term_index",
        "term",
        "occurrences",
        "weight",
        "unit_weight",
        "vector_size",
    )
