"""Jobs that train a nearest-centroid folder classifier and use it to classify new posts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import bag_of_words
from topicmill.operators import term_centres, tfidf
from topicmill.operators.posts import extract_post_terms
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES
from topicmill.sources.workspace import materialize


def fit_folder_model(spark: SparkSession, posts: str, output: str) -> None:
    """Fit IDF weights and one centroid per folder. Publishes ``term_weights`` and ``centres``."""
    save_folder_model(POST_FILES.read(spark, posts, spread=True), output)


def file_posts(spark: SparkSession, posts: str, model: str, output: str) -> DataFrame:
    """Assign each post to the nearest folder in a saved model, without refitting. Publishes ``predictions``."""
    predictions_df = predict_folders(POST_FILES.read(spark, posts, spread=True), model)
    return SnapshotTable(spark, f"{output}/predictions").publish(predictions_df)


def save_folder_model(files_df: DataFrame, model: str) -> None:
    """Fit and publish both model tables with one shared label, so an interrupted run cannot mix two model versions."""
    spark = files_df.sparkSession
    documents_df = extract_post_terms(files_df)
    label = uuid.uuid4().hex
    idf_df = SnapshotTable(spark, f"{model}/term_weights").publish(
        tfidf.compute_idf(documents_df), label
    )
    counts_df = tfidf.build_idf_lookup(idf_df.filter("idf > 0")).join(
        tfidf.term_counts(documents_df)
    )
    centroids_df = term_centres.compute_unit_centroids(
        tfidf.unit_weights(counts_df, ["file_path"]), ["folder"]
    )
    SnapshotTable(spark, f"{model}/centres").publish(centroids_df, label)


def predict_folders(files_df: DataFrame, model: str) -> DataFrame:
    """Return each post's ``predicted_folder``, ``cosine`` and out-of-vocabulary term count using a saved model."""
    centroids_table = SnapshotTable(files_df.sparkSession, f"{model}/centres")
    idf_table = SnapshotTable(files_df.sparkSession, f"{model}/term_weights")
    centroids_df = centroids_table.read()
    idf_df = idf_table.read(idf_table.find(centroids_table.latest().label))
    counts_df = extract_post_terms(files_df).select(
        "file_path", F.inline_outer(bag_of_words("terms"))
    )
    weights_df = materialize(
        tfidf.unit_weights(
            tfidf.build_idf_lookup(idf_df).join(counts_df, "left"), ["file_path"]
        )
    )
    nearest_df = term_centres.find_nearest_centroid(
        weights_df.filter("idf > 0"), centroids_df, [], ["file_path"], "folder"
    )
    unseen_counts_df = weights_df.groupBy("file_path").agg(
        F.expr("count(term) - count(idf) AS unseen_terms")
    )
    predictions_df = unseen_counts_df.join(nearest_df, "file_path", "left")
    return predictions_df.selectExpr(
        "file_path", "folder AS predicted_folder", "cosine", "unseen_terms"
    )
