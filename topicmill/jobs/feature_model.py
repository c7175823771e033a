"""Jobs that fit and save a standard Spark ML text feature pipeline and use it to vectorise texts."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.models import text_features
from topicmill.operators.posts import extract_post_bodies
from topicmill.sources.files import Folder
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES, Table


def fit_feature_model(
    spark: SparkSession,
    posts: str,
    model: str,
    max_terms: int = text_features.MAX_TERMS,
) -> None:
    """Fit the vocabulary and IDF on all post bodies and save a model that ``PipelineModel.load`` can read.

    The ``model`` path must not exist yet. The model is staged and only moved there once it is complete.
    The pipeline's input column is ``text``.
    """
    parent, _, name = Folder(spark, model).absolute().rpartition("/")
    staging_name = f"{name}.{uuid.uuid4().hex}"
    text_features.fit(
        extract_post_bodies(POST_FILES.read(spark, posts, spread=True)), max_terms
    ).save(f"{parent}/{staging_name}")
    Folder(spark, parent).move(staging_name, model)


def vectorize_texts(
    spark: SparkSession, model: str, texts: str, output: str, column: str = "text"
) -> DataFrame:
    """Transform a text ``column`` of any table into sparse vectors with a saved model, without refitting.

    Publishes ``text_vectors``: the table's other columns, ``counts``, ``weights`` and the unit-norm ``features``.
    """
    input_df = Table("texts", f"`{column}` string", (column,)).read(
        spark, texts, "keep"
    )
    renamed_df = input_df.select(
        *(name for name in input_df.columns if name != column),
        F.col(column).alias("text"),
    )
    vectors_df = text_features.vectorize(PipelineModel.load(model), renamed_df)
    return SnapshotTable(spark, f"{output}/text_vectors").publish(vectors_df)
