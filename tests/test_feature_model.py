"""Tests that the saved feature pipeline uses only built-in Spark ML stages and its vectors work with estimators."""

import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans

from tests.support import assert_same_rows, collect_rows
from topicmill.jobs import feature_model
from topicmill.models import text_features
from topicmill.plans import features


def test_saved_pipeline_uses_builtin_stages_and_matches_post_vocabulary(
    spark, awkward, output
):
    feature_model.fit_feature_model(
        spark, awkward.location("post_files"), f"{output}/model"
    )
    class_names = [
        json.loads(file.read_text())["class"]
        for file in Path(output, "model").glob("**/metadata/part-*")
    ]
    assert len(class_names) == 5 and all(
        name.startswith("org.apache.spark.ml.") for name in class_names
    )
    vocabulary = collect_rows(
        text_features.vocabulary(spark, PipelineModel.load(f"{output}/model")).drop(
            "idf"
        )
    )
    assert_same_rows(
        vocabulary,
        [
            (row.term_index, row.term, row.df)
            for row in awkward.run(features.post_vocabulary)
        ],
    )

    queries_path = awkward.location("search_queries")
    vectors = feature_model.vectorize_texts(
        spark, f"{output}/model", queries_path, output, "query_text"
    )
    assert vectors.columns == ["search_id", *text_features.VECTOR_COLUMNS]
    assert [
        len(centroid)
        for centroid in KMeans(k=2, maxIter=1).fit(vectors).clusterCenters()
    ] == [len(vocabulary)] * 2


def test_fit_rejects_oversized_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(text_features, "MAX_VOCABULARY_BYTES", 5)
    with pytest.raises(ValueError, match="too large"):
        text_features.fit(
            spark.range(4).selectExpr("IF(id < 2, 'sailing', NULL) AS text")
        )
