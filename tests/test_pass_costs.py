"""Passes over a corpus avoid recomputation, shuffle only the data they need and bound their memory use."""

import numpy as np
import pytest
from pyspark.sql import GroupedData

from topicmill.models import corpus, seeding, topics
from topicmill.models.corpus import Corpus, TermTable
from topicmill.operators import skew
from topicmill.plans import clustering


@pytest.fixture
def posts(spark):
    """Return a single-block corpus of 120 texts, each with eight terms from one of three topics and one shared term."""
    terms_expr = "array_append(sequence(id % 3 * 20 + id % 7, id % 3 * 20 + id % 7 + 7), 100 + id % 11) AS terms"
    df = spark.range(120).selectExpr(
        "id",
        terms_expr,
        "array_repeat(1 / 3, 9) AS units",
        "array_repeat(2L, 9) AS counts",
    )
    return Corpus(df, "id", "terms", "units")


def collect_sorted_values(df):
    return np.array([row[1] for row in sorted(df.collect())])


def count_term_occurrences(block):
    return np.bincount(block.points.columns, minlength=len(block.terms))[:, None]


def test_clustering_comparison_computes_sketch_once(awkward, monkeypatch):
    def summarise_spy(*args):
        sketches.append(original_summarise(*args))
        return sketches[-1]

    original_summarise = seeding.summarise
    sketches = []
    monkeypatch.setattr(seeding, "summarise", summarise_spy)
    rows = awkward.run_again(clustering.post_clustering_comparison)
    assert len(sketches) == 1 and {row.method for row in rows} == {
        "kmeans",
        "bisecting",
        "lda",
    }


def test_corpus_is_reusable_across_model_joins(spark):
    model = TermTable(
        spark, spark.range(3).selectExpr("id AS term", "array(2D) AS weights"), 1
    )
    texts = Corpus(
        spark.range(9).selectExpr("id", "array(id % 3) AS terms"), "id", "terms"
    )
    for _ in range(2):
        with texts:
            sums, _ = texts.sum_by_term(
                model,
                lambda block: [count_term_occurrences(block) * block.model],
                1,
                18,
            )
        assert dict(sums.frame.collect()) == dict.fromkeys(range(3), [6])


def test_sum_steps_does_not_shuffle_model_rows_of_frequent_terms(spark, monkeypatch):
    def cogroup_spy(grouped_rows, grouped_model):
        shuffled_counts.append(sum(size for _, size in grouped_model.count().collect()))
        return original_cogroup(grouped_rows, grouped_model)

    original_cogroup = GroupedData.cogroup
    shuffled_counts = []
    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10 * 36)
    model = TermTable.of(spark.range(-10, 100).selectExpr("id", "array(float(id))"))
    df = spark.range(100).selectExpr(
        "id", "array_append(sequence(-10L, -1L), id) AS terms"
    )
    with Corpus(df, "id", "terms", small_block=1) as texts:
        updates = texts.sum_steps(
            model,
            lambda block: count_term_occurrences(block).astype(np.float32)
            * block.model,
            1,
        )
        assert dict(updates.frame.collect()) == {
            term: [term * 100 if term < 0 else term] for term in range(-10, 100)
        }
    assert shuffled_counts == [100]


def test_pass_prunes_unused_extra_columns(spark):
    def compute_stats(block):
        return [
            count_term_occurrences(block),
            np.isin(["wanted", "unwanted"], block.rows.column_names) * len(block.rows),
        ]

    texts = Corpus(
        spark.range(9).selectExpr(
            "id", "array(id) AS terms", "1 AS wanted", "2 AS unwanted"
        ),
        "id",
        "terms",
    )
    _, (rows_per_column,) = texts.sum_by_term(
        None, compute_stats, 1, 9, [(2,)], reads=["wanted"]
    )
    assert rows_per_column.tolist() == [9, 0]


def test_pass_processes_block_in_slices(posts, monkeypatch):
    def compute_stats(block):
        assert len(block.points.values) < 109
        return [count_term_occurrences(block), np.array([len(block.points)])]

    monkeypatch.setattr(corpus, "SLICE_ELEMENTS", 100)
    sums, (text_count,) = posts.sum_by_term(None, compute_stats, 1, 120, [(1,)])
    expected_df = (
        posts.rows.selectExpr("explode(terms) AS term").groupBy("term").count()
    )
    assert (
        text_count == 120
        and collect_sorted_values(sums.frame)[:, 0].tolist()
        == collect_sorted_values(expected_df).tolist()
    )


def test_slicing_does_not_change_sketch_or_topics(posts, monkeypatch):
    def fit_sketch_and_topics():
        sketch, counts = seeding.sketch_texts(posts, 3, "counts")
        with counts:
            coords = collect_sorted_values(counts.rows.select("id", "at"))
            topic_counts = collect_sorted_values(
                topics.fit(counts, sketch, 3).counts.frame
            )
        # Axis signs and topic order are arbitrary, so return values that are invariant to both.
        return (
            coords @ coords.T,
            topic_counts[:, np.argsort(topic_counts.argmax(axis=0))],
        )

    unsliced = fit_sketch_and_topics()
    monkeypatch.setattr(corpus, "SLICE_ELEMENTS", 100)
    for sliced, expected in zip(fit_sketch_and_topics(), unsliced):
        np.testing.assert_allclose(sliced, expected, atol=1e-5)


def test_sliced_scoring_handles_empty_and_long_texts(spark, monkeypatch):
    def score_block(block):
        points = block.points
        assert points.offsets[-2] < 10
        return {
            "total": np.bincount(
                points.rows, block.model[points.columns, 0], len(points)
            )
        }

    monkeypatch.setattr(corpus, "SLICE_ELEMENTS", 10)
    model = TermTable.of(spark.range(20).selectExpr("id", "array(double(id))"))
    df = spark.range(60).selectExpr(
        "id", "slice(sequence(0L, 99L), 1, int(id % 3 * 12)) AS terms"
    )
    scored_df = Corpus(df, "id", "terms", small_block=1).scores(
        model, score_block, "total double"
    )
    assert dict(scored_df.collect()) == {
        text_id: [0, 66, 190][text_id % 3] for text_id in range(60)
    }
