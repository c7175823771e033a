"""Jobs that train and apply topic models on the stem counts of posts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.numbers import hash_to_unit_interval
from topicmill.jobs.stem_vectors import StemVectors
from topicmill.models import topics as lda
from topicmill.models.seeding import SketchProvider, sketch_texts
from topicmill.operators.frames import create_local_df
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES


def learn_topics(
    spark: SparkSession,
    posts: str,
    output: str,
    topics: int = 20,
    stems: int = 10,
    online_passes: int = 0,
) -> DataFrame:
    """Fit a latent Dirichlet allocation (LDA) model and return the most probable stems for each topic.

    Publishes the stem vectors and ``topics``, which holds each stem's expected counts per topic. If ``online_passes``
    is set, training runs that many epochs of stochastic updates instead of full-batch updates until convergence.
    """
    features = StemVectors.build(spark, posts, output)
    top_stems_df = features.named(
        _topics_stage(features, output, topics, online_passes).top_terms(stems)
    )
    return top_stems_df.select("topic", "rank", "stem", "probability")


def list_stem_probabilities(spark: SparkSession, model: str) -> DataFrame:
    """Return every stem in a saved topic model with its per-topic ``probabilities``."""
    topics_table = SnapshotTable(spark, f"{model}/topics")
    vocab_table = SnapshotTable(spark, f"{model}/vocabulary")
    probabilities_df = (
        lda.TopicModel.of(topics_table.read())
        .term_probabilities()
        .withColumnRenamed("term", "stem_index")
    )
    vocab_df = vocab_table.read(
        vocab_table.find(topics_table.latest().details["vocabulary"])
    )
    return probabilities_df.join(vocab_df, "stem_index").select("stem", "probabilities")


def infer_new_mixtures(
    spark: SparkSession, posts: str, model: str, output: str
) -> DataFrame:
    """Infer topic distributions (``shares``) for new posts with a saved model, without refitting.

    Publishes ``new_mixtures``, with one row per post that contains at least one stem from the saved vocabulary.
    """
    topics_table = SnapshotTable(spark, f"{model}/topics")
    posts_df = POST_FILES.read(spark, posts, spread=True)
    topic_model = lda.TopicModel.of(topics_table.read())
    features = StemVectors.under_saved_vocabulary(
        posts_df, model, topics_table.latest().details["vocabulary"]
    )
    return SnapshotTable(spark, f"{output}/new_mixtures").publish(
        topic_model.mixtures(features.corpus("occurrences"))
    )


def infer_mixtures(
    spark: SparkSession, posts: str, output: str, topics: int = 20
) -> DataFrame:
    """Fit a topic model and infer each post's topic distribution (``shares``) and dominant topic (``strongest``).

    Posts with no in-vocabulary stems are excluded. Publishes the stem vectors, ``topics`` and ``mixtures``.
    """
    return mixtures_stage(StemVectors.build(spark, posts, output), output, topics)


def select_topic_count(
    spark: SparkSession,
    posts: str,
    output: str,
    candidates: Sequence[int] = (5, 10, 20, 40),
    held_out: float = 0.2,
) -> DataFrame:
    """Select the number of topics by perplexity on held-out posts.

    Evaluation uses document completion: a model observes every second stem of a post and predicts the rest.
    Publishes the stem vectors and ``topic_counts``: each candidate's ``perplexity``, a single-topic baseline,
    and a ``chosen`` flag on the candidate with the lowest perplexity.
    """
    features = StemVectors.build(spark, posts, output)
    is_held_out = hash_to_unit_interval("'held out'", "file_path") < held_out
    train_set = replace(features, vectors=features.vectors.filter(~is_held_out)).corpus(
        "unit_weights", "occurrences"
    )
    held_out_df = features.vectors.filter(is_held_out).filter("size(stem_indices) > 1")
    test_set = replace(features, vectors=held_out_df).corpus("occurrences")
    results = []
    if train_set.count and test_set.count:
        sketch, counts = sketch_texts(train_set, max(candidates), "occurrences")
        vocab_size = features.vocabulary.count()
        with counts, test_set:
            baseline, *perplexities = (
                lda.fit(counts, sketch, k, vocab_size).perplexity(test_set)
                for k in (1, *candidates)
            )
        best_num_topics = candidates[np.argmin(perplexities)]
        for num_topics, perplexity in zip(candidates, perplexities):
            results.append(
                (
                    num_topics,
                    train_set.count,
                    test_set.count,
                    perplexity,
                    baseline,
                    num_topics == best_num_topics,
                )
            )
    schema = (
        "topics int, training_posts bigint, held_out_posts bigint, "
        "perplexity double, one_topic_perplexity double, chosen boolean"
    )
    return SnapshotTable(spark, f"{output}/topic_counts").publish(
        create_local_df(spark, results, schema), features.label
    )


def mixtures_stage(
    features: StemVectors,
    output: str,
    topics: int,
    sketched: SketchProvider | None = None,
) -> DataFrame:
    def compute_mixtures() -> DataFrame:
        return _topics_stage(features, output, topics, sketched=sketched).mixtures(
            features.corpus("occurrences")
        )

    table = SnapshotTable(features.vectors.sparkSession, f"{output}/mixtures")
    return table.publish_once(f"{features.label} topics={topics}", compute_mixtures)


def _topics_stage(
    features: StemVectors,
    output: str,
    topics: int,
    online_passes: int = 0,
    sketched: SketchProvider | None = None,
) -> lda.TopicModel:
    def fit_topics() -> DataFrame:
        corpus = features.corpus("unit_weights", "occurrences")
        if corpus.count == 0:
            return features.vocabulary.selectExpr("stem_index", "array(0D) AS counts")
        sketch, sketched_corpus = (
            sketched() if sketched else sketch_texts(corpus, topics, "occurrences")
        )
        with sketched_corpus.with_values("occurrences") as counts:
            model = lda.fit(counts, sketch, topics, online_passes=online_passes)
            return model.counts.frame.toDF("stem_index", "counts")

    table = SnapshotTable(features.vectors.sparkSession, f"{output}/topics")
    label = f"{features.label} topics={topics} online_passes={online_passes}"
    return lda.TopicModel.of(
        table.publish_once(label, fit_topics, vocabulary=features.label)
    )
