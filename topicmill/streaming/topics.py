"""Online LDA topic model training on a stream of posts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.jobs.stem_vectors import count_stems, compute_stem_weights
from topicmill.models import topics as lda
from topicmill.models.corpus import Corpus
from topicmill.models.seeding import sketch_texts
from topicmill.models.topics import TopicModel
from topicmill.operators import tfidf
from topicmill.operators.frames import collect_list_by_rank, create_local_df
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES
from topicmill.sources.workspace import materialize, materialize_with_metrics, release
from topicmill.streaming.inbox import drain

NUM_TOP_STEMS = 10

_DRIFT_SCHEMA = "batch_no int, topic int, posts bigint, share double, drift double, top_stems string"


def follow_topics(
    spark: SparkSession, inbox: str, output: str, topics: int = 20, decay: float = 0.8
) -> DataFrame:
    """Update a topic model to convergence on each batch of posts, and report topic drift.

    Previous counts are multiplied by ``decay`` on each batch. Maintains ``topics``, which has a row for
    every stem seen so far, and ``drift``. Returns ``drift``, which has one row per batch and topic, with the
    topic's ``share`` of the batch's tokens, its ``top_stems``, and the Hellinger distance (0 to 1) from its
    term distribution before the batch.
    """
    model_table = SnapshotTable(spark, f"{output}/topics")
    drift_table = SnapshotTable(spark, f"{output}/drift")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        latest = model_table.latest()
        if latest and latest.label == label:
            return
        stem_counts_df, metrics = materialize_with_metrics(
            count_stems(batch_df), posts=F.expr("count_if(size(bag) > 0)")
        )
        if metrics["posts"]:
            previous_model = TopicModel.of(model_table.read(latest)) if latest else None
            posts_df = stem_counts_df.filter("size(bag) > 0")
            topic_counts_df = (
                _update_model(posts_df, previous_model, decay)
                if previous_model
                else _fit_initial_model(posts_df, metrics["posts"], topics)
            )
            staged = model_table.stage(topic_counts_df.toDF("stem", "counts"), label)
            summaries = _summarize_topics(
                previous_model, TopicModel.of(model_table.read(staged)), decay
            )
            rows = [
                (staged.version - 1, topic, metrics["posts"], *summary)
                for topic, summary in enumerate(summaries)
            ]
            drift_table.append(create_local_df(spark, rows, _DRIFT_SCHEMA), label)
            # Commit the model last so that a retry of a failed batch starts from the same state.
            model_table.commit(staged)
        else:
            drift_table.append(create_local_df(spark, [], _DRIFT_SCHEMA), label)
        release(stem_counts_df)

    drain(POST_FILES.stream(spark, inbox), output, "topics", process_batch)
    return drift_table.read()


def _fit_initial_model(
    stem_counts_df: DataFrame, num_posts: int, topics: int
) -> DataFrame:
    vocabulary_df = tfidf.term_statistics(
        stem_counts_df.selectExpr("inline(bag)")
    ).selectExpr(
        "term AS stem",
        "xxhash64(term) AS stem_index",
        "occurrences",
        "df",
        f"log1p({num_posts} / df) AS idf",
    )
    tfidf_corpus = Corpus(
        materialize(compute_stem_weights(stem_counts_df, materialize(vocabulary_df))),
        "file_path",
        "stems",
        "unit_weights",
    )
    sketch, count_corpus = sketch_texts(tfidf_corpus, topics, "occurrences")
    with count_corpus:
        return lda.fit(count_corpus, sketch, topics).counts.frame


def _update_model(
    stem_counts_df: DataFrame, previous_model: TopicModel, decay: float
) -> DataFrame:
    corpus_df = stem_counts_df.selectExpr(
        "file_path", "bag.term AS stems", "bag.occurrences AS occurrences"
    )
    with Corpus(corpus_df, "file_path", "stems", "occurrences") as count_corpus:
        return lda.update(count_corpus, previous_model, decay)


def _summarize_topics(
    previous_model: TopicModel | None, current_model: TopicModel, decay: float
) -> list[tuple]:
    """Return the token share, drift and top stems for each topic."""
    token_counts, distances = current_model.counts.totals(_sum_by_topic), [None] * len(
        current_model.totals
    )
    if previous_model:
        token_counts = np.maximum(
            token_counts - decay * previous_model.counts.totals(_sum_by_topic), 0
        )
        common_terms_df = (
            previous_model.term_probabilities()
            .toDF("term", "earlier")
            .join(current_model.term_probabilities(), "term")
        )
        bhattacharyya_exprs = (
            f"nvl(sum(sqrt(earlier[{i}] * probabilities[{i}])), 0)"
            for i in range(len(token_counts))
        )
        coefficients_df = common_terms_df.selectExpr(*bhattacharyya_exprs)
        distances = np.sqrt(
            np.clip(1 - np.array(coefficients_df.first()), 0, 1).round(12)
        )
    top_stems_df = (
        current_model.top_terms(NUM_TOP_STEMS)
        .groupBy("topic")
        .agg(F.array_join(collect_list_by_rank("term"), " "))
    )
    return list(
        zip(
            token_counts / token_counts.sum(),
            distances,
            (stems for _, stems in sorted(top_stems_df.collect())),
        )
    )


def _sum_by_topic(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=0)
