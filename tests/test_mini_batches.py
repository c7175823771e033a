"""Models updated after each mini-batch converge in few passes, regardless of the number of blocks."""

import numpy as np
import pytest
from topicmill.jobs.stem_vectors import StemVectors
from topicmill.models import corpus, topics
from topicmill.models.corpus import Corpus, TermTable
from topicmill.models.seeding import sketch_texts


def test_mini_batches_cover_each_row_once_and_update_only_their_terms(
    spark, monkeypatch
):
    def count_term_occurrences(block):
        return np.bincount(block.points.columns)[:, None].astype(np.float32)

    monkeypatch.setattr(corpus, "FAN_IN", 3)
    model = TermTable.of(spark.range(-1, 90).selectExpr("id", "array(float(0))"))
    texts = Corpus(
        spark.range(100).selectExpr("id", "array(id, -1) AS terms"),
        "id",
        "terms",
        small_block=1,
    )
    with texts.mini_batches(2) as batches:
        for batch in batches:
            updates = batch.sum_steps(model, count_term_occurrences, 1)
            assert updates.frame.count() == batch.rows.filter("id < 90").count() + 1
            model = model.updated(updates, np.add)
    assert dict(model.frame.collect()) == dict.fromkeys(range(90), [1]) | {-1: [100]}


def test_two_online_passes_match_converged_batch_perplexity(
    spark, generated, output, monkeypatch
):
    def sum_by_term_spy(batch, *args, **kwargs):
        batch_sizes.append(batch.rows.count())
        return original_sum_by_term(batch, *args, **kwargs)

    vectors_df = StemVectors.build(
        spark, generated.location("post_files"), output
    ).non_zero
    held_out = Corpus(
        vectors_df.filter("hash(file_path) % 5 = 0"),
        "file_path",
        "stem_indices",
        "occurrences",
    )
    train = Corpus(
        vectors_df.filter("hash(file_path) % 5 != 0"),
        "file_path",
        "stem_indices",
        "unit_weights",
    )
    (sketch, counts), original_sum_by_term, results = (
        sketch_texts(train, 10, "occurrences"),
        Corpus.sum_by_term,
        [],
    )
    monkeypatch.setattr(Corpus, "sum_by_term", sum_by_term_spy)
    with counts:
        for online_passes in 0, 2:
            batch_sizes = []
            model = topics.fit(counts, sketch, 10, online_passes=online_passes)
            results.append(
                (sum(batch_sizes) / train.count - 1, model.perplexity(held_out))
            )
    (batch_pass_count, batch_perplexity), (online_pass_count, online_perplexity) = (
        results
    )
    assert (
        online_pass_count == 2 < batch_pass_count
        and online_perplexity < 1.05 * batch_perplexity
    )
    assert topics.TopicModel.of(model.counts.frame).totals == pytest.approx(
        model.totals
    )
