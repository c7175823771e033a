"""Test that mini-batch training transfers each term row once per block pool and the full model once per step."""

import numpy as np
import pytest

from tests.support import settings
from topicmill.models import corpus, training
from topicmill.models.corpus import Corpus, TermTable
from topicmill.operators import skew

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def documents(spark, monkeypatch):
    """Synthetic documents over a 40-term vocabulary, in 32 blocks that each contain nearly every term."""
    monkeypatch.setattr(training, "BLOCK_ELEMENTS", (1000, 1000))
    terms_expr = (
        "transform(sequence(1, 30), place -> 'w' || pmod(hash(id, place), 40)) AS terms"
    )
    return spark.range(640).selectExpr("id", terms_expr)


@pytest.fixture
def exchanged(monkeypatch):
    """Record the row count of each shuffle that aggregates model updates."""

    def map_blocks_spy(df, *args):
        row_counts.append(df.count())
        return original_map_blocks(df, *args)

    original_map_blocks = corpus.map_blocks
    row_counts = []
    monkeypatch.setattr(corpus, "map_blocks", map_blocks_spy)
    return row_counts


def count_uses(block):
    return np.bincount(block.points.columns, minlength=len(block.terms))[
        :, None
    ].astype(np.float32)


@pytest.mark.parametrize("broadcast_bytes", [360, 1 << 20])
def test_pooled_batches_compute_updates_per_block(spark, monkeypatch, broadcast_bytes):
    def compute_update(block):
        return count_uses(block) * block.model * (block.number + 1) * len(block.points)

    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(corpus, "MIN_POOLS", 2)
    model = TermTable.of(spark.range(90).selectExpr("id", "array(float(id + 1))"))
    docs_df = spark.range(100).selectExpr(
        "id", "slice(array(id, id % 7, id div 3), 1, int(id % 4)) AS terms"
    )
    train_corpus = Corpus(docs_df, "id", "terms", small_block=1)
    with train_corpus.mini_batches(2) as unpooled, train_corpus.pooled_mini_batches(
        2
    ) as pooled:
        sums = [
            dict(batch.sum_steps(model, compute_update, 1).frame.collect())
            for batch in unpooled + pooled
        ]
    assert sums[:2] == sums[2:] and all(sums)


def test_large_model_update_shuffles_by_term_once(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return original_materialize(df)

    original_materialize = corpus.materialize
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 8000)
    model = TermTable.of(
        spark.range(100).selectExpr("id", "array_repeat(float(id), 200)")
    )
    train_corpus = Corpus(
        spark.range(20, 120).selectExpr("id", "array(id, 0) AS terms"),
        "id",
        "terms",
        small_block=1,
    )
    with train_corpus, settings(spark, NO_AUTO_BROADCAST_CONF):
        deltas = train_corpus.sum_steps(model, count_uses, 1)
        monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
        updated = dict(model.updated(deltas, np.add).frame.collect())
    assert updated == {
        term: [term + (term >= 20) if term else 100] * 200 for term in range(100)
    }
    assert capsys.readouterr().out.count("Exchange hashpartitioning(term") == 1


def test_multi_stage_aggregation_updates_only_terms_in_large_model(spark, monkeypatch):
    monkeypatch.setattr(corpus, "FAN_IN", 3)
    weights_df = spark.range(30).selectExpr("id AS term", "array(float(id)) AS weights")
    train_corpus = Corpus(
        spark.range(100).selectExpr("id", "array(id % 20) AS terms"),
        "id",
        "terms",
        small_block=1,
    )
    deltas = train_corpus.sum_steps(TermTable.of(weights_df), count_uses, 1)
    model = TermTable(spark, weights_df.filter("term >= 10"), 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        updated = dict(model.updated(deltas, np.add).frame.collect())
    assert updated == {term: [term + 5 * (term < 20)] for term in range(10, 30)}
