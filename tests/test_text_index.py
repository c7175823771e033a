"""Test that the text index matches brute-force search while scanning only a subset of the postings."""

import numpy as np
import pytest

from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_before_publishing,
    collect_rows,
)
from topicmill.operators import skew, text_index
from topicmill.operators.frames import create_local_df
from topicmill.operators.text_index import TextIndex

VOCABULARY_SIZE = 600


def generate_zipf_texts(seed, num_texts, max_words):
    rng = np.random.default_rng(seed)
    return [
        (VOCABULARY_SIZE ** rng.random(size)).astype(int).tolist()
        for size in rng.integers(1, max_words, num_texts)
    ]


def frame(spark, texts):
    rows = (
        (text_id, text and [f"w{word}" for word in text])
        for text_id, text in enumerate(texts)
    )
    return create_local_df(spark, rows, "id bigint, terms array<string>")


def brute_force_search(documents, queries, k):
    def count_terms(texts):
        return np.array(
            [
                np.bincount(np.array(text or [], int), minlength=VOCABULARY_SIZE + 1)
                for text in texts
            ]
        )

    def l2_normalize(weights):
        return weights / np.maximum(
            np.linalg.norm(weights, axis=1, keepdims=True), 1e-300
        )

    doc_freq = (count_terms(documents) > 0).sum(axis=0)
    idf = np.log((len(documents) + 1) / (doc_freq + 1)) * (doc_freq > 0)
    for query_id, cosines in enumerate(
        l2_normalize(count_terms(queries) * idf)
        @ l2_normalize(count_terms(documents) * idf).T
    ):
        top_ids = np.argsort(-np.rint(cosines * 1e9), kind="stable")[:k].tolist()
        yield from (
            (query_id, rank, doc_id, float(cosines[doc_id]))
            for rank, doc_id in enumerate(top_ids, 1)
            if cosines[doc_id]
        )


def test_short_queries_are_exact_and_skip_most_postings(spark):
    documents = generate_zipf_texts(0, 3000, 40)
    queries = generate_zipf_texts(1, 200, 8)
    result = TextIndex.build(frame(spark, documents)).search(frame(spark, queries), 5)
    assert_same_rows(
        collect_rows(result.rows), brute_force_search(documents, queries, 5)
    )
    assert 0 < result.visited_postings < result.skipped_postings


def test_tiled_search_without_broadcast_handles_duplicates_ties_and_edge_cases(
    spark, monkeypatch
):
    for name, value in {"TILE_ROWS": 8, "NAMED_TERMS": 0, "CHAMPIONS": 2}.items():
        monkeypatch.setattr(text_index, name, value)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 300)
    monkeypatch.setattr(skew, "HOT_FROM_ROWS", 5)
    documents = generate_zipf_texts(2, 240, 12)
    documents[::3] = [documents[1]] * 80
    documents += [
        None,
        [],
        *([7] * repeats for repeats in range(9, 0, -1)),
        list(range(1, VOCABULARY_SIZE)) * 3,
    ]
    queries = [
        *documents[:45],
        *documents[-12:],
        [VOCABULARY_SIZE],
        [VOCABULARY_SIZE, 7],
    ]
    result = TextIndex.build(frame(spark, documents)).search(frame(spark, queries), 4)
    assert_same_rows(
        collect_rows(result.rows), brute_force_search(documents, queries, 4)
    )


def test_failed_rebuild_leaves_saved_index_intact(spark, output):
    old_texts = generate_zipf_texts(3, 9, 9)
    new_texts = generate_zipf_texts(4, 9, 9)
    with pytest.raises(FileNotFoundError):
        TextIndex.load(spark, output)
    TextIndex.build(frame(spark, old_texts)).save(output)
    with crash_before_publishing("terms", 2), pytest.raises(InjectedFailure):
        TextIndex.build(frame(spark, new_texts)).save(output)
    result = TextIndex.load(spark, output).search(frame(spark, new_texts), 20)
    assert_same_rows(
        collect_rows(result.rows), brute_force_search(old_texts, new_texts, 20)
    )
