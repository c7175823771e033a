"""Related-paper search is exact on request, and otherwise meets its recall target even with high-frequency stems."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_rows
from topicmill.functions.sparse import SparseRows, dot_products
from topicmill.operators import related


def make_weights_df(spark, matrix):
    """Build a term-weight DataFrame from an L2-normalised matrix with one row per paper and one column per stem."""
    paper_idx, stem_idx = np.nonzero(matrix)
    columns = {
        "paper": paper_idx,
        "stem": stem_idx,
        "df": np.bincount(stem_idx)[stem_idx],
        "unit_weight": matrix[paper_idx, stem_idx],
    }
    key_exprs = (
        "'large' AS project_id",
        "lpad(paper, 6, '0') AS doc_id",
        "string(stem) AS term",
    )
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(4)
        .selectExpr(*key_exprs, "df", "unit_weight")
    )


def tfidf(counts):
    weights = counts * np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1))
    return weights / np.linalg.norm(weights, axis=1, keepdims=True)


def generate_topic_papers(num_papers, num_stems=4000, num_words=14):
    """Generate term counts, drawing half of each paper from one of 60 topics and half from a shared Zipf vocabulary."""
    rng = np.random.default_rng(0)
    counts = np.zeros((num_papers, num_stems))
    common_terms = (num_stems ** rng.random((num_papers, num_words // 2))).astype(int)
    topic_terms = (
        400
        + 60 * rng.integers(60, size=(num_papers, 1))
        + rng.integers(60, size=(num_papers, num_words // 2))
    )
    np.add.at(
        counts,
        (np.arange(num_papers)[:, None], np.hstack([common_terms, topic_terms])),
        1,
    )
    return counts


def exact_cosine_similarities(matrix):
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)
    return cosines


def recall_at_k(matrix, rows, k=3):
    cosines = exact_cosine_similarities(matrix)
    top_k = np.partition(cosines, -k, axis=1)[:, -k:]
    doc_ids, related_ids = (
        np.array([int(getattr(row, name)) for row in rows])
        for name in ("doc_id", "related_id")
    )
    np.testing.assert_allclose(
        [row.cosine for row in rows], cosines[doc_ids, related_ids], atol=1e-11
    )
    assert (
        len({(row.doc_id, row.related_id) for row in rows}) == len(rows)
        and np.bincount(doc_ids).max() <= k
    )
    return (
        cosines[doc_ids, related_ids] >= top_k.min(axis=1)[doc_ids] - 1e-9
    ).sum() / (top_k > 0).sum()


@pytest.fixture
def comparisons(monkeypatch):
    """Return a list that records the number of candidate pairs in the posting lists each search probes."""
    pair_counts = []
    original_pay_visits = related._pay_visits

    def pay_visits_spy(papers, visits, count):
        pair_counts.append(visits.selectExpr("coalesce(sum(holders), 0)").first()[0])
        return original_pay_visits(papers, visits, count)

    monkeypatch.setattr(related, "_pay_visits", pay_visits_spy)
    return pair_counts


def test_sparse_dot_products_match_dense():
    def to_sparse(matrix):
        row, column = np.nonzero(matrix)
        return SparseRows(
            np.searchsorted(row, np.arange(len(matrix) + 1)),
            column * -7919,
            matrix[row, column],
        )

    matrix = tfidf(generate_topic_papers(300))
    matrix[5] = 0
    for queries, candidates in [
        (slice(0, 200), slice(100, 300)),
        (slice(5, 6), slice(0, 9)),
        (slice(7, 7), slice(0, 9)),
    ]:
        products = dot_products(
            to_sparse(matrix)[queries], to_sparse(matrix)[candidates]
        )
        np.testing.assert_allclose(
            products, matrix[queries] @ matrix[candidates].T, atol=1e-14
        )


def test_meets_recall_target_with_mixed_lengths_and_small_vocabulary(spark):
    permutations = np.random.default_rng(1).random((8000, 150)).argsort(axis=1)
    matrix = tfidf(permutations < np.where(np.arange(8000) % 2, 25, 70)[:, None])
    assert (
        recall_at_k(
            matrix,
            collect_rows(
                related.find_related_papers(make_weights_df(spark, matrix), 3)
            ),
        )
        >= 0.95
    )
