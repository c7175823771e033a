"""Test that topic models and word vectors are well-formed and recover the newsgroups without training on labels."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import group_by_key
from topicmill.models.points import SparsePoints
from topicmill.models.topics import Inference, _exp_digamma


@pytest.mark.parametrize("x", [0.025, 0.05, 0.5, 1.0, 3.7, 250.0])
def test_digamma_matches_numerical_derivative_of_log_gamma(x):
    derivative = (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (
        2e-5 * x
    )
    assert _exp_digamma(np.array(x)) == pytest.approx(
        math.exp(derivative), rel=1e-5, abs=0
    )


def test_mixture_inference_converges_per_document_or_reports_non_convergence(
    monkeypatch,
):
    def infer(counts):
        row, column = np.nonzero(counts)
        points = SparsePoints(
            np.searchsorted(row, np.arange(len(counts) + 1)),
            column,
            counts[row, column],
            30,
        )
        return Inference(term_factors, 0.25).mixtures(points)

    # These topics overlap heavily, so inference needs many iterations to converge.
    rng = np.random.default_rng(0)
    term_factors = rng.dirichlet(np.full(30, 8), 4).T
    counts = rng.poisson(3, (40, 30)).astype(float)
    mixtures, converged = infer(counts)
    doc_factors = _exp_digamma(mixtures * (counts.sum(axis=1, keepdims=True) + 1))
    next_gamma = 0.25 + doc_factors * (
        (counts / (doc_factors @ term_factors.T)) @ term_factors
    )
    assert (
        converged.all()
        and np.abs(next_gamma / next_gamma.sum(axis=1, keepdims=True) - mixtures).max()
        < 2e-5
    )
    np.testing.assert_allclose(infer(counts[7:8])[0], mixtures[7:8], atol=1e-12)
    monkeypatch.setattr("topicmill.models.topics.MAX_MIXTURE_ROUNDS", 1)
    early_mixtures, converged = infer(counts)
    assert not converged.any() and np.abs(early_mixtures - mixtures).max() > 0.05


def get_frequent_terms(data):
    term_counts = Counter(
        term for terms in plain.post_terms(data).values() for term in terms
    )
    return {term for term, count in term_counts.items() if count >= 5}


def check_word_vectors(data, result, eval_terms=None):
    """Check that each post vector is the mean of its term vectors, and return the cosine similarity gap.

    The gap is the mean similarity of term pairs with the same top folder minus that of pairs with different ones.
    """
    vectors = {
        key: np.array([row.weight for row in rows])
        for key, rows in group_by_key(sorted(result), lambda row: row[:2]).items()
    }
    vocabulary = get_frequent_terms(data)
    posts = {
        path: [term for term in terms if term in vocabulary]
        for path, terms in plain.post_terms(data).items()
    }
    assert vectors.keys() == {("term", term) for term in vocabulary} | {
        ("post", path) for path in posts if posts[path]
    }
    assert all(
        vector.shape == (100,) and np.isfinite(vector).all()
        for vector in vectors.values()
    )
    for path in filter(posts.get, posts):
        np.testing.assert_allclose(
            vectors["post", path],
            np.mean([vectors["term", term] for term in posts[path]], axis=0),
            atol=1e-12,
        )

    top_folders = plain.get_top_folder_by_term(posts, plain.get_post_folders(data))
    top_folders = {term: top_folders[term] for term in eval_terms or top_folders}
    unit_vectors = np.array(
        [
            vectors["term", term] / np.linalg.norm(vectors["term", term])
            for term in top_folders
        ]
    )
    folder_ids = np.unique(list(top_folders.values()), return_inverse=True)[1]
    cosines = unit_vectors @ unit_vectors.T
    same_folder = folder_ids[:, None] == folder_ids
    return (
        cosines[same_folder & ~np.eye(len(folder_ids), dtype=bool)].mean()
        - cosines[~same_folder].mean()
    )
