"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import assert_same_rows, group_by_key
from topicmill.operators import related
from topicmill.plans import features, search


def test_approx_vocabulary_size(data):
    terms = plain.post_terms(data)
    folders = plain.get_post_folders(data)
    paths_by_scope = {
        ("folder", folder): paths
        for folder, paths in group_by_key(terms, folders.get).items()
    } | {("all", ""): list(terms)}
    rows = data.run(features.approx_vocabulary_size)
    assert sorted(row[:2] for row in rows) == sorted(paths_by_scope)
    for row in rows:
        occurrences = [term for path in paths_by_scope[row[:2]] for term in terms[path]]
        assert row.occurrences == len(occurrences)
        assert row.distinct_terms == pytest.approx(len(set(occurrences)), rel=0.05)


def test_approx_frequent_terms(data):
    term_counts = Counter(
        term for terms in plain.post_terms(data).values() for term in terms
    )
    rows = data.run(features.approx_frequent_terms)
    total = term_counts.total()
    assert {term for term, count in term_counts.items() if count >= total / 1000} <= {
        row.term for row in rows
    }
    for row in rows:
        assert row.total_terms == total
        assert term_counts[row.term] >= total / 2000
        assert abs(row.estimate - term_counts[row.term]) <= total / 2000


def check_vector_neighbors(data, result):
    rows, matrix = plain.load_usable_vectors(data)
    index_by_id = {
        row.vector_id: n
        for n, row in enumerate(row for row in rows if any(row.features))
    }
    matrix = matrix[matrix.any(axis=1)]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbors_by_id = group_by_key(result, lambda row: row.vector_id)
    hits = 0
    assert neighbors_by_id.keys() == index_by_id.keys()
    for vector_id, neighbors in neighbors_by_id.items():
        cosines = matrix @ matrix[index_by_id[vector_id]]
        cosines[index_by_id[vector_id]] = -np.inf
        assert len(neighbors) == 5
        assert sorted(row[1:] for row in neighbors) == plain.rank_top_k(
            {row.neighbor_id: row.cosine for row in neighbors}, 5
        )
        assert [row.cosine for row in neighbors] == pytest.approx(
            [cosines[index_by_id[row.neighbor_id]] for row in neighbors], abs=1e-12
        )
        fifth_best = np.partition(cosines, -5)[-5]
        hits += sum(row.cosine >= fifth_best - 1e-9 for row in neighbors)
    assert hits >= 0.95 * len(result)


def test_approx_vector_neighbors(data):
    check_vector_neighbors(data, data.run(search.vector_neighbors_approx))


def related_paper_recall(data, result):
    """Validate ranks and cosine similarities, and return each project's recall against the exact neighbors."""
    unit_vectors = plain.normalize_nonzero_vectors(plain.paper_weights(data))
    neighbors_by_key = group_by_key(result, lambda row: row[:2])
    assert neighbors_by_key.keys() <= unit_vectors.keys()
    hits, expected_counts = Counter(), Counter()
    for project, keys in group_by_key(unit_vectors, lambda key: key[0]).items():
        for key in keys:
            cosines = {
                other[1]: plain.dot(unit_vectors[key], unit_vectors[other])
                for other in keys
                if other != key
            }
            top_cosines = [
                cosine for _, _, cosine in plain.rank_top_k(cosines, 3) if cosine > 0
            ]
            neighbors = neighbors_by_key.get(key, [])
            assert sorted(row[2:] for row in neighbors) == plain.rank_top_k(
                {row.related_id: row.cosine for row in neighbors}, 3
            )
            assert all(
                0 < row.cosine == pytest.approx(cosines[row.related_id])
                for row in neighbors
            )
            expected_counts[project] += len(top_cosines)
            hits[project] += sum(
                row.cosine >= top_cosines[-1] - 1e-9 for row in neighbors
            )
    return {
        project: hits[project] / count
        for project, count in expected_counts.items()
        if count
    }


def test_related_papers_are_exact_for_small_projects(data, monkeypatch):
    assert set(
        related_paper_recall(data, data.run(search.related_papers_approx)).values()
    ) == {1}
    monkeypatch.setattr(related, "TILE_ROWS", 3)
    assert_same_rows(
        data.run_again(search.related_papers_approx),
        data.run(search.related_papers_approx),
    )
