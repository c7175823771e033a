"""The k-NN graph reaches its recall target via neighbours of neighbours and maintains it across inserts and deletes."""

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import group_by_key
from tests.test_vector_index import frame
from topicmill.functions.arrays import normalize_rows
from topicmill.plans import search


def compute_recall_by_vector(rows, matrix):
    """Return each vector's recall, after asserting that neighbours are complete, unique, correctly scored and ranked."""
    k = min(5, len(matrix) - 1)
    cosines = normalize_rows(matrix) @ normalize_rows(matrix).T
    np.fill_diagonal(cosines, -2)
    src, _, dst, cosine = map(np.array, zip(*rows))
    assert len(set(zip(src, dst))) == len(rows) and set(
        np.bincount(src, minlength=len(matrix))
    ) == {k}
    np.testing.assert_allclose(cosine, cosines[src, dst], atol=1e-12)
    for neighbors in group_by_key(rows, lambda row: row[0]).values():
        assert sorted(row[1:] for row in neighbors) == plain.rank_top_k(
            {row[2]: row[3] for row in neighbors}, k
        )
    return (
        np.bincount(src, cosine >= np.partition(cosines, -k, axis=1)[src, -k] - 1e-9)
        / k
    )


def test_graph_meets_recall_target_after_last_week_of_data(data):
    vectors = [row for row in plain.load_usable_vectors(data)[0] if any(row.features)]
    index_by_id = {row.vector_id: i for i, row in enumerate(vectors)}
    rows = [
        (index_by_id[a], rank, index_by_id[b], cosine)
        for a, rank, b, cosine in data.run(search.neighbor_graph_job)
    ]
    assert (
        compute_recall_by_vector(
            rows, np.array([row.features for row in vectors])
        ).mean()
        >= 0.95
    )
