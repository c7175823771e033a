"""Test that the vector index meets its target recall on any dataset and reports the recall achieved."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force as plain
from tests.support import group_by_key
from topicmill.functions.arrays import from_matrix, normalize_rows
from topicmill.plans import search


def frame(spark, matrix):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": from_matrix(matrix)})
    ).repartition(4)


def recall_at_k(rows, queries, indexed_vectors, k):
    """Validate search results and return recall@k. Each row starts with (query index, neighbor index, cosine)."""
    exact_cosines = normalize_rows(queries) @ normalize_rows(indexed_vectors).T
    query_idx, neighbor_idx, cosines = (
        np.array(column) for column in list(zip(*rows))[:3]
    )
    k = min(k, len(indexed_vectors))
    assert len(set(zip(query_idx, neighbor_idx))) == len(rows) and set(
        np.bincount(query_idx, minlength=len(queries))
    ) == {k}
    np.testing.assert_allclose(
        cosines, exact_cosines[query_idx, neighbor_idx], atol=1e-12
    )
    return np.mean(
        cosines >= np.partition(exact_cosines, -k, axis=1)[query_idx, -k] - 1e-9
    )


def test_neighbor_search_for_new_vectors_meets_both_recall_targets(data):
    rows = [row for row in plain.load_usable_vectors(data)[0] if any(row.features)]
    cutoff = max(row.created_at for row in data.table("feature_vectors")) - timedelta(
        days=7
    )
    new_rows, old_rows = (
        [row for row in rows if (row.created_at > cutoff) == is_new]
        for is_new in (True, False)
    )
    new_idx_by_id, old_idx_by_id = (
        {row.vector_id: i for i, row in enumerate(split)}
        for split in (new_rows, old_rows)
    )
    results_by_target = group_by_key(
        data.run(search.vector_index_job), lambda row: row.target_pct
    )
    assert results_by_target.keys() == {90, 99}
    for target, results in results_by_target.items():
        pairs = [
            (new_idx_by_id[row.vector_id], old_idx_by_id[row.neighbor_id], row.cosine)
            for row in results
        ]
        recall = recall_at_k(
            pairs,
            *(
                np.array([row.features for row in split])
                for split in (new_rows, old_rows)
            ),
            10
        )
        assert recall >= target / 100 and results[0].estimated_recall == pytest.approx(
            recall
        )
        for neighbors in group_by_key(results, lambda row: row.vector_id).values():
            assert sorted(row[2:5] for row in neighbors) == plain.rank_top_k(
                {row.neighbor_id: row.cosine for row in neighbors}, 10
            )
