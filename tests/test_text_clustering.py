"""Test that text clustering reports correct distances, converges and recovers the labeled structure."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import assert_same_rows, group_by_key
from topicmill.models import project_kmeans
from topicmill.plans import clustering


def settled(distances, assignments):
    return [
        distances[key][assignments[key]] <= min(distances[key].values()) + 1e-9
        for key in distances
    ]


def relative_cost_reduction(data, assignments):
    """Return the cost reduction from ``assignments`` as a fraction of the reduction from grouping by folder."""
    vectors = plain.post_vectors(data)
    baseline_cost = plain.cost(vectors, {})
    return (baseline_cost - plain.cost(vectors, assignments)) / (
        baseline_cost - plain.cost(vectors, plain.get_post_folders(data))
    )


def check_post_clusters(data, result):
    vectors = plain.post_vectors(data)
    clusters = {row.file_path: row.cluster_no for row in result if row.stem_count}
    distances = plain.distances_to_centroids(vectors, clusters)
    expected = [
        (path, len(vector), clusters[path], distances[path][clusters[path]])
        for path, vector in vectors.items()
    ]
    assert_same_rows(
        result,
        expected
        + [
            (path, 0, None, None)
            for path in plain.post_terms(data)
            if path not in vectors
        ],
    )
    assert max(clusters.values()) < 20 and plain.is_numbered_by_first_key(clusters)
    assert np.mean(settled(distances, clusters)) >= 0.95
    assert relative_cost_reduction(data, clusters) >= 0.8
    assert all(
        len(set(map(clusters.get, paths))) == 1
        for paths in group_by_key(
            vectors, lambda path: frozenset(vectors[path].items())
        ).values()
    )


def test_post_clusters(data):
    check_post_clusters(data, data.run(clustering.post_clustering_job))


def test_post_tree(data):
    vectors = plain.post_vectors(data)
    result = data.run(clustering.bisecting_post_tree)
    leaves = {row.file_path: row.tree_path for row in result}
    distances = plain.distances_to_centroids(vectors, leaves)
    assert_same_rows(
        result,
        [(path, leaves[path], distances[path][leaves[path]]) for path in vectors],
    )
    internal_nodes = {
        leaf[:depth] for leaf in leaves.values() for depth in range(1, len(leaf))
    }
    assert len(set(leaves.values())) == len(internal_nodes) + 1 <= 20
    for node in internal_nodes:
        branches = {
            path: int(leaf[len(node)])
            for path, leaf in leaves.items()
            if leaf.startswith(node)
        }
        assert set(branches.values()) == {0, 1} and plain.is_numbered_by_first_key(
            branches
        )
        assert (
            np.mean(
                settled(
                    plain.distances_to_centroids(
                        {path: vectors[path] for path in branches}, branches
                    ),
                    branches,
                )
            )
            >= 0.9
        )
    assert relative_cost_reduction(data, leaves) >= 0.7


def test_method_comparison(data):
    def entropy(counts):
        return -sum(count / total * math.log(count / total) for count in counts)

    folder_counts = Counter(
        map(plain.get_post_folders(data).get, plain.post_vectors(data))
    )
    total = folder_counts.total()
    rows_by_method = group_by_key(
        data.run(clustering.post_clustering_comparison), lambda row: row.method
    )
    assert rows_by_method.keys() == {"kmeans", "bisecting", "lda"}
    for rows in rows_by_method.values():
        contingency = {
            cluster_no: [row.posts for row in cells]
            for cluster_no, cells in group_by_key(
                rows, lambda row: row.cluster_no
            ).items()
        }
        assert (
            sorted(contingency) == list(range(len(contingency)))
            and len(contingency) <= 20
        )
        assert {
            folder: sum(row.posts for row in cells)
            for folder, cells in group_by_key(rows, lambda row: row.folder).items()
        } == folder_counts
        marginal_entropy_sum = entropy(map(sum, contingency.values())) + entropy(
            folder_counts.values()
        )
        purity, nmi = (
            sum(map(max, contingency.values())) / total,
            2
            * (marginal_entropy_sum - entropy(row.posts for row in rows))
            / marginal_entropy_sum,
        )
        assert all(
            (row.purity, row.nmi) == pytest.approx((purity, nmi)) for row in rows
        )
        assert purity >= 0.5


def check_paper_clusters(data, result):
    vectors = plain.normalize_nonzero_vectors(plain.paper_weights(data))
    clusters = {row[:2]: row.cluster_no for row in result}
    expected = [
        (*key, None, None) for key in plain.paper_weights(data) if key not in vectors
    ]
    is_nearest, cost, random_baseline_cost = [], 0, 0
    for keys in group_by_key(vectors, lambda key: key[0]).values():
        project_vectors, assignments = {key: vectors[key] for key in keys}, {
            key: clusters[key] for key in keys
        }
        assert max(assignments.values()) < 6 and plain.is_numbered_by_first_key(
            assignments
        )
        distances = plain.distances_to_centroids(project_vectors, assignments)
        expected += [
            (*key, assignments[key], distances[key][assignments[key]]) for key in keys
        ]
        is_nearest += settled(distances, assignments)
        if len(keys) > 6:
            cost += plain.cost(project_vectors, assignments)
            random_baseline_cost += (
                plain.cost(project_vectors, {}) * (len(keys) - 6) / (len(keys) - 1)
            )
    assert_same_rows(result, expected)
    assert np.mean(is_nearest) >= 0.99
    assert cost <= 0.97 * random_baseline_cost


def test_paper_clusters(data):
    check_paper_clusters(data, data.run(clustering.paper_clustering_job))


def test_projects_too_large_for_one_task_get_the_same_clusters(generated, monkeypatch):
    expected = generated.run(clustering.paper_clustering_job)
    monkeypatch.setattr(project_kmeans, "TASK_ENTRIES", 2000)
    assert_same_rows(generated.run_again(clustering.paper_clustering_job), expected)


def test_document_clusters(data):
    def compute_centroid_cosines(assignments):
        centroids = {
            cluster: plain.l2_normalize(plain.mean([vectors[key] for key in keys]))
            for cluster, keys in group_by_key(vectors, assignments.get).items()
        }
        return {
            key: {
                cluster: plain.dot(vector, centroid)
                for cluster, centroid in centroids.items()
            }
            for key, vector in vectors.items()
        }

    def total_cosine(assignments):
        return sum(
            cosines[assignments.get(key)]
            for key, cosines in compute_centroid_cosines(assignments).items()
        )

    tokens = plain.document_tokens(data)
    result = data.run(clustering.kmeans_cosine_documents)
    vectors = plain.normalize_nonzero_vectors(plain.hashed_tfidf(tokens))
    clusters = {row.doc_id: row.cluster_no for row in result}
    centroid_cosines = compute_centroid_cosines(clusters)
    expected = []
    for cluster_no, keys in group_by_key(vectors, clusters.get).items():
        top_terms = " ".join(
            row[1]
            for row in plain.rank_top_k(
                Counter(term for key in keys for term in set(tokens[key])), 5
            )
        )
        expected += [
            (key, cluster_no, centroid_cosines[key][cluster_no], len(keys), top_terms)
            for key in keys
        ]
    assert_same_rows(result, expected)
    assert max(clusters.values()) < 4 and plain.is_numbered_by_first_key(clusters)
    assert (
        np.mean(
            [
                row.cosine >= max(centroid_cosines[row.doc_id].values()) - 1e-9
                for row in result
            ]
        )
        >= 0.99
    )
    baseline_score = total_cosine({})
    language_score = total_cosine(
        {row.doc_id: row.lang for row in data.table("documents")}
    )
    assert total_cosine(clusters) - baseline_score >= 0.7 * (
        language_score - baseline_score
    )


def test_cluster_trends_count_older_and_new_posts(data):
    files = data.table("post_files")
    cutoff = max(row.modified_at for row in files) - timedelta(days=7)
    stems = {
        path: {plain.stem(term, "en") for term in terms}
        for path, terms in plain.post_terms(data).items()
    }
    old_posts, new_posts = (
        [stems[row.file_path] for row in files if (row.modified_at > cutoff) == is_new]
        for is_new in (False, True)
    )
    doc_freq = Counter(stem for post_stems in old_posts for stem in post_stems)
    old_total, new_total = (
        sum(
            any(2 <= doc_freq[s] <= len(old_posts) / 2 for s in post_stems)
            for post_stems in posts
        )
        for posts in (old_posts, new_posts)
    )

    rows = data.run(clustering.post_cluster_trends)
    assert (
        sum(row.older_posts for row in rows),
        sum(row.new_posts for row in rows),
    ) == (old_total, new_total)
    assert all(
        row.growth
        == pytest.approx(row.new_posts / new_total / (row.older_posts / old_total))
        for row in rows
    )
    assert all(doc_freq[stem] >= 2 for row in rows for stem in row.top_stems.split())
