"""Test dense vector clustering against a numpy reference where deterministic, and quality thresholds otherwise."""

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import assert_same_rows, group_by_key
from topicmill.plans import clustering


def label_centroid_cost(data):
    return (
        plain.squared_distances(
            plain.load_usable_vectors(data)[1], plain.compute_label_centroids(data)[1]
        )
        .min(axis=1)
        .sum()
    )


def compute_centroids(matrix, labels):
    return np.array(
        [matrix[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def test_kmeans_from_label_centroids(data):
    (rows, matrix), (labels, centroids) = plain.load_usable_vectors(
        data
    ), plain.compute_label_centroids(data)
    for _ in range(20):
        nearest = plain.squared_distances(matrix, centroids).argmin(axis=1)
        prev_centroids = centroids.copy()
        for cluster_no in np.unique(nearest):
            centroids[cluster_no] = matrix[nearest == cluster_no].mean(axis=0)
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() <= 1e-4:
            break
    expected = [
        (row.vector_id, labels[d.argmin()], float(d.min()))
        for row, d in zip(rows, plain.squared_distances(matrix, centroids))
    ]
    assert_same_rows(data.run(clustering.kmeans_from_label_means), expected)


def test_kmeans(data):
    (rows, matrix), result = plain.load_usable_vectors(data), data.run(
        clustering.kmeans_vectors
    )
    clusters = {row.vector_id: row.cluster_no for row in result}
    labels = np.array([clusters[row.vector_id] for row in rows])
    distances = plain.squared_distances(matrix, compute_centroids(matrix, labels))
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert_same_rows(
        result,
        zip(
            (row.vector_id for row in rows),
            labels.tolist(),
            np.bincount(labels)[labels].tolist(),
            assigned_distances.tolist(),
        ),
    )
    assert labels.max() == 9 and plain.is_numbered_by_first_key(clusters)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.99
    assert assigned_distances.sum() <= 1.1 * label_centroid_cost(data)
    assert len({(tuple(row.features), clusters[row.vector_id]) for row in rows}) == len(
        {tuple(row.features) for row in rows}
    )


def test_k_sweep_reports_correct_costs_and_silhouettes(data):
    rows, matrix = plain.load_usable_vectors(data)
    pairwise_distances = plain.squared_distances(matrix, matrix)
    models = group_by_key(
        sorted(data.run(clustering.kmeans_k_sweep)), lambda row: row.k
    )
    assert list(models) == list(range(2, 13))
    for k, model in models.items():
        distances = plain.squared_distances(
            matrix, np.reshape([row.center_value for row in model], (k, 32))
        )
        labels, cost = distances.argmin(axis=1), distances.min(axis=1).sum()
        sizes, is_member = np.bincount(labels), np.eye(k, dtype=bool)[labels]
        distance_sums = pairwise_distances @ is_member
        within = distance_sums[is_member] / np.maximum(sizes[labels] - 1, 1)
        between = np.where(is_member, np.inf, distance_sums / sizes).min(axis=1)
        silhouette = np.where(
            sizes[labels] > 1, (between - within) / np.maximum(within, between), 0
        ).mean()
        assert plain.is_numbered_by_first_key(
            {row.vector_id: label for row, label in zip(rows, labels)}
        )
        assert all(
            row[-3:] == pytest.approx((sizes[row.cluster_no], cost, silhouette))
            for row in model
        )
        assert (
            (matrix - compute_centroids(matrix, labels)[labels]) ** 2
        ).sum() >= 0.99 * cost
    assert models[10][0].cost <= 1.1 * label_centroid_cost(data)


def get_points_and_memberships(data):
    rows, matrix = plain.load_usable_vectors(data)
    memberships_by_id = group_by_key(
        sorted(data.run(clustering.gmm_dct_memberships)), lambda row: row.vector_id
    )
    assert len(memberships_by_id) == len(rows)
    return matrix @ plain.dct_basis(32, 8, range(32)), np.array(
        [
            [membership.probability for membership in memberships_by_id[row.vector_id]]
            for row in rows
        ]
    )


def test_gmm_memberships_are_probabilities_with_largest_component_first(data):
    _, memberships = get_points_and_memberships(data)
    assert memberships.shape[1] == 10 and memberships.min() >= 0
    assert memberships.sum(axis=1) == pytest.approx(1)
    assert (np.diff(memberships.sum(axis=0)) <= 1e-9).all()


def test_gmm_converges_and_outperforms_single_gaussian(generated):
    points, memberships = get_points_and_memberships(generated)

    def weighted_log_density(weights):
        centered = points - np.average(points, axis=0, weights=weights)
        covariance = (centered.T * weights) @ centered / weights.sum() + 1e-6 * np.eye(
            8
        )
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(weights.mean())
            - (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )

    log_joint = np.array([weighted_log_density(weights) for weights in memberships.T]).T
    log_likelihood = np.logaddexp.reduce(log_joint, axis=1)
    assert (
        np.abs(np.exp(log_joint - log_likelihood[:, None]) - memberships)
        .sum(axis=1)
        .mean()
        < 0.01
    )
    assert (
        log_likelihood.mean() >= weighted_log_density(np.ones(len(points))).mean() + 1
    )
