"""Saved models trained on older rows score the last seven days of rows without refitting."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from tests import brute_force as plain
from tests.support import assert_same_rows, group_by_key
from topicmill.plans import clustering


def get_keys_after_cutoff(rows, timestamp_col):
    cutoff = max(getattr(row, timestamp_col) for row in rows) - timedelta(days=7)
    return {row[0] for row in rows if getattr(row, timestamp_col) > cutoff}


def count_stems_with_saved_vocabulary(data):
    """Return the paths of new posts, the in-vocabulary stem counts per post, and the IDF of each vocabulary stem."""
    new_paths = get_keys_after_cutoff(data.table("post_files"), "modified_at")
    stems = {
        path: [plain.stem(term, "en") for term in terms]
        for path, terms in plain.post_terms(data).items()
    }
    doc_freq = Counter(
        stem for path in stems.keys() - new_paths for stem in set(stems[path])
    )
    num_train = len(stems) - len(new_paths)
    idf = {
        stem: math.log((num_train + 1) / (count + 1))
        for stem, count in doc_freq.items()
        if 2 <= count <= num_train / 2
    }
    return (
        new_paths,
        {
            path: Counter(stem for stem in post_stems if stem in idf)
            for path, post_stems in stems.items()
        },
        idf,
    )


def collect_weight_arrays(rows, kind):
    rows_by_item = group_by_key(
        sorted(row for row in rows if row.kind == kind), lambda row: row.item
    )
    return {
        item: np.array([row.weight for row in item_rows])
        for item, item_rows in rows_by_item.items()
    }


def test_saved_tree_assigns_new_posts_to_leaves(data):
    (new_paths, counts, idf), rows = count_stems_with_saved_vocabulary(data), data.run(
        clustering.new_post_tree_paths
    )
    vectors = plain.normalize_nonzero_vectors(
        {
            path: {s: n * idf[s] for s, n in stem_counts.items()}
            for path, stem_counts in counts.items()
        }
    )
    leaves = {
        row.file_path: row.tree_path
        for row in rows
        if row.file_path in vectors and not row.is_new
    }
    nodes = {
        leaf[:depth] for leaf in leaves.values() for depth in range(1, len(leaf) + 1)
    }
    centroids = {
        node: plain.mean(
            [vectors[p] for p, leaf in leaves.items() if leaf.startswith(node)]
        )
        for node in nodes
    }
    sq_norms = {
        node: plain.dot(centroid, centroid) for node, centroid in centroids.items()
    }

    def assign_leaf(path):
        def sq_distance(node):
            return 1 - 2 * plain.dot(vectors[path], centroids[node]) + sq_norms[node]

        node = leaves.get(path, "r")
        while node + "0" in nodes:
            node = min(
                node + "0", node + "1", key=lambda child: round(sq_distance(child), 9)
            )
        return node, sq_distance(node)

    assert_same_rows(
        rows,
        [
            (p, p in new_paths, *(assign_leaf(p) if p in vectors else (None, None)))
            for p in counts
        ],
    )


def test_saved_mixture_scores_new_vectors(generated):
    new_ids, (rows, matrix) = get_keys_after_cutoff(
        generated.table("feature_vectors"), "created_at"
    ), plain.load_usable_vectors(generated)
    memberships = group_by_key(
        sorted(generated.run(clustering.new_vector_memberships)),
        lambda row: row.vector_id,
    )
    probabilities = np.array(
        [
            [membership.probability for membership in memberships[row.vector_id]]
            for row in rows
        ]
    )
    points = matrix @ plain.dct_basis(32, 8, range(32))
    is_train = np.array([row.vector_id not in new_ids for row in rows])
    assert len(memberships) == len(rows) and [
        memberships[row.vector_id][0].is_new for row in rows
    ] == list(~is_train)

    def weighted_log_density(weights):
        centered = points - np.average(points[is_train], axis=0, weights=weights)
        covariance = (centered[is_train].T * weights) @ centered[
            is_train
        ] / weights.sum() + 1e-6 * np.eye(8)
        sq_mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        return (
            np.log(weights.mean())
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )

    log_joint = np.array(
        [weighted_log_density(weights) for weights in probabilities[is_train].T]
    ).T
    log_density = np.logaddexp.reduce(log_joint, axis=1)
    assert (
        np.abs(np.exp(log_joint - log_density[:, None]) - probabilities)[
            ~is_train
        ].mean()
        < 0.005
    )
    assert (
        np.mean(
            np.abs(
                log_density
                - [memberships[row.vector_id][0].log_density for row in rows]
            )[~is_train]
            < 0.1
        )
        > 0.7
    )
