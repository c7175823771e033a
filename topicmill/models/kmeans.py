"""K-means clustering of dense vectors, using Euclidean distance or cosine similarity.

Convergence is measured directly: a fit stops when very few points are closer to another centroid than to their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import normalize_rows
from topicmill.functions.numbers import snap_to_zero
from topicmill.models.exact_sums import Arrays
from topicmill.models.points import DenseLayout, DensePoints, with_scores
from topicmill.models.seeding import summarise
from topicmill.models.training import TrainingSet
from topicmill.sources.workspace import materialize_with_metrics

MAX_PASSES = 100

# A fit has converged when at most these fractions of all points, and of any single cluster, would be reassigned.
MAX_REASSIGNED_FRACTION = 0.01
MAX_CLUSTER_REASSIGNED_FRACTION = 0.08

SCORE_SCHEMA = "label bigint, sq_distance double, cosine double"


@dataclass(frozen=True)
class Centroids:
    """Cluster means and sizes. Points are assigned to the nearest centroid, with ties broken by lowest index."""

    means: np.ndarray
    sizes: np.ndarray

    def assign(self, points: DensePoints) -> np.ndarray:
        return points.nearest(self.means)[0]

    def statistics(
        self, points: DensePoints, labels: np.ndarray | None = None
    ) -> Arrays:
        """Return the sum and count of the points assigned to each centroid."""
        labels = self.assign(points) if labels is None else labels
        return [
            points.sums(labels, len(self.sizes)),
            np.bincount(labels, minlength=len(self.sizes)),
        ]

    def moved_to(self, sums: np.ndarray, sizes: np.ndarray) -> Self:
        """Recompute the centroids from cluster sums and sizes. An empty cluster keeps its previous centroid."""
        means = np.divide(
            sums, sizes[:, None], out=self.means.copy(), where=sizes[:, None] > 0
        )
        return replace(self, means=means, sizes=sizes)

    def keeping(self, labels: list[int]) -> Self:
        """Select the centroids for ``labels``, in the given order."""
        return replace(self, means=self.means[labels], sizes=self.sizes[labels])


@dataclass(frozen=True)
class SphericalCentroids(Centroids):
    """Centroids of unit vectors. Points are assigned to the centroid with the highest cosine similarity."""

    def assign(self, points: DensePoints) -> np.ndarray:
        return points.dot(normalize_rows(self.means)).argmax(axis=1)


def has_converged(reassigned: np.ndarray, sizes: np.ndarray) -> bool:
    """Check convergence, given each cluster's size and the number of its points that would be reassigned."""
    return reassigned.sum() <= MAX_REASSIGNED_FRACTION * sizes.sum() and all(
        reassigned <= MAX_CLUSTER_REASSIGNED_FRACTION * sizes
    )


@dataclass(frozen=True)
class KMeans:
    """State of Lloyd's algorithm. ``centres`` holds the exact means of the clusters assigned by ``rule``."""

    centres: Centroids
    rule: Centroids | None = None
    settled: bool = False

    def statistics(self, points: DensePoints) -> Arrays:
        labels = self.centres.assign(points)
        previous_labels = self.rule.assign(points) if self.rule else labels
        reassigned = np.bincount(
            previous_labels[previous_labels != labels],
            minlength=len(self.centres.sizes),
        )
        return [*self.centres.statistics(points, labels), reassigned]

    def updated(
        self, sums: np.ndarray, sizes: np.ndarray, reassigned: np.ndarray
    ) -> KMeans:
        if self.rule and has_converged(reassigned, self.centres.sizes):
            return replace(self, settled=True)
        return KMeans(self.centres.moved_to(sums, sizes), rule=self.centres)

    def describe(self, points: DensePoints) -> dict[str, np.ndarray]:
        """Return each point's cluster label, and its squared distance and cosine similarity to that centroid."""
        labels = self.rule.assign(points)
        sq_distances = points.squared_distances(self.centres.means)[
            np.arange(len(points)), labels
        ]
        point_sq_norms = points.squared_norms()
        centroid_sq_norms = (self.centres.means**2).sum(axis=1)[labels]
        dots = (point_sq_norms + centroid_sq_norms - sq_distances) / 2
        norm_products = np.sqrt(point_sq_norms * centroid_sq_norms)
        return {
            "label": labels,
            "sq_distance": sq_distances,
            "cosine": dots / np.where(norm_products > 0, norm_products, 1),
        }


def fit(
    training_set: TrainingSet,
    cluster_counts: Sequence[int],
    kind: type[Centroids] = Centroids,
) -> list[KMeans]:
    """Fit one model per cluster count, sharing the passes over a non-empty training set."""
    summary = summarise(training_set, training_set.layout)
    seeds = (summary.merged(summary.partition(clusters)) for clusters in cluster_counts)
    return training_set.fit(
        [KMeans(kind(seed.means, seed.sizes)) for seed in seeds], MAX_PASSES
    )


@dataclass(frozen=True)
class Clustering:
    """K-means result. ``assignments`` has the key, ``cluster_no``, ``cluster_size``, ``sq_distance`` and ``cosine``.

    ``centres`` is indexed by ``cluster_no``, which numbers the clusters from 0 in order of their minimum key.
    """

    assignments: DataFrame
    centres: Centroids


def cluster(
    rows: DataFrame,
    key: str,
    layout: DenseLayout,
    clusters: int,
    kind: type[Centroids] = Centroids,
) -> Clustering:
    """Group ``rows`` into at most ``clusters`` clusters."""
    with TrainingSet(rows.select(key, layout.column), key, layout) as training_set:
        if training_set.count == 0:
            return Clustering(
                empty_assignments(rows, key),
                kind(np.empty((0, layout.width)), np.empty(0)),
            )
        (model,) = fit(training_set, [clusters], kind)
        scored_df = with_scores(training_set.rows, layout, model.describe, SCORE_SCHEMA)
        assignments_df, ordered_labels = number_clusters(
            scored_df, key, model.centres.sizes
        )
    return Clustering(assignments_df, model.centres.keeping(ordered_labels))


def empty_assignments(rows: DataFrame, key: str) -> DataFrame:
    return rows.selectExpr(
        key,
        "0 AS cluster_no",
        "0L AS cluster_size",
        "0D AS sq_distance",
        "0D AS cosine",
    ).limit(0)


def number_clusters(
    scored_df: DataFrame, key: str, sizes: np.ndarray
) -> tuple[DataFrame, list[int]]:
    """Convert rows with :data:`SCORE_SCHEMA` columns to assignments. Also return the labels in ``cluster_no`` order."""
    min_keys_expr = F.expr(
        f"array({', '.join(f'min(IF(label = {label}, {key}, NULL))' for label in range(len(sizes)))})"
    )
    labelled_df, metrics = materialize_with_metrics(
        scored_df.select(key, "label", "sq_distance", "cosine"),
        first_keys=min_keys_expr,
    )
    min_keys = {
        label: min_key
        for label, min_key in enumerate(metrics["first_keys"])
        if min_key is not None
    }
    ordered_labels = sorted(min_keys, key=min_keys.get)
    assignments_df = labelled_df.withColumn(
        "cluster_no",
        F.expr(f"int(array_position({_long_array_sql(ordered_labels)}, label) - 1)"),
    ).select(
        key,
        "cluster_no",
        F.expr(f"{_long_array_sql(sizes[ordered_labels])}[cluster_no] AS cluster_size"),
        snap_to_zero("sq_distance").alias("sq_distance"),
        "cosine",
    )
    return assignments_df, ordered_labels


def compute_silhouette_distances(
    sq_distances: np.ndarray,
    is_own: np.ndarray,
    sizes: np.ndarray,
    variances: np.ndarray,
) -> Arrays:
    """Return each point's mean squared distance to the rest of its own cluster and to the nearest other cluster.

    The mean squared distance to a cluster's members equals the squared distance to its centroid (``sq_distances``)
    plus its total variance (``variances``), so the silhouette needs no pairwise distances.
    """
    mean_sq_distances = sq_distances + variances
    intra_cluster = (mean_sq_distances * sizes / np.maximum(sizes - 1, 1)).sum(
        axis=1, where=is_own
    )
    return [
        intra_cluster,
        mean_sq_distances.min(axis=1, where=~is_own & (sizes > 0), initial=np.inf),
    ]


def _long_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{int(value)}L' for value in values)})"
