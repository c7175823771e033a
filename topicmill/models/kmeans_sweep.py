"""Parameter sweep for choosing the number of clusters. All k-means models share the same passes over the data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.models import kmeans
from topicmill.models.exact_sums import Arrays
from topicmill.models.kmeans import Centroids, compute_silhouette_distances
from topicmill.models.points import DenseLayout, DensePoints, with_scores
from topicmill.models.training import TrainingSet
from topicmill.operators.frames import create_local_df

SCHEMA = "k int, cluster_no int, centre array<double>, cluster_size bigint, cost double, silhouette double"


def sweep_cluster_counts(
    df: DataFrame, key: str, layout: DenseLayout, cluster_counts: Sequence[int]
) -> DataFrame:
    """Return one row per ``k`` and cluster: its ``centre`` and size, and the model's ``cost`` and mean ``silhouette``."""
    with TrainingSet(df.select(key, layout.column), key, layout) as training_set:
        if training_set.count == 0:
            return create_local_df(df.sparkSession, [], SCHEMA)
        models = [model.centres for model in kmeans.fit(training_set, cluster_counts)]
        moments = training_set.totals(
            [partial(_moments, centres) for centres in models]
        )
        scorers = [
            partial(_scores, centres, *totals)
            for centres, totals in zip(models, moments)
        ]

        def score_all_models(points: DensePoints) -> dict[str, np.ndarray]:
            labels, silhouettes = zip(*(scorer(points) for scorer in scorers))
            return {
                "labels": np.stack(labels, axis=1),
                "silhouettes": np.stack(silhouettes, axis=1),
            }

        cluster_stats = (
            with_scores(
                training_set.rows,
                layout,
                score_all_models,
                "labels array<bigint>, silhouettes array<double>",
            )
            .selectExpr(key, "silhouettes", "posexplode(labels) AS (model, label)")
            .groupBy("model", "label")
            .agg(
                F.min(key).alias("first_key"),
                F.expr("sum(silhouettes[model]) AS silhouette"),
            )
            .collect()
        )
    report_rows = []
    for model_index, (k, centres, (_, sizes, costs)) in enumerate(
        zip(cluster_counts, models, moments)
    ):
        model_clusters = sorted(
            (row for row in cluster_stats if row.model == model_index),
            key=lambda row: row.first_key,
        )
        silhouette = sum(row.silhouette for row in model_clusters) / training_set.count
        for cluster_no, row in enumerate(model_clusters):
            report_rows.append(
                (
                    k,
                    cluster_no,
                    centres.means[row.label],
                    int(sizes[row.label]),
                    costs.sum(),
                    silhouette,
                )
            )
    return create_local_df(df.sparkSession, report_rows, SCHEMA)


def _moments(centres: Centroids, points: DensePoints) -> Arrays:
    """Return the sum, count and total squared distance of the points nearest to each centroid."""
    labels, sq_distances = points.nearest(centres.means)
    return [
        *centres.statistics(points, labels),
        np.bincount(labels, sq_distances, len(centres.sizes)),
    ]


def _scores(
    centres: Centroids,
    sums: np.ndarray,
    sizes: np.ndarray,
    costs: np.ndarray,
    points: DensePoints,
) -> Arrays:
    """Return each point's label and silhouette score, which is 0 for a singleton or if there is only one cluster."""
    means = centres.moved_to(sums, sizes).means
    variances = np.maximum(
        costs / np.maximum(sizes, 1) - ((means - centres.means) ** 2).sum(axis=1), 0
    )
    labels = centres.assign(points)
    is_own = labels[:, None] == np.arange(len(sizes))
    intra_cluster, inter_cluster = compute_silhouette_distances(
        points.squared_distances(means), is_own, sizes, variances
    )
    denominator = np.maximum(intra_cluster, inter_cluster)
    is_defined = (sizes[labels] > 1) & (denominator > 0) & np.isfinite(denominator)
    return [
        labels,
        np.divide(
            inter_cluster - intra_cluster,
            denominator,
            out=np.zeros(len(points)),
            where=is_defined,
        ),
    ]
