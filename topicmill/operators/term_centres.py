"""Centroids of grouped sparse vectors, always kept as DataFrames of (group, ``term``, ``centre_weight``).

``weights`` has one row per document and ``term``, with a positive ``unit_weight``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numbers import score_desc
from topicmill.operators.skew import lookup_join, top_n_per_group
from topicmill.sources.workspace import materialize


def _sum_term_weights(weights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return weights.groupBy(*group_cols, "term").agg(F.expr("sum(unit_weight) AS total"))


def means(
    weights: DataFrame, members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's mean vector and ``size``. ``members`` has one row per document, including zero vectors."""
    sizes = members.groupBy(*group_cols).agg(F.expr("count(*) AS size"))
    totals = lookup_join(_sum_term_weights(weights, group_cols), sizes, group_cols)
    return totals.selectExpr(
        *group_cols, "term", "total / size AS centre_weight", "size"
    )


def compute_unit_centroids(weights: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's L2-normalised centroid, so that dot products with it are cosine similarities."""
    sums = materialize(_sum_term_weights(weights, group_cols))
    norms = sums.groupBy(*group_cols).agg(F.expr("sqrt(sum(total * total)) AS length"))
    return lookup_join(sums, norms, group_cols).selectExpr(
        *group_cols, "term", "total / length AS centre_weight"
    )


def dot_products(
    weights: DataFrame,
    centroids: DataFrame,
    scope_cols: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Join documents to centroids on ``scope_cols`` and ``term``, and compute the ``dot`` product by ``group_cols``."""
    matched = lookup_join(weights, centroids, [*scope_cols, "term"])
    return matched.groupBy(*group_cols).agg(
        F.expr("sum(unit_weight * centre_weight) AS dot")
    )


def find_nearest_centroid(
    weights: DataFrame,
    centroids: DataFrame,
    scope_cols: Sequence[str],
    key_cols: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Return, for each document, the label of the unit centroid with the highest positive ``cosine``."""
    cosines = dot_products(
        weights, centroids, scope_cols, [*key_cols, label_col]
    ).withColumnRenamed("dot", "cosine")
    return top_n_per_group(
        cosines, key_cols, [score_desc("cosine"), label_col], 1
    ).drop("rank")


def pairwise_cosines(centroids: DataFrame, label_col: str) -> DataFrame:
    """Return (``<label_col>_a``, ``<label_col>_b``, ``cosine``) for every pair of unit centroids."""
    centroids = materialize(centroids.select(label_col, "term", "centre_weight"))
    # Pad every centroid with a zero-weight empty term so that the join keeps pairs with no terms in common.
    padded = centroids.unionByName(
        centroids.selectExpr(label_col, "'' AS term", "0D AS centre_weight").distinct()
    )
    left, right = (
        padded.toDF(f"{label_col}_{side}", "term", f"weight_{side}") for side in "ab"
    )
    return (
        left.join(right, "term")
        .filter(f"{label_col}_a < {label_col}_b")
        .groupBy(f"{label_col}_a", f"{label_col}_b")
        .agg(F.expr("sum(weight_a * weight_b) AS cosine"))
    )
