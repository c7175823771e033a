"""Principal component analysis of dense vectors, using a covariance matrix that Spark aggregates over all rows.

Spark's built-in ``PCA`` does not mean-centre vectors when projecting and leaves the component signs arbitrary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import from_matrix, to_matrix
from topicmill.functions.numbers import SCORE_DECIMALS
from topicmill.functions.vectors import max_norm
from topicmill.models import exact_sums
from topicmill.models.exact_sums import Arrays
from topicmill.models.points import DenseLayout


@dataclass(frozen=True)
class Projection:
    """Fitted PCA model. ``components`` has orthonormal rows, and ``shares`` holds their explained variance ratios."""

    mean: np.ndarray
    components: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, state: dict[str, Any]) -> Projection:
        """Restore a projection from its saved fields."""
        mean = np.array(state["mean"])
        return cls(
            mean,
            np.reshape(state["components"], (-1, len(mean))),
            np.array(state["shares"]),
        )

    def reduce(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each vector with its principal component scores. Return no rows if there are no components."""

        def project_vectors(vectors: pa.Array) -> pa.Array:
            return from_matrix(
                (to_matrix(vectors, len(self.mean)) - self.mean) @ self.components.T
            )

        input_df = df if len(self.components) else df.limit(0)
        return input_df.withColumn(
            column, F.arrow_udf(project_vectors, "array<double>")(column)
        )


def fit(df: DataFrame, layout: DenseLayout, num_components: int) -> Projection:
    """Fit the top ``num_components`` principal components in two passes, or none unless at least two vectors differ.

    Each component's sign is chosen so that its first element of maximum absolute value is positive.
    """
    column, width = layout.column, layout.width
    # Scale down before averaging so that the sum of very large elements does not overflow.
    approx_mean_expr = F.array(
        *(F.avg(F.col(column)[i] / 2.0**40) * 2.0**40 for i in range(width))
    )
    agg_exprs = (
        F.count("*"),
        F.min(column) != F.max(column),
        F.max(max_norm(column)),
        approx_mean_expr,
    )
    row_count, has_variance, max_abs, approx_mean = df.agg(*agg_exprs).first()
    if not has_variance:
        return Projection(np.zeros(width), np.zeros((0, width)), np.zeros(0))
    scale = math.ldexp(0.5, math.frexp(max_abs)[1])
    origin = np.array(approx_mean) / scale

    def compute_moments(batch: pa.RecordBatch) -> Arrays:
        """Sum moments about the approximate mean, scaled to the largest element, to avoid cancellation and overflow."""
        deviations = to_matrix(batch[column], width) / scale - origin
        return [deviations.sum(axis=0), deviations.T @ deviations]

    first_moment, second_moment = (
        total / row_count
        for total in exact_sums.total(
            df.select(column), compute_moments, [(width,), (width,) * 2]
        )
    )
    variances, eigenvectors = np.linalg.eigh(
        second_moment - np.outer(first_moment, first_moment)
    )
    variances = variances[::-1].clip(0)
    components = eigenvectors.T[::-1][:num_components]
    dominant_loadings = np.take_along_axis(
        components,
        np.abs(components).round(SCORE_DECIMALS).argmax(axis=1)[:, None],
        axis=1,
    )
    variance_ratios = variances[:num_components] / (variances.sum() or 1)
    return Projection(
        (origin + first_moment) * scale,
        components * np.sign(dominant_loadings),
        variance_ratios,
    )
