"""Models computed directly from labelled vectors, using each class's centroid and variance."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import to_matrix
from topicmill.functions.numbers import snap_to_zero
from topicmill.models.kmeans import compute_silhouette_distances
from topicmill.models.mixture import softmax
from topicmill.models.points import DensePoints
from topicmill.operators.frames import collect_if_small, with_numpy_columns
from topicmill.sources.workspace import materialize

# Up to this many classes are broadcast to every task. Beyond that, classes are hash-partitioned into pages
# of about this size, and each page is cogrouped with every tile of about TILE_ROWS vectors.
CLASSES_PER_PAGE = 1024
TILE_ROWS = 10_000


@dataclass(frozen=True)
class ClassPage:
    """Statistics for a subset of the classes, as NumPy arrays sorted by label."""

    labels: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray | None = None

    @classmethod
    def of(cls, classes: pa.Table, width: int) -> ClassPage:
        rows = classes.sort_by("label")
        matrices = (
            to_matrix(rows[name], width)
            for name in ("mean", "variance")
            if name in rows.column_names
        )
        return cls(rows["label"].to_numpy(), rows["size"].to_numpy(), *matrices)


# Takes a page, points and the points' labels (NaN if unlabelled), and returns one array per output column.
Scorer = Callable[[ClassPage, DensePoints, np.ndarray], dict[str, np.ndarray]]


def compute_class_moments(vectors_df: DataFrame) -> DataFrame:
    """Compute the ``size`` and the ``mean`` and population ``variance`` of ``features`` for each ``label``."""
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector("features")
    )
    moment_cols = (
        vector_to_array(F.col(f"summary.{name}")).alias(name)
        for name in ("mean", "variance")
    )
    return (
        vectors_df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(summary.alias("summary"))
        .select("label", F.expr("summary.count AS size"), *moment_cols)
        .withColumn(
            "variance",
            F.expr("transform(variance, sample -> sample * (size - 1) / size)"),
        )
    )


class ClassModel:
    """Scores vectors of length ``width`` against :func:`compute_class_moments`. An empty model returns no rows."""

    def __init__(self, moments_df: DataFrame, width: int):
        self.width = width
        self._only_page = collect_if_small(moments_df, CLASSES_PER_PAGE)
        self._moments = (
            moments_df if self._only_page is not None else materialize(moments_df)
        )

    def nearest(self, vectors_df: DataFrame, decimals: int | None = None) -> DataFrame:
        """Add ``nearest_label`` and ``sq_distance``. Ties, at ``decimals`` places if given, go to the smaller label."""

        def score_nearest(
            page: ClassPage, points: DensePoints, _: np.ndarray
        ) -> dict[str, np.ndarray]:
            if decimals is None:
                best_idx, min_distances = points.nearest(page.means)
                return {
                    "nearest_label": page.labels[best_idx],
                    "sq_distance": min_distances,
                }
            distances = points.squared_distances(page.means)
            best_idx = distances.round(decimals).argmin(axis=1)
            return {
                "nearest_label": page.labels[best_idx],
                "sq_distance": distances[np.arange(len(points)), best_idx],
            }

        distance_expr = (
            "sq_distance" if decimals is None else f"round(sq_distance, {decimals})"
        )
        nearest_expr = (
            f"min(struct({distance_expr} AS compared, nearest_label, sq_distance))"
        )
        merge_exprs = [
            f"{nearest_expr}.nearest_label AS nearest_label",
            f"{nearest_expr}.sq_distance AS sq_distance",
        ]
        return self._scored(
            vectors_df,
            score_nearest,
            "nearest_label int, sq_distance double",
            merge_exprs,
        )

    def posteriors(self, vectors_df: DataFrame, variance_floor: float) -> DataFrame:
        """Add ``best_label``, its ``probability`` and ``log_density``, using one diagonal Gaussian per class."""
        single_page = self._only_page
        total_size = (
            self._moments.selectExpr("sum(size)").first()[0]
            if single_page is None
            else single_page["size"].to_numpy().sum()
        )

        def score_posteriors(
            page: ClassPage, points: DensePoints, _: np.ndarray
        ) -> dict[str, np.ndarray]:
            variances = page.variances + variance_floor
            sq_mahalanobis = [
                ((points.matrix - mean) ** 2 / var).sum(axis=1)
                for mean, var in zip(page.means, variances)
            ]
            log_normalizers = np.log(2 * np.pi * variances).sum(axis=1)
            log_joint = (
                np.log(page.sizes / total_size)
                - (log_normalizers + np.stack(sq_mahalanobis, axis=1)) / 2
            )
            best_label = page.labels[log_joint.argmax(axis=1)]
            return {
                "best_label": best_label,
                "log_best": log_joint.max(axis=1),
                "log_density": softmax(log_joint)[1],
            }

        merge_exprs = [
            "min(struct(-log_best, best_label)).best_label AS best_label",
            "max(log_best) AS log_best",
            """aggregate(collect_list(log_density), double('-Infinity'),
                         (a, b) -> greatest(a, b) + log1p(exp(-abs(a - b)))) AS log_density""",
        ]
        scored_df = self._scored(
            vectors_df,
            score_posteriors,
            "best_label int, log_best double, log_density double",
            merge_exprs,
        )
        return scored_df.withColumn(
            "probability", F.expr("exp(log_best - log_density)")
        ).drop("log_best")

    def separation(self, vectors_df: DataFrame) -> DataFrame:
        """Return the count, mean ``silhouette`` and ``cost`` per label. Expects the model's training vectors."""

        def score_separation(
            page: ClassPage, points: DensePoints, labels: np.ndarray
        ) -> dict[str, np.ndarray]:
            distances = points.squared_distances(page.means)
            is_own_class = labels[:, None] == page.labels
            within, between = compute_silhouette_distances(
                distances, is_own_class, page.sizes, page.variances.sum(axis=1)
            )
            return {
                "a": within,
                "b": between,
                "cost": distances.sum(axis=1, where=is_own_class),
            }

        merge_exprs = ["sum(a) AS a", "min(b) AS b", "sum(cost) AS cost"]
        scored_df = self._scored(
            vectors_df.filter("label IS NOT NULL"),
            score_separation,
            "a double, b double, cost double",
            merge_exprs,
        )
        silhouette_expr = "IF(b = double('Infinity') OR greatest(a, b) < 1e-24, 0, (b - a) / greatest(a, b))"
        return scored_df.groupBy("label").agg(
            F.expr("count(*) AS vectors"),
            snap_to_zero(F.expr(f"IF(count(*) = 1, 0, avg({silhouette_expr}))")).alias(
                "silhouette"
            ),
            snap_to_zero(F.sum("cost")).alias("cost"),
        )

    def _scored(
        self,
        vectors_df: DataFrame,
        scorer: Scorer,
        schema: str,
        merge_exprs: Sequence[str],
    ) -> DataFrame:
        """Add the scorer's columns. With multiple pages, ``merge_exprs`` aggregate each vector's per-page scores."""
        width, single_page = self.width, self._only_page

        def score_batch(
            rows: pa.RecordBatch | pa.Table, classes: pa.Table
        ) -> dict[str, np.ndarray]:
            points = DensePoints(to_matrix(rows["features"], width))
            return scorer(
                ClassPage.of(classes, width),
                points,
                rows["label"].to_numpy(zero_copy_only=False),
            )

        def score_tile(rows: pa.Table, classes: pa.Table) -> pa.Table:
            both_nonempty = rows.num_rows and classes.num_rows
            return pa.table(
                {**score_batch(rows, classes), "vector_id": rows["vector_id"]}
                if both_nonempty
                else {}
            )

        if single_page is not None:
            scorable_df = (
                vectors_df if single_page.num_rows else vectors_df.filter("false")
            )
            return with_numpy_columns(
                scorable_df,
                ["features", "label"],
                lambda rows: score_batch(rows, single_page),
                schema,
            )

        num_tiles = vectors_df.count() // TILE_ROWS + 1
        num_pages = math.ceil(self._moments.count() / CLASSES_PER_PAGE)
        all_pages_expr, all_tiles_expr = (
            f"explode(sequence(0, {count - 1}))" for count in (num_pages, num_tiles)
        )
        tiles_df = vectors_df.selectExpr(
            "*",
            f"pmod(hash(vector_id), {num_tiles}) AS tile",
            f"{all_pages_expr} AS page",
        )
        pages_df = self._moments.selectExpr(
            "*", f"pmod(hash(label), {num_pages}) AS page", f"{all_tiles_expr} AS tile"
        )
        cogrouped = tiles_df.groupBy("tile", "page").cogroup(
            pages_df.groupBy("tile", "page")
        )
        page_scores_df = cogrouped.applyInArrow(
            score_tile, f"{schema}, vector_id bigint"
        )
        return vectors_df.join(
            page_scores_df.groupBy("vector_id").agg(*map(F.expr, merge_exprs)),
            "vector_id",
        )
