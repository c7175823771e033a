"""Streaming jobs for dense vectors: nearest-centroid classification, streaming k-means and indexing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.numbers import snap_to_zero
from topicmill.functions.times import utc_date
from topicmill.functions.vectors import is_usable
from topicmill.jobs.neighbors import get_latest_indexable_vectors
from topicmill.models.classes import ClassModel, compute_class_moments
from topicmill.models.kmeans import Centroids
from topicmill.models.points import DenseLayout
from topicmill.models.training import totals
from topicmill.operators import dct
from topicmill.operators.frames import create_local_df
from topicmill.operators.vector_index import VectorIndex, add_to_saved
from topicmill.sources.snapshots import SnapshotTable, StateLog
from topicmill.sources.tables import FEATURE_VECTORS, VECTOR_LENGTH
from topicmill.streaming.inbox import drain


def watch_vectors(
    spark: SparkSession,
    labelled: str,
    inbox: str,
    output: str,
    coefficients: int = 8,
    length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Assign incoming vectors to fixed class centroids, and report daily counts and distances to monitor drift.

    Vectors are compared by their leading DCT coefficients. The first run computes ``classes`` from
    the ``labelled`` table; every run appends to ``assignments``.
    """

    def reduce_dimensions(vectors_df: DataFrame) -> DataFrame:
        return dct.leading_coefficients(
            vectors_df.filter(is_usable("features", length)), coefficients
        )

    moments_df = SnapshotTable(spark, f"{output}/classes").publish_once(
        f"coefficients={coefficients}",
        lambda: compute_class_moments(
            reduce_dimensions(FEATURE_VECTORS.read(spark, labelled))
        ),
    )
    class_model = ClassModel(moments_df, coefficients)
    assignments_table = SnapshotTable(spark, f"{output}/assignments")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        assignments_table.append(
            class_model.nearest(batch_df).drop("label", "features"), label
        )

    drain(
        reduce_dimensions(FEATURE_VECTORS.stream(spark, inbox)),
        output,
        "assignments",
        process_batch,
    )
    return (
        assignments_table.read()
        .groupBy(utc_date("created_at").alias("created_day"), "nearest_label")
        .agg(
            F.expr("count(*) AS vectors"),
            snap_to_zero(F.avg("sq_distance")).alias("mean_sq_distance"),
        )
    )


def index_vectors(
    spark: SparkSession, inbox: str, output: str, length: int = VECTOR_LENGTH
) -> DataFrame:
    """Upsert incoming vectors into the search index at ``output``, and return its cell sizes.

    A later batch overwrites earlier vectors with the same ID. Vectors that are zero, non-finite or of the wrong
    ``length`` are skipped. ``find-neighbors`` can query the index at any time.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        add_to_saved(get_latest_indexable_vectors(batch_df, length), output, label)

    drain(FEATURE_VECTORS.stream(spark, inbox), output, "index", process_batch)
    return VectorIndex.load(spark, output).centres.table.selectExpr(
        "id AS cell", "size"
    )


def follow_centres(
    spark: SparkSession,
    seeds: str,
    inbox: str,
    output: str,
    clusters: int = 10,
    decay: float = 0.9,
    length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Run streaming k-means, with one update per UTC day and exponential decay of older data.

    Centroids are initialized with weight 0 from the earliest vectors in the ``seeds`` table. A batch that spans
    several days is applied day by day, and ``centres`` is saved after each. Returns ``cluster_no``,
    ``centre`` and ``weight`` for each centroid.
    """
    state_log = StateLog(spark, f"{output}/centres")
    layout = DenseLayout("features", length)
    if state_log.latest() is None:
        valid_seeds_df = FEATURE_VECTORS.read(spark, seeds).filter(
            is_usable("features", length)
        )
        means = [
            row.features
            for row in valid_seeds_df.orderBy("created_at", "vector_id").take(clusters)
        ]
        state_log.save(
            {
                "labels": np.arange(len(means)),
                "means": means,
                "weights": np.zeros(len(means)),
            }
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        state = state_log.latest()
        means = np.array(state["means"])
        weights = np.array(state["weights"])
        for day in sorted(
            row.day for row in batch_df.select("day").distinct().collect()
        ):
            if state.get("batch") == label and day <= state["day"]:
                continue
            centroids = Centroids(means, weights * decay)
            ((sums, sizes),) = totals(
                batch_df.filter(F.col("day") == day), layout, [centroids.statistics]
            )
            weights = centroids.sizes + sizes
            means = centroids.moved_to(
                means * centroids.sizes[:, None] + sums, np.where(sizes > 0, weights, 0)
            ).means
            state_log.save(
                state | {"batch": label, "day": day, "means": means, "weights": weights}
            )

    stream_df = FEATURE_VECTORS.stream(spark, inbox).filter(
        is_usable("features", length)
    )
    vectors_with_day_df = stream_df.select(
        "vector_id", "features", utc_date("created_at").cast("string").alias("day")
    )
    drain(vectors_with_day_df, output, "centres", process_batch)
    state = state_log.latest()
    rows = zip(state["labels"], state["means"], state["weights"])
    return create_local_df(
        spark, rows, "cluster_no int, centre array<double>, weight double"
    )
