"""Jobs that transform and cluster dense vectors. Clustering only uses vectors with ``length`` finite elements."""

from __future__ import annotations

from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from topicmill.functions.numbers import snap_to_zero
from topicmill.functions.vectors import invalid_reason, is_usable, is_valid
from topicmill.models import kmeans, mixture, projection
from topicmill.models.classes import ClassModel, compute_class_moments
from topicmill.models.points import DenseLayout
from topicmill.models.training import TrainingSet
from topicmill.operators import dct
from topicmill.operators.frames import create_local_df
from topicmill.sources.snapshots import SnapshotTable, StateLog
from topicmill.sources.tables import FEATURE_VECTORS, VECTOR_LENGTH, fingerprint
from topicmill.sources.workspace import cached

_MEMBERSHIP_SCHEMA = "vector_id bigint, probabilities array<double>, log_density double"


def transform_vectors(
    spark: SparkSession, vectors: str, output: str, inverse: bool = False
) -> DataFrame:
    """Apply the discrete cosine transform (DCT), or its inverse, to every valid vector.

    Publishes ``vectors`` (the input columns plus ``transformed``) and ``rejected_vectors`` with a rejection reason.
    """
    vectors_df = FEATURE_VECTORS.read(spark, vectors, spread=True)
    rejected_df = vectors_df.filter(~is_valid("features")).withColumn(
        "reason", invalid_reason("features")
    )
    SnapshotTable(spark, f"{output}/rejected_vectors").publish(rejected_df)
    transformed_df = dct.transform(
        vectors_df.filter(is_valid("features")), "features", "transformed", inverse
    )
    return SnapshotTable(spark, f"{output}/vectors").publish(transformed_df)


def cluster_vectors(
    spark: SparkSession,
    vectors: str,
    output: str,
    clusters: int = 10,
    length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Cluster the vectors with k-means, ignoring labels. Saves ``centres`` and publishes ``assignments``."""
    clustering = kmeans.cluster(
        _read_usable_vectors(spark, vectors, length),
        "vector_id",
        DenseLayout("features", length),
        clusters,
    )
    centroid_rows = zip(
        range(clusters), clustering.centres.sizes.astype(int), clustering.centres.means
    )
    centroids_df = create_local_df(
        spark, centroid_rows, "label int, size bigint, mean array<double>"
    )
    SnapshotTable(spark, f"{output}/centres").publish(centroids_df, length=length)
    return SnapshotTable(spark, f"{output}/assignments").publish(
        clustering.assignments.drop("cosine")
    )


def refine_class_centres(
    spark: SparkSession,
    vectors: str,
    output: str,
    max_passes: int = 20,
    tolerance: float = 1e-4,
    length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Run k-means, initialised from the class means, until no centroid moves by more than ``tolerance``.

    Checkpoints ``centres`` after every iteration; a rerun on the same input resumes from the latest checkpoint.
    Returns each vector's nearest final centroid, with that centroid's class label as ``cluster_no``.
    """
    vectors_df = _read_usable_vectors(spark, vectors, length)
    centroids_table = SnapshotTable(spark, f"{output}/centres")
    input_fingerprint = fingerprint(vectors_df)
    latest_snapshot = centroids_table.latest()
    if latest_snapshot is None or latest_snapshot.label != input_fingerprint:
        initial_df = compute_class_moments(vectors_df).selectExpr(
            "label", "size", "mean", "true AS moved"
        )
        centroids_table.publish(initial_df, input_fingerprint, length=length, passes=0)
    with cached(vectors_df.select("vector_id", "label", "features")) as points_df:
        for iteration in range(centroids_table.latest().details["passes"], max_passes):
            centroids_df = centroids_table.read()
            if centroids_df.filter("moved").isEmpty():
                break
            updated_df = _update_centroids(centroids_df, points_df, length, tolerance)
            centroids_table.publish(
                updated_df, input_fingerprint, length=length, passes=iteration + 1
            )
    return assign_vectors(spark, vectors, output)


def _update_centroids(
    centroids_df: DataFrame, points_df: DataFrame, length: int, tolerance: float
) -> DataFrame:
    assigned_df = (
        ClassModel(centroids_df, length)
        .nearest(points_df)
        .selectExpr("nearest_label AS label", "features")
    )
    means_df = compute_class_moments(assigned_df).selectExpr(
        "label", "size AS members", "mean AS new_mean"
    )
    shift_sql = "sqrt(aggregate(zip_with(mean, new_mean, (a, b) -> (a - b) * (a - b)), 0D, (a, b) -> a + b))"
    return centroids_df.join(means_df, "label", "left").selectExpr(
        "label",
        "nvl(members, 0) AS size",
        "nvl(new_mean, mean) AS mean",
        f"members > 0 AND {shift_sql} > {tolerance} AS moved",
    )


def assign_vectors(spark: SparkSession, vectors: str, model: str) -> DataFrame:
    """Assign each vector to the nearest centroid saved under ``model``. Supports any number of centroids."""
    centroids_table = SnapshotTable(spark, f"{model}/centres")
    centroids_df = centroids_table.read()
    length = centroids_table.latest().details["length"]
    assigned_df = ClassModel(centroids_df, length).nearest(
        _read_usable_vectors(spark, vectors, length)
    )
    assigned_df = assigned_df.withColumnRenamed("nearest_label", "cluster_no")
    return assigned_df.select(
        "vector_id", "cluster_no", snap_to_zero("sq_distance").alias("sq_distance")
    )


def fit_projection(
    spark: SparkSession,
    vectors: str,
    output: str,
    components: int = 8,
    length: int = VECTOR_LENGTH,
) -> DataFrame:
    """Fit PCA on the vectors and return each component's explained variance ratio.

    Saves ``projection``: the mean, the components and their explained variance ratios.
    """
    pca = projection.fit(
        _read_usable_vectors(spark, vectors, length),
        DenseLayout("features", length),
        components,
    )
    StateLog(spark, f"{output}/projection").save(asdict(pca))
    return create_local_df(
        spark, enumerate(pca.shares), "component int, explained_share double"
    )


def project_vectors(
    spark: SparkSession, vectors: str, model: str, output: str
) -> DataFrame:
    """Project vectors onto saved principal components, without refitting.

    Publishes ``reduced_vectors`` with the same columns as the input, so any vector job can consume it.
    """
    pca = projection.Projection.of(_load_model_state(spark, model, "projection"))
    reduced_df = pca.reduce(
        _read_usable_vectors(spark, vectors, len(pca.mean)), "features"
    )
    return SnapshotTable(spark, f"{output}/reduced_vectors").publish(reduced_df)


def fit_mixture(
    spark: SparkSession,
    vectors: str,
    output: str,
    components: int = 10,
    coefficients: int = 8,
    length: int = VECTOR_LENGTH,
    principal: bool = False,
) -> DataFrame:
    """Fit a Gaussian mixture to the leading DCT coefficients, or to the PCA scores if ``principal`` is set.

    Saves ``mixture`` (weights, means, covariances) and publishes ``memberships``: each vector's
    per-component ``probabilities`` and its ``log_density``.
    """
    layout = DenseLayout("features", coefficients)
    table = SnapshotTable(spark, f"{output}/memberships")
    vectors_df = _read_usable_vectors(spark, vectors, length).select(
        "vector_id", "features"
    )
    settings = {"length": length}
    if principal:
        settings["projection"] = asdict(
            projection.fit(vectors_df, DenseLayout("features", length), coefficients)
        )
    with TrainingSet(
        _reduce_dimensions(vectors_df, coefficients, settings), "vector_id", layout
    ) as train_set:
        if train_set.count == 0:
            StateLog(spark, f"{output}/mixture").save({"weights": []} | settings)
            return table.publish(create_local_df(spark, [], _MEMBERSHIP_SCHEMA))
        gmm = mixture.fit(train_set, components)
        StateLog(spark, f"{output}/mixture").save(asdict(gmm) | settings)
        return table.publish(
            mixture.with_memberships(train_set.rows, layout, gmm).drop(
                "features", "turn", "block"
            )
        )


def score_memberships(
    spark: SparkSession, vectors: str, model: str, output: str
) -> DataFrame:
    """Compute membership probabilities and log density for new vectors with a saved mixture, without refitting.

    Publishes ``new_memberships``, which is empty if the mixture was fitted on an empty dataset.
    """
    state = _load_model_state(spark, model, "mixture")
    table = SnapshotTable(spark, f"{output}/new_memberships")
    if not state["weights"]:
        return table.publish(create_local_df(spark, [], _MEMBERSHIP_SCHEMA))
    gmm = mixture.GaussianMixture(
        *(np.array(state[name]) for name in ("weights", "means", "covariances"))
    )
    layout = DenseLayout("features", gmm.means.shape[1])
    vectors_df = _read_usable_vectors(spark, vectors, state["length"]).select(
        "vector_id", "features"
    )
    reduced_df = _reduce_dimensions(vectors_df, layout.width, state)
    return table.publish(
        mixture.with_memberships(reduced_df, layout, gmm).drop("features")
    )


def _reduce_dimensions(
    vectors: DataFrame, width: int, settings: dict[str, Any]
) -> DataFrame:
    if "projection" in settings:
        return projection.Projection.of(settings["projection"]).reduce(
            vectors, "features"
        )
    return dct.leading_coefficients(vectors, width)


def _load_model_state(spark: SparkSession, model: str, name: str) -> dict[str, Any]:
    state = StateLog(spark, f"{model}/{name}").latest()
    if state is None:
        raise FileNotFoundError(f"no {name} has been saved under {model}")
    return state


def _read_usable_vectors(spark: SparkSession, vectors: str, length: int) -> DataFrame:
    return FEATURE_VECTORS.read(spark, vectors).filter(is_usable("features", length))
