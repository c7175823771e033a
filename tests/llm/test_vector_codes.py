from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from topicmill.llm import jobs, queries, vector_codes
from topicmill.llm.orchard import OrchardIndex
from topicmill.llm.tables import EMBEDDINGS
from topicmill.operators.frames import create_local_df


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_codes(rows, dtype=np.int64):
    """Yield reference product quantization results by comparing every subvector with every centroid."""
    rows = [
        row
        for row in rows
        if row[1] and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    codes, errors, codebook_values = [], 0, []
    for subvectors in np.split(
        np.array([[math.floor(1024 * x) for x in row[1]] for row in rows], dtype),
        4,
        axis=1,
    ):
        centroids = subvectors[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, centroids).argmin(
                axis=1
            )
            for cluster in set(assignments):
                centroids[cluster] = subvectors[assignments == cluster].sum(
                    axis=0
                ) // int((assignments == cluster).sum())
        distances = pairwise_squared_distances(subvectors, centroids)
        codes.append(distances.argmin(axis=1).tolist())
        errors = errors + distances.min(axis=1)
        codebook_values = codebook_values + centroids.ravel().tolist()
    errors_by_label = Counter()
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for row, error in zip(rows, errors.tolist()):
        errors_by_label[row[2]] += error
    for (vec_id, _, label), code, error in zip(rows, zip(*codes), errors.tolist()):
        yield vec_id, bytes(code).hex(), *(
            value if value < 2**63 else None
            for value in (error, errors_by_label[label])
        ), digest


def embeddings(count, seed=0):
    vectors = np.random.default_rng(seed).integers(-40, 40, (count, 8)) / 4096
    return [
        (3 * n - 50, vector.tolist(), [0, 0, 1, None][n % 4])
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("size", [1, 9, 255, 256])
@pytest.mark.parametrize("magnitude", [0, 1022, 1026, 40_000, 2**40])
def test_near_ties_are_resolved_exactly_at_every_numeric_precision(size, magnitude):
    rng = np.random.default_rng(size)
    points = rng.integers(-2, 3, (300, 4)) + magnitude
    centroids = rng.integers(-2, 3, (size, 4)) - magnitude
    expected, (indices, distances) = pairwise_squared_distances(
        points.astype(object), centroids
    ), OrchardIndex(centroids).nearest(points)
    assert (
        indices.tolist() == expected.argmin(axis=1).tolist()
        and distances.tolist() == expected.min(axis=1).tolist()
    )


def test_query_matches_reference(generated):
    assert_same_rows(
        generated.run(queries.embedding_codes),
        reference_codes(generated.table("embeddings")),
    )


@pytest.mark.parametrize("count", [5, 330])
def test_edge_cases_and_ties_match_reference(spark, tmp_path, count):
    invalid_rows = [
        (-90 - n, [0.5] * 7 + [x], 1)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    outlier_rows = [
        (5000, [2.0**20] * 8, 7),
        (5001, [2.0**45] + [0.0] * 7, 8),
        (5002, [2.0**46] + [0.0] * 7, 8),
    ]
    rows = [
        *embeddings(count),
        *embeddings(3),
        *invalid_rows,
        *outlier_rows,
        (-99, None, 1),
        (-98, [], 1),
        (None, [0.0] * 8, None),
    ]
    wrong_dimension_rows = [(-97, [0.5] * 4, 1), (-96, [0.5] * 7, 1)]
    create_local_df(
        spark, rows + wrong_dimension_rows, EMBEDDINGS.columns
    ).write.parquet(EMBEDDINGS.location(str(tmp_path)))
    assert_same_rows(
        collect_rows(queries.embedding_codes(spark, str(tmp_path))),
        reference_codes(rows, object),
    )


@pytest.mark.parametrize(
    ("size", "width", "reach"),
    [(1, 3, 9), (17, 1, 4), (256, 2, 6), (256, 16, 99), (40, 3, 2**62)],
)
def test_orchard_search_returns_nearest_centroid_with_lowest_index(size, width, reach):
    centroids, points = np.split(
        np.random.default_rng(size).integers(-reach, reach, (size + 1100, width)),
        [size],
    )
    indices, distances = OrchardIndex(centroids).nearest(points)
    expected = pairwise_squared_distances(points.astype(object), centroids)
    assert (
        indices.tolist() == expected.argmin(axis=1).tolist()
        and distances.tolist() == expected.min(axis=1).tolist()
    )


def test_orchard_search_stops_early_and_evaluates_each_centroid_at_most_once():
    rng = np.random.default_rng(1)
    low_dim_index, high_dim_index = (
        OrchardIndex(rng.integers(0, 1000, (256, dim))) for dim in (2, 32)
    )
    for index in low_dim_index, high_dim_index:
        index.nearest(rng.integers(0, 1000, (500, index.entries.shape[1])))
    assert (
        low_dim_index.evaluations < 500 * 256 / 4
        and high_dim_index.evaluations <= 500 * 255
    )


def test_saved_codebooks_compress_and_restore_embeddings(spark, tmp_path):
    rows, (source_path, model_path, codes_path, restored_path) = embeddings(300), (
        str(tmp_path / name) for name in "abcd"
    )
    create_local_df(spark, rows, EMBEDDINGS.columns).write.parquet(source_path)
    jobs.learn_codebooks(spark, source_path, model_path, parts=2, rounds=1)
    jobs.compress_embeddings(spark, source_path, model_path, codes_path)
    jobs.restore_embeddings(spark, codes_path, model_path, restored_path)
    for (_, vector, _), row in zip(
        rows, spark.read.parquet(restored_path).orderBy("vec_id").collect(), strict=True
    ):
        assert (
            np.diff(np.floor(1024 * np.array([vector, row.embedding])), axis=0) ** 2
        ).sum() == row.error
    decoded_null = vector_codes.Codebooks.load(spark, model_path).decode(
        F.lit(None).cast("binary")
    )
    assert spark.range(1).select(decoded_null).first() == (None,)


def test_handles_conflicting_columns_and_empty_input(spark):
    conflicting_columns = {
        name: F.lit("theirs")
        for name in ("vector", "coded", "total", "Code", "error", "label_error")
    }
    df = with_conflicting_columns(
        create_local_df(spark, embeddings(1), EMBEDDINGS.columns)
    ).withColumns(conflicting_columns)
    encoded_df = vector_codes.with_group_errors(
        vector_codes.fit(df, rounds=1).encode(df), "label", "label_error"
    )
    assert_conflicting_columns_preserved(encoded_df)
    assert encoded_df.select(*conflicting_columns).first() == ("theirs",) * 3 + (
        bytes(4),
        0,
        0,
    )
    assert vector_codes.fit(df.limit(0)).encode(df).collect() == []
