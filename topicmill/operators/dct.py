"""The orthonormal discrete cosine transform (DCT-II), its inverse, and compression and spectrum operators."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import from_matrix, list_rows, list_values
from topicmill.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from topicmill.functions.vectors import euclidean_norm, max_norm

# Reconstruction errors up to this fraction of the vector's L2 norm are floating-point noise.
ERROR_NOISE_FLOOR = 1e-6


def transform(
    df: DataFrame, input_col: str, output_col: str, inverse: bool = False
) -> DataFrame:
    """Add ``output_col``, the DCT or inverse DCT of ``input_col``. Vectors must be valid but may differ in size."""
    dct = DCT(inverse=inverse, inputCol="_input", outputCol="_output")
    transformed = dct.transform(df.withColumn("_input", array_to_vector(input_col)))
    return transformed.withColumn(output_col, vector_to_array("_output")).drop(
        "_input", "_output"
    )


def leading_coefficients(vectors: DataFrame, num_coefficients: int) -> DataFrame:
    """Replace ``features`` with its leading DCT coefficients, which capture the shape of a smooth curve."""
    return transform(vectors, "features", "features").withColumn(
        "features", F.slice("features", 1, num_coefficients)
    )


def explode_elements(
    vectors: DataFrame, input_col: str, position_col: str, value_col: str
) -> DataFrame:
    """Explode ``input_col`` into one row per element, zeroing values that are negligible relative to the L2 norm."""
    with_norm = vectors.withColumn("_norm", euclidean_norm(input_col))
    exploded = with_norm.selectExpr(
        "vector_id",
        "_norm",
        f"posexplode_outer({input_col}) AS ({position_col}, {value_col})",
    )
    return exploded.withColumn(
        value_col, snap_to_zero(value_col, F.col("_norm") * ZERO_TOLERANCE)
    ).drop("_norm")


def compression_errors(vectors: DataFrame, keep_percents: Sequence[int]) -> DataFrame:
    """Compute the RMS and maximum error of reconstructing each vector from only its leading coefficients."""
    truncated = (
        transform(vectors, "features", "coefficients")
        .withColumn("noise", euclidean_norm("features") * ERROR_NOISE_FLOOR)
        .withColumn("keep_percent", F.explode(F.lit(list(keep_percents))))
        .withColumn(
            "kept", F.expr("int((bigint(size(features)) * keep_percent + 99) DIV 100)")
        )
        .withColumn(
            "cut",
            F.expr(
                "concat(slice(coefficients, 1, kept), array_repeat(0D, size(features) - kept))"
            ),
        )
    )
    reconstructed = transform(truncated, "cut", "restored", inverse=True)
    errors = reconstructed.withColumn(
        "errors",
        F.expr("zip_with(restored, features, (after, before) -> after - before)"),
    )
    return errors.select(
        "vector_id",
        "keep_percent",
        "kept",
        snap_to_zero(
            euclidean_norm("errors") / F.sqrt(F.size("errors")), F.col("noise")
        ).alias("rms_error"),
        snap_to_zero(max_norm("errors"), F.col("noise")).alias("max_error"),
    )


def energy_spectrum(vectors: DataFrame, vector_size: int) -> DataFrame:
    """Compute the mean squared coefficient at each frequency ``k``, with its share and cumulative share of the total."""
    mean_energies_sql = ", ".join(
        f"avg(coefficients[{k}] * coefficients[{k}])" for k in range(vector_size)
    )
    return (
        transform(vectors, "features", "coefficients")
        .selectExpr(f"array_compact(array({mean_energies_sql})) AS energies")
        .selectExpr("energies", "aggregate(energies, 0D, (a, b) -> a + b) AS total")
        .selectExpr("*", "posexplode(energies) AS (k, mean_energy)")
        .selectExpr(
            "k",
            "mean_energy",
            "try_divide(mean_energy, total) AS energy_share",
            "try_divide(aggregate(slice(energies, 1, k + 1), 0D, (a, b) -> a + b), total) AS cumulative_share",
        )
    )


def sparse_coefficients(
    indices_col: str, values_col: str, width: int, num_coefficients: int
) -> Column:
    """Return the leading DCT coefficients of sparse vectors of size ``width``, or null for a zero vector.

    Only stored elements are visited, so the cost does not depend on ``width``.
    """

    def compute_coefficients(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
        row_indices = list_rows(index_lists)
        twiddle_factors = np.exp(1j * np.pi * (list_values(index_lists) + 0.5) / width)
        phasors = list_values(value_lists).astype(complex)
        is_zero = (
            np.bincount(row_indices[phasors != 0], minlength=len(index_lists)) == 0
        )
        result = np.empty((len(index_lists), num_coefficients))
        for k in range(num_coefficients):
            result[:, k] = np.sqrt((2 if k else 1) / width) * np.bincount(
                row_indices, phasors.real, len(index_lists)
            )
            phasors *= twiddle_factors
        return pc.if_else(is_zero, None, from_matrix(result))

    return F.arrow_udf(compute_coefficients, "array<double>")(indices_col, values_col)
