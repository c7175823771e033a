"""Pairwise histograms and correlations for a scatter matrix of dense vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import to_matrix
from topicmill.functions.numbers import snap_to_zero


def scatter_matrix(vectors: DataFrame, num_features: int, bins: int = 10) -> DataFrame:
    """Compute a 2D histogram (``vectors`` per pair of bins) and the ``correlation`` for each pair of ``features``.

    Bins are equal-width over each feature's range. A constant feature has one bin and a null correlation. The first
    pass collects feature statistics and the second counts, using one matrix product per batch instead of one row
    per vector and feature pair.
    """
    elements = vectors.selectExpr("posexplode(features) AS (pos, x)")
    feature_stats = (
        elements.groupBy("pos")
        .agg(F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x"))
        .collect()
    )
    _, low, high, mean, stddev = np.array(sorted(feature_stats)).reshape(-1, 5).T
    is_varying = high > low

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_features * bins, num_features * bins), np.int64)
        products = np.zeros((num_features, num_features))
        for batch in batches:
            matrix = to_matrix(batch["features"], num_features)
            bin_idx = (
                (bins * (matrix - low) / np.where(is_varying, high - low, 1))
                .round(9)
                .astype(np.int64)
            )
            one_hot = np.eye(bins, dtype=np.float32)[
                np.minimum(bin_idx, bins - 1)
            ].reshape(len(matrix), -1)
            counts += (one_hot.T @ one_hot).astype(np.int64)
            z_scores = (matrix - mean) / np.where(
                is_varying & (stddev > 0), stddev, np.nan
            )
            products += z_scores.T @ z_scores
        cells = np.nonzero(
            cell_counts := counts.reshape(num_features, bins, num_features, bins)
        )
        columns = dict(
            zip(("pos_x", "bin_x", "pos_y", "bin_y"), np.array(cells, np.int32))
        )
        # Split each feature pair's sum of products across its rows, so that summing them recovers the total.
        fraction = cell_counts[cells] * num_features / max(np.trace(counts), 1)
        result = pa.record_batch(
            columns
            | {
                "vectors": cell_counts[cells],
                "products": fraction * products[cells[0], cells[2]],
            }
        )
        yield result.filter(cells[0] <= cells[2])

    pair_window = "OVER (PARTITION BY pos_x, pos_y)"
    return (
        vectors.select("features")
        .mapInArrow(
            aggregate_partition,
            "pos_x int, bin_x int, pos_y int, bin_y int, vectors bigint, products double",
        )
        .groupBy("pos_x", "pos_y", "bin_x", "bin_y")
        .agg(F.expr("sum(vectors) AS vectors"), F.expr("sum(products) AS products"))
        .withColumn(
            "correlation",
            F.expr(
                f"round(nanvl(sum(products) {pair_window} / sum(vectors) {pair_window}, NULL), 14)"
            ),
        )
        .withColumn("correlation", snap_to_zero("correlation"))
        .drop("products")
    )
