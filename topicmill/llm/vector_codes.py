"""Product quantisation of embeddings to one byte per subvector, in exact integer arithmetic.

Vectors are scaled to integers and split into equal-length subvectors, and one codebook per subspace is trained by
k-means over all rows. In each iteration, tasks assign subvectors to centroids by Orchard search and emit partial
sums for Spark to aggregate. Only the codebooks, at most 256 values per dimension, are collected or sent to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.arrays import from_matrix, to_matrix
from topicmill.functions.vectors import is_usable, is_valid
from topicmill.llm.columns import namespace_columns, restore_columns
from topicmill.llm.orchard import OrchardIndex, widen_to_avoid_overflow
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.operators.skew import lookup_join
from topicmill.sources.snapshots import StateLog
from topicmill.sources.workspace import cached

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

# Scaled components are clipped to this magnitude, the largest double that fits in an int64.
_MAX_INT64_FLOAT = 2.0**63 - 1024


@dataclass(frozen=True)
class Codebooks:
    """Per-subspace codebooks. ``entries[subspace, index]`` is a centroid in ``floor(scale * x)`` coordinates."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def digest(self) -> str:
        """Return the SHA-256 of the comma-separated decimal components, ordered by subspace, centroid and position."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``code`` (one byte per subvector) and ``error`` (its squared distance from the scaled vector).

        Ties resolve to the lowest centroid index, and the error is null on int64 overflow. Rows are dropped if their
        vector is null, does not match the codebook dimensions or has a null or non-finite component. Duplicate rows
        are each encoded, and empty input returns no rows. Other columns are preserved unless an output column has
        the same name.
        """

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            search_indexes = self._searches()
            for vectors in batches:
                codes, errors = zip(
                    *map(OrchardIndex.nearest, search_indexes, self._parts(vectors))
                )
                total_errors = [
                    total if total < 2**63 else None
                    for total in np.sum(errors, axis=0, dtype=object)
                ]
                codes = pa.array(
                    map(bytes, np.column_stack(codes).astype(np.uint8)), pa.binary()
                )
                yield pa.StructArray.from_arrays(
                    [codes, pa.array(total_errors, pa.int64())], ["code", "error"]
                )

        valid_df = namespace_columns(df, vector=F.col(column)).filter(
            is_usable("vector", self.dimensions)
        )
        encoded_df = with_pushdown_barrier(
            valid_df, "coded", F.arrow_udf(encode, "code binary, error long")("vector")
        )
        return restore_columns(
            encoded_df, code=F.col("coded.code"), error=F.col("coded.error")
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code using quantisation bin midpoints. A null code returns null."""

        def decode(codes: pa.Array) -> pa.Array:
            num_subspaces = len(self.entries)
            not_null = codes.is_valid().to_numpy(False)
            centroid_ids = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            ).reshape(-1, num_subspaces)
            scaled = self.entries[np.arange(num_subspaces), centroid_ids].reshape(
                len(centroid_ids), self.dimensions
            )
            return from_matrix((scaled + 0.5) / self.scale).take(
                pa.array(np.cumsum(not_null) - 1, mask=~not_null)
            )

        return F.arrow_udf(decode, "array<double>")(code)

    def save(self, spark: SparkSession, location: str) -> None:
        StateLog(spark, location).save(
            {"shape": self.entries.shape, "entries": self.entries, "scale": self.scale}
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Codebooks:
        state = StateLog(spark, location).latest()
        if state is None:
            raise FileNotFoundError(f"no codebooks have been saved at {location}")
        return cls(
            np.array(state["entries"], np.int64).reshape(state["shape"]), state["scale"]
        )

    def refined(self, vectors: DataFrame) -> Codebooks:
        """Run one k-means iteration over a column of valid vectors.

        Each centroid becomes the floored mean of its assigned subvectors. Centroids of empty clusters are unchanged.
        """
        num_subspaces, num_centroids, subvector_dim = self.entries.shape

        def sum_by_centroid(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search_indexes = self._searches()
            sums = np.zeros((num_subspaces, num_centroids, subvector_dim + 1), object)
            for batch in batches:
                for search_index, subvectors, running_sums in zip(
                    search_indexes, self._parts(batch.column(0)), sums
                ):
                    with_counts = widen_to_avoid_overflow(
                        np.column_stack(
                            [subvectors, np.ones(len(subvectors), np.int64)]
                        )
                    )
                    batch_sums = np.zeros(running_sums.shape, with_counts.dtype)
                    np.add.at(
                        batch_sums, search_index.nearest(subvectors)[0], with_counts
                    )
                    running_sums += batch_sums
            nonzero = np.flatnonzero(sums)
            yield pa.record_batch(
                {
                    "place": nonzero,
                    "total": pa.array(
                        sums.ravel()[nonzero].tolist(), pa.decimal128(38)
                    ),
                }
            )

        partial_sums = vectors.mapInArrow(
            sum_by_centroid, "place long, total decimal(38)"
        )
        flat_indices, totals = (
            partial_sums.groupBy("place").sum("total").toArrow().columns
        )
        sums = np.zeros((num_subspaces, num_centroids, subvector_dim + 1), object)
        sums.ravel()[flat_indices.to_numpy()] = np.array(
            [int(total) for total in totals.to_pylist()], object
        )
        sums, counts = sums[..., :-1], sums[..., -1:]
        return replace(
            self,
            entries=np.where(
                counts > 0, sums // np.maximum(counts, 1), self.entries
            ).astype(np.int64),
        )

    def _searches(self) -> list[OrchardIndex]:
        return [OrchardIndex(codebook) for codebook in self.entries if codebook.size]

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        return _to_scaled_subvectors(
            to_matrix(vectors, self.dimensions), len(self.entries), self.scale
        )


def fit(
    df: DataFrame,
    column: str = "embedding",
    key: str = "vec_id",
    parts: int = PARTS,
    num_centroids: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> Codebooks:
    """Train codebooks on all rows, initialising centroids from the vectors with the smallest keys.

    Training uses finite vectors of the most common length divisible by ``parts``, preferring the shortest on ties.
    Null keys sort last, equal keys are ordered by vector, and rows are not deduplicated. With fewer vectors than
    ``num_centroids`` the codebooks are smaller; with none they are empty and encode no rows.
    """
    if not 1 <= num_centroids <= 256:
        raise ValueError(
            "a code has one byte per part, so a codebook has 1 to 256 entries"
        )
    vectors = df.select(F.col(key).alias("key"), F.col(column).alias("vector"))
    length_counts = (
        vectors.filter(is_valid("vector"))
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    most_common = (
        length_counts.filter(f"length % {parts} = 0")
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    with cached(vectors.filter(is_usable("vector", most_common.length))) as valid_df:
        seed_rows = (
            valid_df.orderBy(F.asc_nulls_last("key"), "vector")
            .limit(num_centroids)
            .collect()
        )
        codebooks = Codebooks(
            _to_scaled_subvectors(
                np.array([row.vector for row in seed_rows]), parts, scale
            ),
            scale,
        )
        for _ in range(rounds):
            codebooks = codebooks.refined(valid_df.select("vector"))
    return codebooks


def with_group_errors(
    encoded_df: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the sum of ``error`` per ``group_col``, treating null keys as one group.

    The sum is null if it or any of its errors overflows int64. ``encoded_df`` is scanned twice.
    """
    keyed = namespace_columns(encoded_df, key=F.array(group_col), error=F.col("error"))
    total = F.expr(
        "IF(count(error) = count(*), try_cast(sum(CAST(error AS decimal(38))) AS long), NULL) AS total"
    )
    return restore_columns(
        lookup_join(keyed, keyed.groupBy("key").agg(total), ["key"]),
        **{output_col: F.col("total")},
    )


def _to_scaled_subvectors(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """Scale vectors to integers and split them into an array indexed by (subspace, vector, position)."""
    scaled = np.floor(
        vectors.astype(float).clip(-_MAX_INT64_FLOAT, _MAX_INT64_FLOAT) * scale
    ).clip(-_MAX_INT64_FLOAT, _MAX_INT64_FLOAT)
    return np.stack(np.split(scaled.astype(np.int64), parts, axis=1))
