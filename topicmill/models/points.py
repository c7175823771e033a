"""One batch of vectors inside a task, dense or sparse, with the few products that the models need."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from topicmill.functions.arrays import to_matrix
from topicmill.operators.frames import with_numpy_columns


@dataclass(frozen=True)
class DensePoints:
    matrix: np.ndarray

    def __len__(self) -> int:
        return len(self.matrix)

    def squared_norms(self) -> np.ndarray:
        return np.einsum("nd,nd->n", self.matrix, self.matrix)

    def dot(self, others: np.ndarray) -> np.ndarray:
        return self.matrix @ others.T

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Taken from the differences, which keeps their precision far from the origin."""
        return np.stack(
            [DensePoints(self.matrix - centre).squared_norms() for centre in centres],
            axis=1,
        )

    def nearest(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest centre and its squared distance.

        The mean of equal vectors may be off in its last bit, so near ties go to the first centre too.
        """
        labels = np.zeros(len(self), np.int64)
        least = np.full(len(self), np.inf)
        for label, centre in enumerate(centres):
            distances = DensePoints(self.matrix - centre).squared_norms()
            closer = distances < least * (1 - 1e-12) - 1e-24
            labels[closer], least[closer] = label, distances[closer]
        return labels, least

    def sums(self, labels: np.ndarray, count: int) -> np.ndarray:
        return np.stack(
            [np.bincount(labels, column, count) for column in self.matrix.T], axis=1
        )


@dataclass(frozen=True)
class SparsePoints:
    """Point ``i`` holds the entries from ``offsets[i]`` to ``offsets[i + 1]``, and at least one."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def with_values(self, values: np.ndarray) -> SparsePoints:
        return replace(self, values=values)

    def row_totals(self, per_entry: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_entry, self.offsets[:-1])

    def squared_norms(self) -> np.ndarray:
        return self.row_totals(self.values**2)

    def dot(self, others: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                self.row_totals(other.take(self.columns) * self.values)
                for other in others
            ],
            axis=1,
        )

    def sums(self, labels: np.ndarray, count: int) -> np.ndarray:
        slots = labels[self.rows] * self.width + self.columns
        return np.bincount(slots, self.values, count * self.width).reshape(
            count, self.width
        )

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """One sum of all the points for each column of ``weights``."""
        return np.stack(
            [
                np.bincount(self.columns, self.values * each[self.rows], self.width)
                for each in weights.T
            ]
        )


@dataclass(frozen=True)
class DenseLayout:
    """Vectors stored as one array column of ``width`` numbers."""

    column: str
    width: int

    def points(self, batch: pa.RecordBatch | pa.Table) -> DensePoints:
        return DensePoints(
            to_matrix(batch[self.column], self.width).astype(np.float64, copy=False)
        )


def with_scores(
    rows: DataFrame,
    layout: DenseLayout,
    scorer: Callable[[DensePoints], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``scorer`` computes from each batch of points. Matrices become array columns."""
    return with_numpy_columns(
        rows, [layout.column], lambda batch: scorer(layout.points(batch)), schema
    )
