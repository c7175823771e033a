"""Iterative training: each pass sends the model to all tasks and sums the statistics they compute."""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Sequence
from typing import Protocol, Self, TypeVar

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.models import exact_sums
from topicmill.models.exact_sums import Arrays
from topicmill.models.points import DenseLayout, DensePoints

# (target, maximum) array elements per block. The target applies up to SMALL_BLOCKS blocks; beyond that, blocks grow
# toward the maximum.
BLOCK_ELEMENTS = (100_000, 4_000_000)
SMALL_BLOCKS = 8


class ConvergenceWarning(UserWarning):
    """Training reached the maximum number of passes without converging."""


def warn_not_converged(description: str, passes: int) -> None:
    warnings.warn(
        f"{description} has not settled within {passes} passes",
        ConvergenceWarning,
        stacklevel=2,
    )


class Trainable(Protocol):
    """A model that is updated from statistics summed over all points."""

    settled: bool

    def statistics(self, points: DensePoints) -> Arrays: ...

    def updated(self, *totals: np.ndarray) -> Self: ...


Model = TypeVar("Model", bound=Trainable)


class BlockedDataset:
    """Rows hash-partitioned into blocks of bounded size, one per task, and cached while used as a context manager.

    Partitioning depends only on the keys and the array lengths in ``array_col``. Each block has the same rows in the
    same order regardless of input files, partitions or core count, and sums over the blocks are exact. Training is
    therefore deterministic, even after executor loss.
    """

    def __init__(
        self, rows: DataFrame, key: str, array_col: str, small_block: int | None = None
    ):
        self.key = key
        self.count, num_elements = rows.selectExpr(
            "count(*)", f"coalesce(sum(size({array_col})), 0)"
        ).first()
        target_size = small_block or BLOCK_ELEMENTS[0]
        max_size = BLOCK_ELEMENTS[1]
        self.blocks = 2 ** math.ceil(
            math.log2(
                max(
                    1,
                    min(num_elements / target_size, SMALL_BLOCKS),
                    num_elements / max_size,
                )
            )
        )
        block_id = F.expr(f"pmod(hash({key}), {self.blocks})")
        self._numbered = rows.withColumns({"turn": F.xxhash64(key), "block": block_id})
        self.rows = self._dealt(self._numbered, self.blocks)

    def __enter__(self) -> Self:
        self.rows.persist()
        return self

    def __exit__(self, *error: object) -> None:
        self.rows.unpersist()

    def _dealt(self, rows: DataFrame, num_blocks: int) -> DataFrame:
        return rows.repartitionById(num_blocks, "block").sortWithinPartitions(
            "block", "turn", self.key
        )


class TrainingSet(BlockedDataset):
    """A dataset of dense vectors, for models small enough to be serialised with every task."""

    def __init__(self, rows: DataFrame, key: str, layout: DenseLayout):
        super().__init__(rows, key, layout.column)
        self.layout = layout

    def fit(self, models: Sequence[Model], max_passes: int) -> list[Model]:
        """Train the models until convergence or ``max_passes``. All models share each pass over the data."""
        for _ in range(max_passes):
            sums = iter(
                self.totals([model.statistics for model in models if not model.settled])
            )
            models = [
                model if model.settled else model.updated(*next(sums))
                for model in models
            ]
            if all(model.settled for model in models):
                break
        else:
            warn_not_converged("a fit to dense vectors", max_passes)
        return list(models)

    def totals(
        self, stat_fns: Sequence[Callable[[DensePoints], Arrays]]
    ) -> list[Arrays]:
        return totals(self.rows, self.layout, stat_fns)


def totals(
    rows: DataFrame,
    layout: DenseLayout,
    stat_fns: Sequence[Callable[[DensePoints], Arrays]],
) -> list[Arrays]:
    """Sum the arrays returned by each function over all points, in a single pass."""
    shapes = [
        [array.shape for array in stat_fn(DensePoints(np.empty((0, layout.width))))]
        for stat_fn in stat_fns
    ]
    sums = exact_sums.total(
        rows.select(layout.column),
        lambda batch: [
            array for stat_fn in stat_fns for array in stat_fn(layout.points(batch))
        ],
        [shape for group in shapes for shape in group],
    )
    return [[sums.pop(0) for _ in group] for group in shapes]
