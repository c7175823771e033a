"""Helpers for comparing rows with NumPy within blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.operators.skew import lookup_join

BlockKernel = Callable[
    [pa.RecordBatch, list[tuple[int, int]]], Iterable[pa.RecordBatch]
]

# Above this k, sorting a row is cheaper than selecting its top k with repeated argmax calls.
_SORT_THRESHOLD = 128


def map_blocks(
    rows: DataFrame,
    block: Sequence[str],
    order: Sequence[str],
    kernel: BlockKernel,
    schema: str,
) -> DataFrame:
    """Apply ``kernel(batch, spans)`` to batches of complete blocks, each block sorted by ``order``.

    ``spans`` holds the (start, stop) row offsets of the blocks in the batch. Unlike a grouped map, one call
    processes many blocks, which reduces overhead when most have only a few rows. The caller must bound the block size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            batch = batch if pending is None else pa.concat_batches([pending, batch])
            key_changed = [
                pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(False)
                for name in block
            ]
            starts = [0, *(np.flatnonzero(np.any(key_changed, axis=0)) + 1).tolist()]
            if len(starts) > 1:
                yield from kernel(batch[: starts[-1]], list(pairwise(starts)))
            pending = batch[starts[-1] :]
        if pending is not None:
            yield from kernel(pending, [(0, len(pending))])

    return (
        rows.repartition(*block)
        .sortWithinPartitions(*block, *order)
        .mapInArrow(process_partition, schema)
    )


def tile_pair_blocks(key: str, num_tiles: str) -> Column:
    """Return a row's block IDs when its group is hashed into ``num_tiles`` tiles, with one block per pair of tiles."""
    row_tile = f"pmod(xxhash64({key}), {num_tiles})"
    other_tiles = f"filter(sequence(0L, {num_tiles} - 1), other -> other != {row_tile} OR {num_tiles} = 1)"
    return F.expr(
        f"transform({other_tiles}, other -> least({row_tile}, other) * {num_tiles} + greatest({row_tile}, other))"
    )


def with_tile_grid(
    rows: DataFrame, cell_cols: Sequence[str], key: str, rows_per_tile: int
) -> DataFrame:
    """Add ``query_tile`` and ``member_tile`` so that every query-member pair in a cell shares a block.

    ``is_member`` distinguishes members from queries. Each row is hashed to one tile on its own side and replicated
    across all tiles on the other side.
    """
    grid_sizes = rows.groupBy(*cell_cols).agg(
        F.expr(
            f"greatest(ceil(count_if(NOT is_member) / {rows_per_tile}), 1) AS query_tiles"
        ),
        F.expr(
            f"greatest(ceil(count_if(is_member) / {rows_per_tile}), 1) AS member_tiles"
        ),
    )

    def build_tile_expr(tile_col: str, is_own_side: str) -> str:
        return f"explode(IF({is_own_side}, array(pmod(hash({key}), {tile_col}s)), sequence(0L, {tile_col}s - 1))) AS {tile_col}"

    return (
        lookup_join(
            rows, grid_sizes.filter("query_tiles * member_tiles > 1"), cell_cols, "left"
        )
        .fillna(1, ["query_tiles", "member_tiles"])
        .selectExpr("*", build_tile_expr("query_tile", "NOT is_member"))
        .selectExpr(
            *rows.columns, "query_tile", build_tile_expr("member_tile", "is_member")
        )
    )


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, best first, breaking ties by lowest index.

    May modify ``scores`` in place.
    """
    if k > _SORT_THRESHOLD:
        return np.argsort(-scores, axis=1, kind="stable")[:, :k]
    rows = np.arange(len(scores))
    top_idx = np.empty((len(scores), min(k, scores.shape[1])), dtype=np.int64)
    for rank in range(top_idx.shape[1]):
        top_idx[:, rank] = scores.argmax(axis=1)
        scores[rows, top_idx[:, rank]] = -np.inf
    return top_idx
