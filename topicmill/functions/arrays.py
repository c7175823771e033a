"""Conversions between Arrow list columns and numpy arrays, for use in executor tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def list_offsets(lists: ListColumn) -> np.ndarray:
    """Return each list's start offset in the flattened values, then the total length. Null lists count as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def list_rows(lists: ListColumn) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(lists)), np.diff(list_offsets(lists)))


def list_values(lists: ListColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def split_row_ranges(offsets: np.ndarray, chunk_size: int) -> list[tuple[int, int]]:
    """Split rows into (start, stop) ranges, each with fewer than ``chunk_size`` values excluding its last list."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return list(pairwise([*starts.tolist(), len(offsets) - 1]))


def to_matrix(lists: ListColumn, width: int) -> np.ndarray:
    """Convert a list column to a matrix with one row per list. Every list must have ``width`` elements."""
    return list_values(lists).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow. Zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0.0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
