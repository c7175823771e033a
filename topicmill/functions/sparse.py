"""Pairwise dot products between two sets of sparse vectors, for use on executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Approximate cost of one sparse multiplication relative to one multiplication in a dense matrix product.
_SPARSE_COST = 400

_DENSE_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` stores its distinct ``terms`` and their ``weights`` at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> SparseRows:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.terms[entry_slice], self.weights[entry_slice]
        )

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def dense(self, columns: np.ndarray, width: int) -> np.ndarray:
        """Return a dense matrix of the entries whose index in ``columns`` is in ``[0, width)``."""
        matrix = np.zeros((len(self), width))
        in_range = (columns >= 0) & (columns < width)
        matrix[self.rows[in_range], columns[in_range]] = self.weights[in_range]
        return matrix


def dot_products(left: SparseRows, right: SparseRows) -> np.ndarray:
    """Compute pairwise dot products, using dense columns for frequent terms and an inverted index for the rest."""
    terms, columns = np.unique(
        np.concatenate([left.terms, right.terms]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left.terms)])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(terms))
        for side in (left_columns, right_columns)
    )
    is_dense = left_counts * right_counts * _SPARSE_COST > len(left) * len(right)

    match_counts = np.where(is_dense, 0, right_counts)[left_columns]
    left_idx = np.repeat(np.arange(len(match_counts)), match_counts)
    posting_offsets = np.cumsum(right_counts)[left_columns] - np.cumsum(match_counts)
    right_idx = np.argsort(right_columns, kind="stable")[
        posting_offsets[left_idx] + np.arange(len(left_idx))
    ]
    products = np.zeros((len(left), len(right)))
    flat_idx = left.rows[left_idx] * len(right) + right.rows[right_idx]
    np.add.at(
        products.ravel(), flat_idx, left.weights[left_idx] * right.weights[right_idx]
    )

    dense_columns = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    num_dense = int(is_dense.sum())
    for start in range(0, num_dense, _DENSE_COLUMN_BATCH_SIZE):
        batch_columns = dense_columns - start
        width = min(num_dense - start, _DENSE_COLUMN_BATCH_SIZE)
        products += (
            left.dense(batch_columns[left_columns], width)
            @ right.dense(batch_columns[right_columns], width).T
        )
    return products
