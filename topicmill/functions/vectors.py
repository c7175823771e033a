"""Validation and norms for dense vectors. Arguments are names of ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(vector_col: str) -> Column:
    """Check whether a vector is non-empty and contains only finite numbers."""
    # array_contains returns null when the value is absent and an element is null, so this also rejects nulls.
    return F.expr(
        f"""(NOT array_contains({vector_col}, double('NaN'))
        AND array_min({vector_col}) > double('-Infinity') AND array_max({vector_col}) < double('Infinity')) IS TRUE"""
    )


def invalid_reason(vector_col: str) -> Column:
    """Return why a vector is invalid (``missing``, ``empty``, ``null_element`` or ``not_finite``), or null if valid."""
    reason = F.expr(
        f"""CASE WHEN {vector_col} IS NULL THEN 'missing' WHEN size({vector_col}) = 0 THEN 'empty'
        WHEN exists({vector_col}, x -> x IS NULL) THEN 'null_element' ELSE 'not_finite' END"""
    )
    return F.when(~is_valid(vector_col), reason)


def is_usable(vector_col: str, dimension: int) -> Column:
    return F.expr(f"size({vector_col}) = {dimension}") & is_valid(vector_col)


def is_usable_nonzero(vector_col: str, dimension: int) -> Column:
    """Check whether a vector is valid, has the given dimension and is non-zero, so cosine similarity is defined."""
    return is_usable(vector_col, dimension) & (max_norm(vector_col) > 0)


def max_norm(vector_col: str) -> Column:
    return F.expr(
        f"greatest(abs(array_max({vector_col})), abs(array_min({vector_col})))"
    )


def l1_norm(vector_col: str) -> Column:
    return F.expr(f"aggregate({vector_col}, 0D, (total, x) -> total + abs(x))")


def euclidean_norm(vector_col: str) -> Column:
    """Return the L2 norm, falling back to the slower ``hypot`` when the sum of squares could overflow or underflow."""
    fallback_sql = f"aggregate({vector_col}, 0D, (total, x) -> hypot(total, x))"
    finish_sql = f"squares -> IF(squares > 1e-280 AND squares < 1e280, sqrt(squares), {fallback_sql})"
    return F.expr(
        f"aggregate({vector_col}, 0D, (total, x) -> total + x * x, {finish_sql})"
    )
