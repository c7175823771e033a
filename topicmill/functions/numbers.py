"""Helpers for floating-point tolerance, score ordering and deterministic pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values below this tolerance are treated as floating-point error; scores are compared at the same precision.
ZERO_TOLERANCE = 1e-9
SCORE_DECIMALS = 9


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero. Never returns negative zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0)) + 0.0


def snap_to_zero(
    value: Column | str, threshold: Column | float = ZERO_TOLERANCE
) -> Column:
    """Return ``value``, or 0 if its absolute value is at most ``threshold``."""
    return F.coalesce(F.when(F.abs(value) <= threshold, 0.0), value)


def quantize_score(score_col: str, decimals: int = SCORE_DECIMALS) -> Column:
    """Return a rounded sort key so that scores differing only by floating-point error tie."""
    return F.expr(f"rint({score_col} * 1e{decimals})")


def score_desc(score_col: str, decimals: int = SCORE_DECIMALS) -> Column:
    return quantize_score(score_col, decimals).desc()


def hash_to_unit_interval(*key_cols: str) -> Column:
    """Hash the key columns to a deterministic pseudo-random value in [0, 1)."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({', '.join(key_cols)}), 11) / power(2, 53)"
    )
