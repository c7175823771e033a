"""UTC date and time helpers that are independent of the session time zone. Arguments are column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3600 * 1_000_000
DAY_MICROS = 24 * HOUR_MICROS


def _truncated_micros(timestamp_col: str, unit_micros: int) -> str:
    return f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {unit_micros}))"


def utc_hour(timestamp_col: str) -> Column:
    return F.expr(f"timestamp_micros({_truncated_micros(timestamp_col, HOUR_MICROS)})")


def utc_date(timestamp_col: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({_truncated_micros(timestamp_col, DAY_MICROS)} DIV {DAY_MICROS}))"
    )


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    day = utc_date(timestamp_col)
    return F.date_sub(day, F.weekday(day))
