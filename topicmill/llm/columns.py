"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NAMESPACE_PREFIX = "boxed_"


def sanitized_text(col_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(col_name, F.lit("")))


def text_bytes(col_name: str = "text") -> Column:
    """Return the raw bytes of the text, treating null as empty."""
    return F.coalesce(col_name, F.lit("")).cast("binary")


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return F.struct(
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id"),
        F.xxhash64("doc_id", "text").alias("tag"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if it is used repeatedly or in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def namespace_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Namespace the input columns to avoid name collisions, then add ``working_cols``."""
    input_cols = (
        F.col(f"`{name.replace('`', '``')}`").alias(namespaced_name(name))
        for name in rows.columns
    )
    return rows.select(
        *input_cols, *(column.alias(name) for name, column in working_cols.items())
    )


def namespaced_name(col_name: str) -> str:
    return _NAMESPACE_PREFIX + col_name.encode().hex()


def restore_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`namespace_columns` and add ``result_cols``, replacing any input columns with the same names."""
    original_names = (
        bytes.fromhex(name.removeprefix(_NAMESPACE_PREFIX)).decode()
        for name in rows.columns
        if name.startswith(_NAMESPACE_PREFIX)
    )
    input_cols = {
        name.lower() if name.lower() in result_cols else name: F.col(
            namespaced_name(name)
        )
        for name in original_names
    }
    return rows.select(
        *(column.alias(name) for name, column in (input_cols | result_cols).items())
    )
