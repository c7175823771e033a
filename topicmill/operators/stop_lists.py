"""Filter token arrays against a stop word table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import lower, coalesce_to_empty_array
from topicmill.operators.skew import lookup_join


def remove_listed(
    df: DataFrame, key: str, tokens_col: str, stop_words: DataFrame
) -> DataFrame:
    """Add the ``filtered`` tokens without stop words, and the ``removed_builtin`` and ``removed_added`` counts.

    ``stop_words`` must have distinct (``word``, ``added``) rows. Only the positions of removed tokens are
    aggregated; the remaining tokens are read from the original array.
    """
    token_positions = df.select(key, F.posexplode(tokens_col)).select(
        key, "pos", lower("col").alias("word")
    )
    removed = (
        lookup_join(token_positions, stop_words, ["word"])
        .groupBy(key)
        .agg(
            F.expr("collect_list(pos) AS places"),
            F.expr("count_if(NOT added) AS removed_builtin"),
            F.expr("count_if(added) AS removed_added"),
        )
    )
    remaining = F.expr(
        f"transform(array_except(sequence(0, size({tokens_col}) - 1), places), place -> {tokens_col}[place])"
    )
    count_cols = ["removed_builtin", "removed_added"]
    filtered = coalesce_to_empty_array(F.coalesce(remaining, tokens_col)).alias(
        "filtered"
    )
    return (
        df.join(removed, key, "left")
        .select(*df.columns, filtered, *count_cols)
        .fillna(0, count_cols)
    )
