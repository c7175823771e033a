"""Synthetic text, edge-case rows and assertion helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.frames import create_local_df

SYLLABLES = "ba de fi go lu mé na or pi ra st tü va we xo zy".split()

# Column names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = "row key hash bytes slot spans digest node bucket counts copy tokens content original _salt col".split()

# Disable automatic broadcast joins and AQE partition coalescing and skew splitting.
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words with punctuation and line breaks. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(SYLLABLES, k=rng.choice([1, 5])))
    return " ".join(words)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, generate_text(1001, 70)),
    (None, None),
    (4, generate_text(1002, 80)),
    (4, generate_text(1002, 80)),
    (4, generate_text(1003, 60)),
    (0, "word"),
    (-5, "a" * 30_000),
    (6, "ab cd " * 2000),
    (7, "\x00 \U0001f600\u0301 漢字\xa0か\u2028 ▁x <s> <|endoftext|> İß   \r\n" * 9),
    (2**63 - 1, generate_text(1004, 20_000)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {
        tuple(row) for row in df.select(*CONFLICTING_COLUMNS, "`a.b c`").collect()
    } == {("theirs",) * (len(CONFLICTING_COLUMNS) + 1)}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
