from __future__ import annotations

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    NO_AQE_OR_BROADCAST_CONF,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings
from topicmill.llm import queries, queries_sql, repeated_windows
from topicmill.operators import skew


def assert_matches_reference(docs, window):
    """Compare results with a reference that scans documents in order and tracks every window seen."""
    result_df = repeated_windows.find_repeated_windows(docs, window)
    rows = collect_rows(
        result_df.withColumn(
            "place", F.expr(f"array(coalesce(doc_id, {2**63 - 1}), xxhash64(text))")
        )
    )
    assert len(rows) == docs.count()
    seen = set()
    for _, duplicates in groupby(
        sorted(rows, key=lambda row: row.place), key=lambda row: row.place
    ):
        duplicates = list(duplicates)
        words = (duplicates[0].text or "").encode().split()
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        starts = sorted(i for i in removed if i - 1 not in removed)
        stops = sorted({i + 1 for i in removed} - removed)
        expected_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        for row in duplicates:
            assert (row.n_words, row.n_removed, row.kept_text) == (
                len(words),
                len(removed),
                expected_text,
            )
            assert [
                tuple(interval.values()) for interval in row.removed_intervals
            ] == list(zip(starts, stops))


def test_query_matches_sql(generated):
    actual = generated.run(queries.repeated_word_runs)
    assert_same_rows(actual, generated.sql(queries_sql.REPEATED_WORD_RUNS_SQL))
    assert 0 < sum(row.n_removed > 0 for row in actual) < len(actual) / 2


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**64, 50, np.uint64)
    base = 2**63 + 12345
    expected = [
        sum(int(x) * base**k for k, x in enumerate(values[i : i + 7])) % 2**64
        for i in range(44)
    ]
    assert repeated_windows.rolling_hashes(values, 7, base).tolist() == expected
    assert repeated_windows.rolling_hashes(values[:6], 7, base).tolist() == []


def test_edge_cases_match_reference(spark):
    passage = generate_text(1, 45)
    matching_rows = [
        (9, f"{passage} end"),
        (8, f"start\t{passage}"),
        (8, f"{passage}\r\nmore"),
        (None, passage),
    ]
    non_matching_rows = [(10, " ".join(passage.split()[:19])), (11, passage.upper())]
    assert_matches_reference(
        documents(spark, EDGE_CASE_DOCS + matching_rows + non_matching_rows), 20
    )


@pytest.mark.parametrize(("window", "chunk_bytes"), [(1, 300), (6, 1), (6, 2000)])
def test_results_are_independent_of_chunking_bucketing_and_join_strategy(
    spark, monkeypatch, window, chunk_bytes
):
    monkeypatch.setattr(repeated_windows, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    rng = random.Random(window)
    rows = [
        (rng.randint(-50, 200), " ".join(rng.choices("abcd", k=rng.randint(0, 50))))
        for _ in range(150)
    ]
    assert_matches_reference(documents(spark, rows + rows[:20]), window)


def test_ids_and_start_offsets_are_not_truncated(spark):
    ids = [-(2**63), -257, -256, -129, -1, 127, 128, 255, 256, 2**40 + 200, 2**63 - 2]
    rows = [
        (doc_id, f"{generate_text(10 + n, 115 + 30 * n)} {generate_text(4, 40)}")
        for n, doc_id in enumerate(ids)
    ]
    assert_matches_reference(documents(spark, rows), 20)


def test_common_passage_is_shuffled_once_per_chunk(spark):
    texts_df = documents(spark, [(n, generate_text(2, 120)) for n in range(500)], 2)
    texts_df = texts_df.selectExpr("doc_id AS id", "0L AS tie", "binary(text) AS bytes")
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        duplicates_df = repeated_windows._find_duplicate_windows(texts_df, 20, 8)
        partition_sizes = [
            row["count"]
            for row in duplicates_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            duplicates_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 2
        )
    assert (
        sum(partition_sizes) == 498 + 101
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_removal_preserves_first_occurrence_and_texts_without_repeats(spark):
    passage = generate_text(3, 30)
    docs = documents(
        spark,
        [(1, passage), (2, passage), (3, f"a\n{passage}\nb"), (4, None), (5, " ")],
    )
    deduplicated_df = repeated_windows.remove_repeated_windows(
        docs.withColumn("n_removed", F.lit("theirs"))
    )
    assert_same_rows(
        collect_rows(deduplicated_df),
        [
            (n, text, "theirs")
            for n, text in [(1, passage), (3, "a b"), (4, None), (5, " ")]
        ],
    )


def test_handles_conflicting_columns_and_empty_input(spark):
    conflicting_columns = {
        name: F.lit("theirs")
        for name in ("id", "tie", "intervals", "cut", "n_words", "Kept_Text")
    }
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS[:8])).withColumns(
        conflicting_columns
    )
    result_df = repeated_windows.find_repeated_windows(docs)
    assert_conflicting_columns_preserved(result_df)
    assert result_df.filter("doc_id = 1").select(*conflicting_columns).first() == (
        "theirs",
    ) * 4 + (0, "")
    assert repeated_windows.find_repeated_windows(documents(spark, [])).collect() == []
