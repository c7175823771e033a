"""Code paths for large or skewed inputs return the same results when forced on small inputs."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, group_by_key, settings
from topicmill.operators import similar_pairs, skew, tfidf
from topicmill.plans import features, index, posts, search, text

NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 6,000 rows, half of which have key 0."""
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        yield spark.range(6000).selectExpr(
            "id", "IF(id % 2 = 0, 0, id % 500) AS key", "id * 7 % 11 AS amount"
        )


def max_partition_fraction(df):
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    salted_df = skew.salted_join(skewed, lookup_df, ["key"], "left")
    unsalted_df = skewed.join(lookup_df, "key", "left")
    assert_same_rows(salted_df.collect(), unsalted_df.collect())
    assert (
        max_partition_fraction(salted_df)
        < 0.3
        < 0.5
        <= max_partition_fraction(unsalted_df)
    )


def test_large_lookup_join_broadcasts_only_hot_keys(skewed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    lookup_df = skewed.filter("key < 400").groupBy("key").count()
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], "left", popularity="count")
    assert_same_rows(
        joined_df.collect(), skewed.join(lookup_df, "key", "left").collect()
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_running_aggregates_carry_across_partition_boundaries(skewed):
    expected = []
    for key, rows in group_by_key(
        sorted(skewed.collect()), lambda row: row.key
    ).items():
        sums, maxima = accumulate(row.amount for row in rows), accumulate(
            (row.id * 31 % 997 for row in rows), max
        )
        expected += [
            (row.id, key, total, maximum)
            for row, total, maximum in zip(rows, sums, maxima)
        ]
    rows = skewed.selectExpr("*", "id * 31 % 997 AS peak")
    assert_same_rows(
        skew.running(rows, ["key"], ["id"], sums=["amount"], maxima=["peak"]).collect(),
        expected,
    )


def test_global_row_numbers_are_consecutive_across_partitions(skewed):
    numbered = skew.with_global_row_number(
        skewed, [F.desc("amount"), "id"], "place"
    ).collect()
    assert [
        row.place for row in sorted(numbered, key=lambda row: (-row.amount, row.id))
    ] == list(range(6000))


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    skew.top_n_per_group(skewed, ["key"], ["id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_tfidf_tokenises_once_and_avoids_shuffling_exploded_terms(spark, capsys):
    documents_df = spark.range(50).selectExpr(
        "id", "split(repeat('a b ', id % 3) || id, ' ') AS terms"
    )
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        tfidf.compute_tfidf(documents_df, ["id"]).explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "split" not in plan
    assert plan.index("Generate inline") < plan.index("Exchange hashpartitioning")
