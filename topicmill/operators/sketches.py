"""Approximate corpus statistics from fixed-size sketches, which avoid shuffling the full vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.sources.workspace import materialize, materialize_with_metrics

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_vocabulary_sizes(documents: DataFrame, group_col: str) -> DataFrame:
    """Return exact ``occurrences`` and estimated ``distinct_terms`` per ``group_col`` and overall (scope ``all``)."""
    sketches = materialize(
        documents.selectExpr(group_col, "explode_outer(terms) AS term")
        .groupBy(group_col)
        .agg(
            F.expr("count(term) AS occurrences"),
            F.expr(f"hll_sketch_agg(term, {REGISTER_BITS}) AS sketch"),
        )
    )
    overall = sketches.selectExpr(
        "'all'", "''", "coalesce(sum(occurrences), 0)", "hll_union_agg(sketch)"
    )
    combined = sketches.selectExpr(
        f"'{group_col}' AS scope", group_col, "occurrences", "sketch"
    ).union(overall)
    return combined.selectExpr(
        "scope",
        group_col,
        "occurrences",
        "hll_sketch_estimate(sketch) AS distinct_terms",
    )


def find_frequent_terms(documents: DataFrame, support: float) -> DataFrame:
    """Return every term that makes up at least ``support`` of ``total_terms``, and none below half that fraction.

    Each batch only reports terms whose relative frequency in the batch is at least ``support`` / 10. Across all
    batches, an ``estimate`` therefore undercounts by less than that fraction of the total.
    """
    max_error = support / 10

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch["terms"].flatten()
            counts = pa.record_batch(
                pc.value_counts(terms).flatten(), names=["term", "count"]
            )
            yield counts.filter(
                pc.greater_equal(counts["count"], max_error * len(terms))
            )
            yield pa.record_batch([[None], [len(terms)]], schema=counts.schema)

    summaries = documents.select("terms").mapInArrow(
        summarize_batches, "term string, count bigint"
    )
    estimates, metrics = materialize_with_metrics(
        summaries.groupBy("term").agg(F.expr("sum(count) AS estimate")),
        total=F.expr("coalesce(sum(IF(term IS NULL, estimate, 0)), 0)"),
    )
    frequent_terms = estimates.filter(
        F.isnotnull("term")
        & (F.col("estimate") >= (support - max_error) * metrics["total"])
    )
    return frequent_terms.withColumn(
        "total_terms", F.lit(metrics["total"]).cast("long")
    )
