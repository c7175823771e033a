"""Feature hashing: fixed-width term vectors that need no vocabulary. Buckets match Spark's ``HashingTF``."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.tfidf import count_term_occurrences
from topicmill.sources.workspace import materialize_with_metrics

DEFAULT_WIDTH = 1 << 18


def _apply_hashing_tf(documents: DataFrame, width: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="_counts", numFeatures=width
    ).transform(documents)


def _sparse_vector_to_arrays(
    df: DataFrame, keep_cols: Sequence[str], vector_col: str, values_col: str
) -> DataFrame:
    unwrapped = df.select(*keep_cols, F.unwrap_udt(vector_col).alias("_sparse"))
    return unwrapped.selectExpr(
        *keep_cols, "_sparse.indices AS buckets", f"_sparse.values AS {values_col}"
    )


def hashed_counts(documents: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the ``buckets`` that a document's ``terms`` hash to and the ``occurrences`` in each."""
    return _sparse_vector_to_arrays(
        _apply_hashing_tf(documents, width), documents.columns, "_counts", "occurrences"
    )


def hashed_tfidf(
    documents: DataFrame, keep_cols: Sequence[str], width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Return ``keep_cols`` with the hash ``buckets`` and their L2-normalized TF-IDF ``unit_weights``.

    The fitted IDF model has ``width`` entries regardless of corpus size, and no rows are shuffled.
    """
    counts, metrics = materialize_with_metrics(
        _apply_hashing_tf(documents, width).select(*keep_cols, "_counts"),
        rows=F.expr("count(*)"),
    )
    if metrics["rows"] == 0:
        return _sparse_vector_to_arrays(counts, keep_cols, "_counts", "unit_weights")
    weighted = (
        IDF(inputCol="_counts", outputCol="_weights").fit(counts).transform(counts)
    )
    normalized = Normalizer(inputCol="_weights", outputCol="_unit").transform(weighted)
    return _sparse_vector_to_arrays(normalized, keep_cols, "_unit", "unit_weights")


def with_bucket(terms: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add the hash ``bucket`` of each row's single ``term``."""
    hashed = _apply_hashing_tf(terms.withColumn("terms", F.array("term")), width)
    return _sparse_vector_to_arrays(
        hashed, terms.columns, "_counts", "_ones"
    ).selectExpr(*terms.columns, "buckets[0] AS bucket")


def collision_report(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    """For each width, report the number of distinct terms that collide and their share of all term occurrences."""
    explode_widths_sql = f"explode(array({', '.join(map(str, widths))})) AS width"
    # The bucket at a common multiple of the widths determines the bucket at each width, so terms are hashed once.
    bucket_counts = (
        with_bucket(count_term_occurrences(documents), math.lcm(*widths))
        .selectExpr("bucket", "occurrences", explode_widths_sql)
        .groupBy("width", F.expr("bucket % width"))
        .agg(F.expr("count(*) AS terms"), F.expr("sum(occurrences) AS uses"))
        .select("width", "terms", "uses")
    )
    zero_counts = documents.sparkSession.sql(
        f"SELECT {explode_widths_sql}, 0L AS terms, 0L AS uses"
    )
    return (
        bucket_counts.unionByName(zero_counts)
        .groupBy("width")
        .agg(
            F.expr("sum(terms) AS terms"),
            F.expr("count_if(terms > 0) AS used_buckets"),
            F.expr("sum(IF(terms > 1, terms, 0)) AS colliding_terms"),
            F.expr(
                "try_divide(sum(IF(terms > 1, uses, 0)), sum(uses)) AS colliding_share"
            ),
        )
    )
