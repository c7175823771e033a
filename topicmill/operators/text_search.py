"""Ranking documents and terms by tf-idf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numbers import score_desc
from topicmill.functions.times import DAY_MICROS
from topicmill.operators import tfidf
from topicmill.operators.skew import lookup_join, top_n_per_group


def search(
    documents: DataFrame, key_col: str, queries: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` documents by positive ``cosine`` for each query (``search_id``, ``terms``).

    Queries are weighted by the corpus idf; out-of-vocabulary terms are ignored.
    """
    bags, idf_lookup = tfidf.materialize_term_bags(documents.select(key_col, "terms"))
    query_weights = tfidf.unit_weights(
        idf_lookup.join(tfidf.term_counts(queries)).filter("idf > 0"), ["search_id"]
    )
    query_factors = query_weights.selectExpr(
        "search_id", "term", "unit_weight * idf AS factor"
    )
    cosines = (
        lookup_join(bags.selectExpr(key_col, "inline(bag)"), query_factors, ["term"])
        .groupBy("search_id", key_col)
        .agg(F.expr("sum(occurrences * factor) AS dot"))
        .join(tfidf.compute_l2_norms(bags, [key_col], idf_lookup), key_col)
        .selectExpr("search_id", key_col, "dot / length AS cosine")
    )
    return top_n_per_group(
        cosines, ["search_id"], [score_desc("cosine"), key_col], count
    )


def find_trending_terms(posts: DataFrame, fade_days: float, count: int) -> DataFrame:
    """Return each folder's top terms by ``score``: idf times the sum of exp(-age / ``fade_days``) over its posts.

    Age is measured relative to the latest post in the whole table.
    """
    post_count, latest_micros = posts.selectExpr(
        "count(*)", "coalesce(unix_micros(max(modified_at)), 0)"
    ).first()
    freshness = f"exp((unix_micros(modified_at) - {latest_micros}L) / {DAY_MICROS} / {fade_days}D) AS freshness"
    scores = (
        tfidf.distinct_terms(posts.selectExpr("folder", "terms", freshness))
        .groupBy("folder", "term")
        .agg(F.expr("sum(freshness) AS freshness"), F.expr("count(*) AS posts"))
        .withColumn("df", F.expr("sum(posts) OVER (PARTITION BY term)"))
        .withColumn("score", F.col("freshness") * tfidf.idf(post_count))
    )
    return top_n_per_group(
        scores, ["folder"], [score_desc("score", decimals=6), "term"], count
    )
