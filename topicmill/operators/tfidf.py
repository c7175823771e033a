"""Term counts, document frequencies and tf-idf weights, as one row per document and term.

``documents`` has a ``terms`` array column. ``scope_cols`` lists grouping columns, such as the project, within which
frequencies are counted separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numbers import ratio_or_zero
from topicmill.functions.text import bag_of_words
from topicmill.operators.skew import Lookup, with_global_row_number
from topicmill.sources.workspace import materialize_with_metrics


def idf(document_count: Column | int) -> Column:
    """Compute the smoothed inverse document frequency from the ``df`` column."""
    return F.log((document_count + 1) / F.expr("df + 1"))


def term_counts(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct term, with its ``occurrences`` and the document's other columns."""
    return documents.select("*", F.inline(bag_of_words("terms"))).drop("terms")


def term_statistics(counts: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each term's total ``occurrences`` and document frequency, ``df``."""
    return counts.groupBy(*scope_cols, "term").agg(
        F.expr("sum(occurrences) AS occurrences"), F.expr("count(*) AS df")
    )


def count_term_occurrences(documents: DataFrame) -> DataFrame:
    """Count each term's total ``occurrences`` in the corpus."""
    # With a plain explode, Spark would tokenise every text a second time just to filter out the empty ones.
    tokens = documents.selectExpr("explode_outer(terms) AS term").filter(
        "term IS NOT NULL"
    )
    return tokens.groupBy("term").agg(F.expr("count(*) AS occurrences"))


def distinct_terms(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct ``term``. Cheaper than ``term_counts`` when counts are not needed."""
    return documents.withColumn("term", F.explode(F.array_distinct("terms"))).drop(
        "terms"
    )


def document_frequencies(
    documents: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    return (
        distinct_terms(documents)
        .groupBy(*scope_cols, "term")
        .agg(F.expr("count(*) AS df"))
    )


def compute_idf(documents: DataFrame, min_df: int = 1) -> DataFrame:
    """Compute ``df`` and ``idf`` for every term. Terms in fewer than ``min_df`` documents get an idf of 0."""
    document_count = documents.selectExpr("count(*)").scalar()
    weight = F.when(F.expr(f"df >= {min_df}"), idf(document_count)).otherwise(0.0)
    return document_frequencies(documents).withColumn("idf", weight)


def build_idf_lookup(idfs: DataFrame, scope_cols: Sequence[str] = ()) -> Lookup:
    """Build a lookup from a table with ``term`` and ``df``. Frequent terms are broadcast regardless of table size."""
    return Lookup(idfs, [*scope_cols, "term"], popularity="df")


def vocabulary(
    counts: DataFrame, document_count: int, min_df: int = 2, max_df_ratio: float = 0.5
) -> DataFrame:
    """Filter terms by document frequency and assign a zero-based ``term_index`` by descending ``occurrences``."""
    filtered_terms = term_statistics(counts).filter(
        f"df >= {min_df} AND df <= {int(document_count * max_df_ratio)}"
    )
    return with_global_row_number(
        filtered_terms, [F.desc("occurrences"), "term"], "term_index"
    )


def unit_weights(counts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``weight`` = ``occurrences`` x ``idf``, and ``unit_weight``, which is L2-normalised per document."""
    norm = F.expr(
        f"sqrt(sum(weight * weight) OVER (PARTITION BY {', '.join(key_cols)}))"
    )
    weighted = counts.withColumn("weight", F.expr("occurrences * idf"))
    return weighted.withColumn("unit_weight", ratio_or_zero("weight", norm))


def materialize_term_bags(documents: DataFrame) -> tuple[DataFrame, Lookup]:
    """Tokenise once and return the documents, with ``terms`` replaced by a ``bag`` of counts, and an idf lookup."""
    bags, metrics = materialize_with_metrics(
        documents.withColumn("bag", bag_of_words("terms")).drop("terms"),
        rows=F.count("*"),
    )
    frequencies = term_statistics(bags.selectExpr("inline(bag)")).drop("occurrences")
    return bags, build_idf_lookup(frequencies.withColumn("idf", idf(metrics["rows"])))


def compute_l2_norms(
    bags: DataFrame, key_cols: Sequence[str], idf_lookup: Lookup
) -> DataFrame:
    """Compute the L2 norm (``length``) of each document's weights. Shuffles one row per document, not one per term."""
    counts = idf_lookup.join(bags.selectExpr(*key_cols, "inline(bag)"))
    return counts.groupBy(*key_cols).agg(
        F.expr("sqrt(sum(power(occurrences * idf, 2))) AS length")
    )


def compute_tfidf(documents: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute tf-idf weights for every document and term, using document frequencies from the same corpus."""
    bags, idf_lookup = materialize_term_bags(documents)
    counts = bags.join(
        compute_l2_norms(bags, key_cols, idf_lookup), list(key_cols)
    ).select("*", F.inline("bag"))
    weighted = idf_lookup.join(counts.drop("bag")).withColumn(
        "weight", F.expr("occurrences * idf")
    )
    return weighted.withColumn("unit_weight", ratio_or_zero("weight", "length")).drop(
        "length"
    )
