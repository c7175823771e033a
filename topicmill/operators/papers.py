"""Language-aware text preprocessing for the indexed papers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.stemming import STEMMERS, stem_words
from topicmill.functions.text import bag_of_words, remove_stop_words_by_language, words
from topicmill.operators import tfidf
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.operators.skew import lookup_join
from topicmill.sources.workspace import materialize

PAPER_KEY = ["project_id", "doc_id"]


def content_stems(tokens: Column) -> Column:
    """Remove stop words from lowercase tokens and stem the rest, where ``lang`` is English or Spanish."""
    lang = F.col("lang")
    return stem_words(remove_stop_words_by_language(tokens, lang, STEMMERS), lang)


def preprocess_papers(papers: DataFrame) -> DataFrame:
    """Return each paper's ``token_count`` and its ``stems`` in text order."""
    stemmed = with_pushdown_barrier(papers, "tokens", words("body")).withColumn(
        "stems", content_stems(F.col("tokens"))
    )
    return stemmed.selectExpr(
        *PAPER_KEY, "bigint(size(tokens)) AS token_count", "stems"
    )


def project_weights(papers: DataFrame) -> DataFrame:
    """Compute the positive TF-IDF weights of each paper's stems, using per-project document frequencies.

    Papers with a zero vector produce no rows. The stored ``cluster_no`` is passed through.
    """
    bags = materialize(
        papers.select(
            *PAPER_KEY,
            "cluster_no",
            bag_of_words(content_stems(words("body"))).alias("bag"),
        )
    )
    term_stats = tfidf.term_statistics(
        bags.selectExpr("project_id", "inline(bag)"), ["project_id"]
    )
    # Most stems occur in only one paper of their project; excluding them keeps the lookup table small.
    idf_lookup = tfidf.build_idf_lookup(
        term_stats.filter("df > 1").drop("occurrences"), ["project_id"]
    )
    project_sizes = bags.groupBy("project_id").agg(F.expr("count(*) AS project_size"))
    with_sizes = lookup_join(
        bags, project_sizes, ["project_id"], popularity="project_size"
    )
    counts = idf_lookup.join(
        with_sizes.selectExpr(*PAPER_KEY, "cluster_no", "project_size", "inline(bag)"),
        "left",
    ).fillna(1, "df")
    positive_idf_terms = counts.filter("df < project_size").withColumn(
        "idf", tfidf.idf(F.col("project_size"))
    )
    return tfidf.unit_weights(positive_idf_terms, PAPER_KEY)


def _stem_term(lang_col: str) -> Column:
    return F.get(stem_words(F.array("term"), F.col(lang_col)), 0)


def stem_vocabulary(papers: DataFrame) -> DataFrame:
    """Return each language's distinct words and their stems. Languages without a stemmer are grouped as ``other``."""
    lang_group = F.when(F.col("lang").isin(*STEMMERS), F.col("lang")).otherwise("other")
    return (
        papers.select(
            lang_group.alias("lang_group"), F.explode(words("body")).alias("term")
        )
        .groupBy("lang_group", "term")
        .agg(F.expr("count(*) AS occurrences"))
        .withColumns(
            {
                "stem": _stem_term("lang_group"),
                "stemmed": F.expr("lang_group != 'other'"),
            }
        )
        .select("lang_group", "term", "stem", "stemmed", "occurrences")
    )


def stem_conflation(papers: DataFrame) -> DataFrame:
    """Count word forms, occurrences and papers per language and stem, and find the most frequent form."""
    lang = F.col("lang")
    # Flag each stem's first occurrence in a paper, so papers can be counted without shuffling their IDs.
    occurrences_sql = """inline(transform(pairs, (pair, i) -> named_struct(
        'stem', pair.stem, 'term', pair.term, 'is_first', NOT pair.stem <=> get(pairs, i - 1).stem)))"""
    return (
        with_pushdown_barrier(
            papers.filter(lang.isin(*STEMMERS)),
            "term",
            remove_stop_words_by_language(words("body"), lang, STEMMERS),
        )
        .withColumn("stem", stem_words(F.col("term"), lang))
        .withColumn("pairs", F.sort_array(F.arrays_zip("stem", "term")))
        .selectExpr("lang", occurrences_sql)
        .groupBy("lang", "stem", "term")
        .agg(F.expr("count(*) AS uses"), F.expr("count_if(is_first) AS papers"))
        .groupBy("lang", "stem")
        .agg(
            F.expr("count(*) AS forms"),
            F.expr("sum(uses) AS occurrences"),
            F.expr("sum(papers) AS paper_count"),
            F.expr("min(struct(-uses, term)).term AS top_form"),
        )
    )
