"""Jobs for stop word removal and stemming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.stemming import STEMMERS, stem_words
from topicmill.functions.text import (
    lower,
    coalesce_to_empty_array,
    remove_stop_words,
    stop_words,
)
from topicmill.operators import tfidf
from topicmill.operators.frames import create_local_df, with_missing_columns
from topicmill.operators.papers import preprocess_papers, stem_vocabulary
from topicmill.operators.posts import extract_post_terms
from topicmill.operators.stop_lists import remove_listed
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import (
    PAPERS,
    POST_FILES,
    STOP_WORDS,
    TOKEN_ROWS,
    WORD_LISTS,
)
from topicmill.sources.workspace import materialize_with_metrics


def filter_stop_words(
    spark: SparkSession, token_rows: str, output: str, lang: str = "en"
) -> DataFrame:
    """Remove the stop words of ``lang`` from each token list.

    Publishes ``sentences``: the input columns plus ``filtered``, which is empty when the token list is null.
    """
    filtered_tokens = coalesce_to_empty_array(
        remove_stop_words("raw_tokens", lang, ignore_case=True)
    )
    sentences_df = TOKEN_ROWS.read(spark, token_rows).withColumn(
        "filtered", filtered_tokens
    )
    return SnapshotTable(spark, f"{output}/sentences").publish(sentences_df)


def extend_stop_list(
    spark: SparkSession,
    posts: str,
    token_rows: str,
    output: str,
    stop_list: str = "",
    one_in: int = 1000,
) -> DataFrame:
    """Extend a stop list with high-frequency terms from the posts, then use it to filter token lists.

    A term is added if it accounts for at least ``1 / one_in`` of all term occurrences. ``stop_list`` optionally names
    a table with a ``word`` column to use instead of the built-in English list. Publishes ``stop_list``, where
    ``added`` flags the new words, and then ``sentences`` as in :func:`filter_with_stop_list`.
    """
    if stop_list:
        base_words_df = STOP_WORDS.read(spark, stop_list).select(
            lower("word").alias("word")
        )
    else:
        base_words_df = create_local_df(spark, zip(stop_words("en")), "word string")
    counts_df = tfidf.count_term_occurrences(
        extract_post_terms(POST_FILES.read(spark, posts, spread=True))
    )
    counts_df, metrics = materialize_with_metrics(
        counts_df, all_terms=F.expr("nvl(sum(occurrences), 0)")
    )
    frequent_df = counts_df.filter(
        F.col("occurrences") * one_in >= metrics["all_terms"]
    ).selectExpr("term", "true")
    stop_words_df = base_words_df.selectExpr("word", "false AS added").union(
        frequent_df
    )
    stop_words_df = stop_words_df.groupBy("word").agg(F.expr("min(added) AS added"))
    SnapshotTable(spark, f"{output}/stop_list").publish(stop_words_df)
    return filter_with_stop_list(spark, token_rows, f"{output}/stop_list", output)


def filter_with_stop_list(
    spark: SparkSession, token_rows: str, stop_list: str, output: str
) -> DataFrame:
    """Remove tokens that match a ``word`` in the stop list, ignoring case. Null and empty tokens are always kept.

    Publishes ``sentences``: the input columns, ``filtered``, and the number of removed tokens that matched words
    flagged as ``added`` (``removed_added``) or any other stop word (``removed_builtin``).
    """
    raw_df = with_missing_columns(
        STOP_WORDS.read(spark, stop_list, "keep"), {"added": "boolean"}
    )
    stop_words_df = (
        raw_df.filter("word != ''")
        .groupBy(lower("word").alias("word"))
        .agg(F.expr("min(added IS TRUE) AS added"))
    )
    filtered_df = remove_listed(
        TOKEN_ROWS.read(spark, token_rows), "sentence_id", "raw_tokens", stop_words_df
    )
    return SnapshotTable(spark, f"{output}/sentences").publish(filtered_df)


def stem_word_lists(spark: SparkSession, word_lists: str, output: str) -> DataFrame:
    """Stem Spanish and English word lists, preserving word order.

    Publishes ``word_lists``: the input columns, ``stems`` and ``stemmed``. Lists in other languages
    pass through unchanged, including their case.
    """
    lang = F.col("lang")
    df = WORD_LISTS.read(spark, word_lists, spread=True).withColumn(
        "stemmed", lang.isin(*STEMMERS).eqNullSafe(True)
    )
    normalized = F.when(
        F.col("stemmed"), F.transform("words", lambda word: lower(word))
    ).otherwise(F.col("words"))
    return SnapshotTable(spark, f"{output}/word_lists").publish(
        df.withColumn("stems", stem_words(normalized, lang))
    )


def build_stem_vocabulary(spark: SparkSession, papers: str, output: str) -> DataFrame:
    """Map every word in the paper index to its stem. Publishes ``stems``."""
    return SnapshotTable(spark, f"{output}/stems").publish(
        stem_vocabulary(PAPERS.read(spark, papers, spread=True))
    )


def prepare_papers(spark: SparkSession, papers: str, output: str) -> DataFrame:
    """Tokenise each paper, remove its language's stop words and stem the remaining tokens. Publishes ``tokens``."""
    return SnapshotTable(spark, f"{output}/tokens").publish(
        preprocess_papers(PAPERS.read(spark, papers, spread=True))
    )
