"""Queries for tokenization, stop word removal and stemming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions import text
from topicmill.jobs import text as jobs
from topicmill.operators import papers
from topicmill.operators.frames import create_local_df
from topicmill.operators.papers import PAPER_KEY
from topicmill.sources.tables import (
    DOCUMENTS,
    PAPERS,
    POST_FILES,
    TOKEN_ROWS,
    WORD_LISTS,
)
from topicmill.sources.workspace import new_temp_location


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each paper's body on every whitespace character, keeping empty tokens."""
    tokens = F.posexplode(text.whitespace_tokenize(F.col("body")))
    return PAPERS.load(spark, data_dir, spread=True).select(
        *PAPER_KEY, tokens.alias("pos", "token")
    )


def pattern_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document in three modes: whitespace-delimited, ASCII words and letter sequences."""
    modes = {
        "gaps": text.regex_tokenize("text"),
        "ascii_words": text.regex_tokenize("text", r"\w+", gaps=False, min_length=2),
        "letters": text.words("text"),
    }
    stacked_modes = F.stack(
        F.lit(len(modes)),
        *(column for mode, tokens in modes.items() for column in (F.lit(mode), tokens)),
    )
    return (
        DOCUMENTS.load(spark, data_dir, spread=True)
        .select("doc_id", stacked_modes.alias("mode", "tokens"))
        .selectExpr(
            "doc_id",
            "mode",
            "bigint(size(tokens)) AS token_count",
            "bigint(size(array_distinct(tokens))) AS distinct_tokens",
            "array_join(tokens, ' ') AS joined_tokens",
        )
    )


def stopword_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's tokens after removing English stop words, or one row at position -1 if none remain."""
    sentences = jobs.filter_stop_words(
        spark, TOKEN_ROWS.location(data_dir), new_temp_location(spark, "stop-words")
    )
    tokens = sentences.selectExpr(
        "sentence_id", "label", "posexplode_outer(filtered) AS (pos, token)"
    )
    return tokens.selectExpr(
        "sentence_id", "coalesce(pos, -1) AS pos", "label", "token"
    )


def custom_stop_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each sentence using the English stop list extended with the posts' most frequent terms."""
    input_paths = POST_FILES.location(data_dir), TOKEN_ROWS.location(data_dir)
    token_exprs = (
        "bigint(size(filtered)) AS kept_count",
        "array_join(filtered, ' ') AS kept_tokens",
    )
    sentences = jobs.extend_stop_list(
        spark, *input_paths, new_temp_location(spark, "stop-words")
    )
    return sentences.selectExpr(
        "sentence_id", "label", "removed_builtin", "removed_added", *token_exprs
    )


def stopword_share_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of tokens removed by each language's stop list.

    Languages without a stop list are grouped under ``other``.
    """
    stop_word_rows = [
        (lang, word, True) for lang in text.STOP_LISTS for word in text.stop_words(lang)
    ]
    stop_lists = F.broadcast(
        create_local_df(
            spark, stop_word_rows, "lang_group string, token string, is_listed boolean"
        )
    )
    lang = F.col("lang")
    return (
        TOKEN_ROWS.load(spark, data_dir)
        .withColumn(
            "lang_group", F.when(lang.isin(*text.STOP_LISTS), lang).otherwise("other")
        )
        .selectExpr("lang_group", "posexplode_outer(raw_tokens) AS (pos, token)")
        .withColumn("token", text.lower("token"))
        .join(stop_lists, ["lang_group", "token"], "left")
        .groupBy("lang_group")
        .agg(
            F.expr("count_if(pos IS NULL OR pos = 0) AS sentences"),
            F.expr("count(pos) AS tokens"),
            F.expr("count(is_listed) AS removed"),
        )
        .withColumn("removed_share", F.try_divide("removed", "tokens"))
    )


def stem_word_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word in each list, with its stem."""
    stemmed_lists = jobs.stem_word_lists(
        spark, WORD_LISTS.location(data_dir), new_temp_location(spark, "word-lists")
    )
    words = stemmed_lists.selectExpr("*", "posexplode(words) AS (pos, word)")
    return words.selectExpr("list_id", "pos", "word", "stems[pos] AS stem", "stemmed")


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the word-to-stem mapping for all words in the index."""
    return jobs.build_stem_vocabulary(
        spark, PAPERS.location(data_dir), new_temp_location(spark, "stem-vocabulary")
    )


def stem_conflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group word forms by stem and choose a readable display form for each stem."""
    return papers.stem_conflation(PAPERS.load(spark, data_dir, spread=True))


def paper_text_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's stems in text order, with token counts before and after stop word removal."""
    prepared_papers = jobs.prepare_papers(
        spark, PAPERS.location(data_dir), new_temp_location(spark, "prepared-papers")
    )
    stem_exprs = "bigint(size(stems)) AS stem_count", "array_join(stems, ' ') AS stems"
    return prepared_papers.selectExpr(*PAPER_KEY, "token_count", *stem_exprs)
