"""Tokenization and term statistics for multilingual free text, without stemming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.text import regex_tokenize, remove_stop_words_by_language
from topicmill.operators import tfidf
from topicmill.operators.frames import collect_list_by_rank
from topicmill.operators.skew import top_n_per_group

LANGUAGES = ("en", "es", "fr", "de")


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``terms``: lowercase, whitespace-delimited tokens without the language's stop words."""
    terms = remove_stop_words_by_language(
        regex_tokenize("text"), F.col("lang"), LANGUAGES
    )
    return documents.select("doc_id", terms.alias("terms"))


def top_terms_by_document_frequency(
    documents: DataFrame, group_col: str, num_terms: int
) -> DataFrame:
    """Return each group's ``top_terms``: the terms with the highest document frequency, joined by spaces."""
    top_terms = top_n_per_group(
        tfidf.document_frequencies(documents, [group_col]),
        [group_col],
        [F.desc("df"), "term"],
        num_terms,
    )
    return top_terms.groupBy(group_col).agg(
        F.array_join(collect_list_by_rank("term"), " ").alias("top_terms")
    )
