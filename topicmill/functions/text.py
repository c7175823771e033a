"""Lowercasing, tokenisation, stop word removal and per-document term counts."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Languages with a built-in Spark stop word list, keyed by ISO 639-1 code.
STOP_LISTS = {
    "da": "danish",
    "nl": "dutch",
    "en": "english",
    "fi": "finnish",
    "fr": "french",
    "de": "german",
    "hu": "hungarian",
    "it": "italian",
    "no": "norwegian",
    "pt": "portuguese",
    "ru": "russian",
    "es": "spanish",
    "sv": "swedish",
    "tr": "turkish",
}


def lower(text: Column | str) -> Column:
    """Lowercase text using the default Unicode rules. Plain ``F.lower`` would depend on the system locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def coalesce_to_empty_array(tokens: Column | str) -> Column:
    return F.coalesce(tokens, F.expr("CAST(array() AS array<string>)"))


def whitespace_tokenize(text: Column) -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Only trailing empty tokens are dropped. An empty string yields one empty token and null yields an empty array.
    """
    trimmed = F.regexp_replace(lower(text), r"(?<!\s)\s++\z", "")
    return coalesce_to_empty_array(
        F.when(text.rlike(r"\A\z|\S"), F.split(trimmed, r"\s"))
    )


def regex_tokenize(
    text: Column | str, pattern: str = r"\s+", gaps: bool = True, min_length: int = 1
) -> Column:
    """Return lowercase tokens of at least ``min_length`` characters.

    ``pattern`` matches the delimiters if ``gaps`` is true, and the tokens otherwise.
    """
    tokens = (
        F.split(lower(text), pattern)
        if gaps
        else F.regexp_extract_all(lower(text), F.lit(pattern), 0)
    )
    return coalesce_to_empty_array(
        F.filter(tokens, lambda token: F.length(token) >= min_length)
    )


def words(text: Column | str) -> Column:
    """Extract the maximal runs of two or more Unicode letters from the lowercased text."""
    return coalesce_to_empty_array(
        F.regexp_extract_all(lower(text), F.lit(r"\p{L}{2,}"), 0)
    )


def english_terms(text: Column | str) -> Column:
    """Tokenise the text into words and remove English stop words, preserving order."""
    return remove_stop_words(words(text), "en")


@cache
def stop_words(lang: str) -> tuple[str, ...]:
    return tuple(sorted(set(StopWordsRemover.loadDefaultStopWords(STOP_LISTS[lang]))))


def remove_stop_words(
    tokens: Column | str, lang: str, ignore_case: bool = False
) -> Column:
    """Remove the stop words of ``lang``, preserving case, order, duplicates and nulls in the remaining tokens."""
    # A SQL string sends the list to the JVM in one call; Column.isin would make several calls per word.
    stop_words_sql = ", ".join(
        "'" + word.replace("'", r"\'") + "'" for word in stop_words(lang)
    )
    token_sql = (
        "CAST(lower(token COLLATE UNICODE) AS string)" if ignore_case else "token"
    )
    return F.call_function(
        "filter",
        tokens,
        F.expr(f"token -> token IS NULL OR {token_sql} NOT IN ({stop_words_sql})"),
    )


def remove_stop_words_by_language(
    tokens: Column, lang: Column, languages: Iterable[str], ignore_case: bool = False
) -> Column:
    """Remove the stop words of the row's language if it is in ``languages``; otherwise keep all tokens."""
    filtered = (
        F.when(lang == code, remove_stop_words(tokens, code, ignore_case))
        for code in languages
    )
    return F.coalesce(*filtered, tokens)


def bag_of_words(terms: Column | str) -> Column:
    """Count the terms in a null-free array, returning (``term``, ``occurrences``) structs sorted by term.

    Run-length encoding the sorted array avoids a shuffle. The single-element arrays make Spark
    evaluate the sorted terms and the run boundaries only once.
    """
    run_length_sql = """sorted -> transform(
        array(array_compact(transform(sorted, (term, i) -> IF(term <=> get(sorted, i + 1), NULL, i)))),
        ends -> transform(ends, (last, run) -> named_struct(
            'term', sorted[last], 'occurrences', last - coalesce(get(ends, run - 1), -1L))))[0]"""
    return F.get(
        F.call_function(
            "transform", F.array(F.sort_array(terms)), F.expr(run_length_sql)
        ),
        0,
    )
