from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCS, with_conflicting_columns
from tests.support import assert_same_rows, group_by_key, collect_rows
from topicmill.llm import queries, queries_sql, source_divergence
from topicmill.operators import skew
from topicmill.operators.frames import create_local_df

SCHEMA = "lang string, source string, text string"


def reference_audit(rows, min_documents, top_terms, smoothing=2):
    def tokenize(text):
        return [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]

    def compute_distribution(docs, vocabulary):
        term_counts = Counter(term for doc in docs for term in tokenize(doc[2]))
        smoothed_total = sum(term_counts[term] + smoothing for term in vocabulary)
        return term_counts, {
            term: 1 + 10**9 * (term_counts[term] + smoothing) // smoothed_total
            for term in vocabulary
        }

    def compute_term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    def rank_by_value(values):
        items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(items, 1)]

    for lang, docs in group_by_key(rows, lambda row: row[0] or "").items():
        doc_frequencies = Counter(
            term for doc in docs for term in set(tokenize(doc[2]))
        )
        vocabulary = [
            term for term, count in doc_frequencies.items() if count >= min_documents
        ]
        _, q = compute_distribution(docs, vocabulary)
        sources = {
            name: compute_distribution(source_docs, vocabulary)
            for name, source_docs in group_by_key(
                docs, lambda row: row[1] or ""
            ).items()
        }
        for source, (term_counts, p) in sources.items():
            pair_divergences = {
                other: sum(compute_term_divergences(p, sources[other][1]).values())
                for other in sources.keys() - {source}
            }
            overrepresented = {
                term: value
                for term, value in compute_term_divergences(p, q).items()
                if term_counts[term] and p[term] > q[term]
            }
            yield from (
                (lang, source, "pair", *row) for row in rank_by_value(pair_divergences)
            )
            yield from (
                (lang, source, "term", *row)
                for row in rank_by_value(overrepresented)[:top_terms]
            )


def make_edge_case_rows():
    rng = random.Random(0)
    words = [
        "Ab",
        "aB",
        "É",
        "é",
        "İ",
        "￮",
        "\U0001f600",
        "z",
        "x1y",
        "q_r",
        "k\xa0k",
        *"cdefghij",
    ]
    langs = ["en", "", None]
    sources = ["hot"] * 4 + ["b", "￮", "\U0001f600", "", None]
    rows = [
        (rng.choice(langs), rng.choice(sources), " ".join(rng.choices(words, k=6)))
        for _ in range(120)
    ]
    tied_rows = [("tied", "one", " ".join(words))] * 3 + [
        ("tied", "two", "other " * 90)
    ] * 3
    no_vocab_rows = [
        ("en", "silent", None),
        ("none", "a", "123"),
        ("none", "b", "once"),
        ("alone", "a", "z " * 9),
    ]
    return (
        rows
        + rows[:9]
        + tied_rows
        + no_vocab_rows
        + [("en", f"s{n % 3}", text) for n, (_, text) in enumerate(EDGE_CASE_DOCS)]
    )


def test_query_matches_sql(generated):
    actual = generated.run(queries.source_divergences)
    assert_same_rows(actual, generated.sql(queries_sql.SOURCE_DIVERGENCES_SQL))
    assert {row.part for row in actual} == {"pair", "term"}


@pytest.mark.parametrize("as_if_large", [False, True])
def test_edge_cases_and_ties_match_reference(spark, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(source_divergence, "CHUNK_BYTES", 200)
        monkeypatch.setattr(source_divergence, "TILE_SOURCES", 2)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    conflicting_columns = {
        name: F.lit("theirs")
        for name in ("term", "uses", "part", "item", "value", "rank")
    }
    docs = with_conflicting_columns(
        create_local_df(spark, make_edge_case_rows(), SCHEMA).repartition(3)
    ).withColumns(conflicting_columns)
    assert_same_rows(
        collect_rows(source_divergence.audit_source_divergence(docs, 3, 4)),
        reference_audit(make_edge_case_rows(), 3, 4),
    )


def test_merges_cells_with_equal_divergence_before_ranking_terms(spark):
    key_schema = "lang string, source string, uses long, lang_uses long"
    cells = [
        ("", "", 1, 1, 1, 9, 1),
        ("", "", 2, 2, 2, 3, 1),
        ("", "", 3, 3, 2, 5, 2),
        ("", "", 4, 4, 1, 2, 1),
    ]
    terms = [
        ("", "", n, n, term)
        for n, term in [(1, "z"), (2, "b"), (2, "d"), (3, "c"), (3, "e"), (4, "a")]
    ]
    cells = create_local_df(spark, cells, f"{key_schema}, terms long, p long, q long")
    top_terms_df = source_divergence._find_overrepresented_terms(
        create_local_df(spark, terms, f"{key_schema}, term string"), cells, 4
    )
    assert sorted((row.rank, row.item) for row in top_terms_df.collect()) == list(
        enumerate("zbcd", 1)
    )


def test_smoothed_share_avoids_64_bit_overflow(spark):
    count = 7 * 10**13 + 1
    smoothed_total = 9 * 10**15 + 7
    share = (
        spark.range(1)
        .select(source_divergence._smoothed_share(f"{count}L", f"{smoothed_total}L", 2))
        .first()[0]
    )
    assert share == 1 + 10**9 * (count + 2) // smoothed_total


def test_handles_empty_input(spark):
    assert (
        source_divergence.audit_source_divergence(
            create_local_df(spark, [], SCHEMA)
        ).collect()
        == []
    )
