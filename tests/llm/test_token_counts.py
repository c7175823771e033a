import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_rows
from topicmill.llm import queries
from topicmill.llm.token_counts import (
    count_tokens,
    concat_fields_with_sections,
    split_lead_and_body,
)

# Reference tokenizer: the same vocabulary in Hugging Face tokenizers, which reports character offsets natively.
TOKENIZER = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
TOKENIZER.encode_special_tokens = True
TOKENIZER.post_processor = None


def reference_token_counts(text, spans, rule):
    """Return the total token count and a (token count, boundary-crossing token count) pair for each span."""
    offsets = TOKENIZER.encode(text or "").offsets
    counts = []
    anchors = [
        {"first": a, "middle": (a + b - 1) // 2, "last": b - 1}[rule]
        for a, b in offsets
    ]
    for start, stop in spans:
        section_offsets = [
            span for span, anchor in zip(offsets, anchors) if start <= anchor < stop
        ]
        counts.append(
            (
                len(section_offsets),
                sum(a < start or b > stop for a, b in section_offsets),
            )
        )
    return len(offsets), counts


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_arbitrary_sections_match_reference_on_edge_cases(spark, rule):
    sections = F.expr(
        "array(('b', 3, 7), ('a', NULL, 3), ('empty', 5, 5), ('reversed', 9, 2), ('rest', 6, NULL))"
    )
    rows = collect_rows(count_tokens(documents(spark, EDGE_CASE_DOCS), sections, rule))
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        actual = row.n_tokens, [
            (section["n_tokens"], section["n_crossing"]) for section in row.sections
        ]
        assert actual == reference_token_counts(
            row.text, [(3, 7), (0, 3), (5, 5), (9, 9), (6, 10**9)], rule
        )


def test_token_crossing_field_boundary_is_counted_once(spark):
    df = with_conflicting_columns(
        spark.sql("SELECT 'Hello' AS title, string(NULL) AS note, 'world' AS body")
    )
    text, sections = concat_fields_with_sections(["title", "note", "body"], " ")
    counts_df = count_tokens(df.withColumn("text", text), sections)
    assert [tuple(section) for section in counts_df.first().sections] == [
        ("title", 0, 6, 2, 0),
        ("note", 6, 7, 0, 0),
        ("body", 7, 12, 1, 1),
    ]
    assert_conflicting_columns_preserved(counts_df)


def test_handles_long_whitespace_null_sections_and_empty_input(spark):
    whitespace_df = spark.sql("SELECT repeat(' ', 1200000) || 'x' AS text")
    assert tuple(count_tokens(whitespace_df, F.lit(None)).drop("text").first()) == (
        1_200_000,
        [],
    )
    assert count_tokens(documents(spark, []), split_lead_and_body()).collect() == []


def test_query_matches_reference_on_generated_documents(generated):
    rows_by_id = {
        row.doc_id: row for row in generated.run(queries.section_token_counts)
    }
    for doc in generated.table("documents"):
        row = rows_by_id[doc.doc_id]
        total, (lead, body) = reference_token_counts(
            doc.text, [(0, row.lead_chars), (row.lead_chars, len(doc.text))], "middle"
        )
        assert row[1:] == (total, row.lead_chars, lead[0], body[0], lead[1] + body[1])
        assert (
            row.lead_tokens + row.body_tokens == total
            and "\n" not in doc.text[: row.lead_chars].rstrip()
        )
