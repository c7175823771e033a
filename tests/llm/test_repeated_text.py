import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from topicmill.llm import queries, repeated_text
from topicmill.llm.suffix_order import PrefixFreeParser


def reference_remove_repeats(rows, min_length):
    """Yield the document ID, removed spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + min_length]
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.item)
            if is_repeat
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        yield doc_id, spans, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()


def assert_matches_reference(spark, rows, min_length):
    result_df = repeated_text.find_repeats(documents(spark, rows), min_length).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    assert_same_rows(
        collect_rows(result_df), reference_remove_repeats(rows, min_length)
    )


@given(
    st.lists(st.sampled_from([b"\0", b"a", b"ab", b"abc" * 9, b"\xff"]), max_size=120),
    st.integers(9, 40),
)
def test_every_min_length_substring_contains_a_trigger(fragments, min_length):
    data = b"".join(fragments)
    parser = PrefixFreeParser(min_length)
    _, starts = parser.triggers(data, np.array([0, len(data)]))
    for position in range(len(data) - min_length + 1):
        assert np.any(
            (position <= starts)
            & (starts + parser.trigger_length <= position + min_length)
        )


def test_edge_cases_and_threshold_length_repeats_match_reference(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        *EDGE_CASE_DOCS,
        *[(10, f"<{passage[:199]}>"), (11, f"[{passage[:199]}]")],
        *[(12, f"<{passage[200:400]}>"), (13, passage[200:400])],
        (14, f"{passage[400:650]} twice in one text {passage[400:650]}"),
        *[(15, passage[700:850]), (16, passage[850:1000]), (17, passage[700:1000])],
        *[(18, "b" * 200), (19, "c" * 201)],
        *[(20 + n, edited(generate_text(2, 400), n, 6)) for n in range(8)],
    ]
    assert_matches_reference(spark, rows, 200)


@pytest.mark.parametrize("plan", ["sorted", "crowded", "salted"])
def test_dense_repeats_match_reference_for_every_plan(spark, monkeypatch, plan):
    if plan != "sorted":
        monkeypatch.setattr(repeated_text, "BUCKET_PHRASES", 3)
        monkeypatch.setattr(repeated_text, "PARSE_CHUNK_BYTES", 2000)
    if plan == "salted":
        monkeypatch.setattr(repeated_text, "SCOUTED_SHARE", 0.5)
        monkeypatch.setattr(repeated_text, "HOT_FROM_SCOUTED", 2)
    rng = random.Random(0)
    fragments = ["a", "b", "\0", "ab" * 4, "é", "abba" * 3]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(120)))) for n in range(90)
    ]
    assert_matches_reference(spark, rows + rows[:3], 31)


def test_passage_with_many_contexts_is_compared_across_ranges(spark, monkeypatch):
    def random_context():
        return "".join(rng.choices("abé", k=7))

    monkeypatch.setattr(repeated_text, "BUCKET_PHRASES", 16)
    rng = random.Random(1)
    passage = generate_text(5, 200).encode("ascii", "ignore").decode()
    rows = [
        (n, random_context() + passage[:length] + random_context())
        for n, length in enumerate([190, 195, 400] * 300)
    ]
    assert_matches_reference(spark, rows, 200)


def test_range_emits_each_boundary_suffix_once():
    parser = PrefixFreeParser(20)
    trigger = b"t" * parser.trigger_length
    right_contexts = [b"aaaaaa", b"aaaaab", b"bbbbbb", b"cccccc"]
    excerpts = [b"lll" + trigger + context for context in right_contexts]
    substrings = [
        excerpts[row][offset : offset + 20]
        for row, offset in zip(*parser.border_suffixes(excerpts, np.full(4, 3)))
    ]
    assert sorted(substrings) == sorted(
        excerpts[row][offset : offset + 20] for row in (0, 3) for offset in range(4)
    )


def test_removal_preserves_valid_utf8_and_other_columns(spark):
    passage = generate_text(3, 60)
    # The characters before the passage share their last UTF-8 byte and those after it share their first, so the repeat starts and ends mid-character.
    rows = [
        (1, f"oneé{passage}é1"),
        (2, f"twoĩ{passage}è2"),
        (3, f" {passage}\n"),
        (4, None),
        (5, " "),
        (6, generate_text(4, 60)),
    ]
    result_df = repeated_text.remove_repeats(
        with_conflicting_columns(documents(spark, rows))
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "one1",
        2: "two2",
        4: None,
        5: " ",
        6: generate_text(4, 60),
    }
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input(spark):
    assert repeated_text.find_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_on_generated_documents(generated):
    rows = [(row.doc_id, row.text) for row in generated.table("documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_remove_repeats(rows, 200)
        )
    ]
    assert_same_rows(generated.run(queries.repeated_passages), expected)
