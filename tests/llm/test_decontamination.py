import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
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
from topicmill.llm import bloom, decontamination, queries
from topicmill.llm.alignment import GAP, MATCH, MISMATCH, align
from topicmill.llm.words import hash_normalized_words
from topicmill.operators import skew
from topicmill.operators.frames import create_local_df

# Synthetic benchmark items.
ITEM = generate_text(1, 40)
OTHER = generate_text(2, 24)
BENCHMARK_ITEMS = [
    (1, ITEM),
    (9, ITEM),
    (2, OTHER),
    (3, None),
    (4, ""),
    (5, "ba de"),
    (None, "汉字没有空格也能对齐"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return create_local_df(spark, rows, "item_id long, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None)
@given(
    st.lists(st.tuples(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY), min_size=1, max_size=6)
)
def test_alignment_matches_reference_smith_waterman(pairs):
    def concat_with_spans(sequences):
        stops = np.cumsum(list(map(len, sequences)))
        return np.concatenate(sequences), np.stack(
            [np.append(0, stops[:-1]), stops], axis=1
        )

    (items, item_spans), (corpus, passage_spans) = map(concat_with_spans, zip(*pairs))
    for (item, passage), score, start, stop in zip(
        pairs, *align(items, item_spans, corpus, passage_spans)
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, corpus[start:stop])
        )


@pytest.mark.parametrize("as_if_large", [False, True])
def test_flags_exact_and_edited_copies_without_false_positives(
    spark, monkeypatch, as_if_large
):
    if as_if_large:
        monkeypatch.setattr(bloom, "MAX_WORDS", 2)
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    words = ITEM.split()
    copies = {
        10: ITEM,
        11: "— " + ITEM.upper().replace(" ", " … "),
        12: " ".join("changed" if n % 5 == 4 else word for n, word in enumerate(words)),
        13: " ".join(
            f"{word} added" if n % 7 == 0 else word
            for n, word in enumerate(words)
            if n % 11
        ),
        14: " ".join(words[20:] + words[:20]),
        15: f"{OTHER} {' '.join(words[:30])}",
        16: "前言汉字没有空格也能对齐。",
    }
    clean_rows = [
        (20, " ".join(words[:8])),
        (21, " ".join(reversed(words))),
        *EDGE_CASE_DOCS,
    ]
    rows = [
        (doc_id, f"{generate_text(doc_id, 50)} {copy} {generate_text(doc_id + 50, 50)}")
        for doc_id, copy in copies.items()
    ]
    flagged = collect_rows(
        decontamination.flag_contaminated(
            documents(spark, rows + clean_rows), benchmark(spark)
        ).drop("text")
    )
    contaminated = {row.doc_id: row for row in flagged if row.contaminated}
    assert len(flagged) == len(rows + clean_rows)
    assert {
        doc_id: row.item_id for doc_id, row in contaminated.items()
    } == dict.fromkeys(range(10, 15), 1) | {15: 2, 16: None}
    assert contaminated[10][2:] == contaminated[11][2:] == (1, 1, 1.0, 50, 90)
    assert contaminated[15].n_items == 2 and 0.5 < contaminated[12].similarity < 0.8


def test_detects_item_present_in_most_documents(spark):
    rows = [(n, generate_text(n + 10, 5) + OTHER * (n > 0)) for n in range(200)]
    clean_df = decontamination.remove_contaminated(
        with_conflicting_columns(documents(spark, rows * 2)), benchmark(spark)
    )
    assert_same_rows(collect_rows(clean_df.select("doc_id", "text")), rows[:1] * 2)
    assert_conflicting_columns_preserved(clean_df)


def test_ignores_shared_boilerplate_and_requires_full_match_for_short_items(spark):
    instruction = generate_text(900, 22)
    closing = generate_text(901, 30)
    items = [
        (
            n,
            f"{instruction} {generate_text(1000 + n, 5)} {closing} {generate_text(2000 + n, 5)}",
        )
        for n in range(40)
    ]
    items += [(50, f"{instruction} qqq"), (51, "qqa qqb"), (52, "qqc"), (53, "ba")]
    copies = {7: items[7][1], 50: f"{instruction} qqq", 51: "QQA, qqb", 52: "qqc"}
    clean_texts = [instruction + closing] * 60 + ["qqq", "qqb qqa"]
    texts = [*copies.items(), *enumerate(clean_texts, 100)]
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n, 40)} {text} {generate_text(n + 500, 40)}")
            for n, text in texts
        ],
    )
    contaminated_df = decontamination.flag_contaminated(
        docs, benchmark(spark, items)
    ).filter("contaminated")
    actual = collect_rows(
        contaminated_df.select("doc_id", "item_id", "n_items", "similarity")
    )
    assert_same_rows(actual, [(n, n, 1, 1.0) for n in copies])


def test_recall_against_brute_force_alignment(spark):
    def get_spans(words):
        return np.stack([words.offsets[:-1], words.offsets[1:]], axis=1)

    def replace_every_nth_word(text, period):
        return " ".join(
            "changed" if n % period == 1 else word
            for n, word in enumerate(text.split())
        )

    items = [generate_text(3000 + n, 14 + n) for n in range(45)]
    copies = [
        replace_every_nth_word(item, period) for item in items for period in (2, 3)
    ]
    copies += [
        edited(item, 0, round(edit_rate * item.count(" ")))
        for item in items
        for edit_rate in (0.2, 0.4, 0.5)
    ]
    texts = [
        f"{generate_text(n, 20)} {copy} {generate_text(n + 500, 20)}"
        for n, copy in enumerate(copies)
    ]
    item_words = hash_normalized_words(pa.array(items))
    doc_words = hash_normalized_words(pa.array(texts))
    doc_ids, item_ids = np.divmod(np.arange(len(texts) * len(items)), len(items))
    scores = align(
        item_words.values,
        get_spans(item_words)[item_ids],
        doc_words.values,
        get_spans(doc_words)[doc_ids],
    )[0]
    is_match = scores >= MATCH * np.clip(item_words.counts[item_ids] / 2, 7, 13)
    expected = set(zip(doc_ids[is_match].tolist(), item_ids[is_match].tolist()))

    flagged_df = decontamination.flag_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    actual = set(
        collect_rows(flagged_df.filter("contaminated").select("doc_id", "item_id"))
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 100


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        decontamination.flag_contaminated(
            documents(spark, []), benchmark(spark)
        ).collect()
        == []
    )
    assert (
        not decontamination.flag_contaminated(
            documents(spark, [(1, ITEM)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_matches_ngram_overlap_on_generated_documents(generated):
    def extract_8grams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    benchmark_ngrams = set().union(
        *(extract_8grams(item.text) for item in generated.table("benchmark"))
    )
    expected = [
        (row.doc_id, not benchmark_ngrams.isdisjoint(extract_8grams(row.text)))
        for row in generated.table("documents")
    ]
    assert_same_rows(
        [row[:2] for row in generated.run(queries.benchmark_contamination)], expected
    )
