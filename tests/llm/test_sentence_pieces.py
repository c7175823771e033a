import os
from hashlib import sha256
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from topicmill.llm import queries, sentence_pieces
from topicmill.llm.prefix_table import PrefixEncoder

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
ENCODER = PrefixEncoder(MODEL_PATH.read_bytes())
REFERENCE_PROCESSOR = ENCODER.library

PIECES = [
    REFERENCE_PROCESSOR.id_to_piece(i)
    for i in range(REFERENCE_PROCESSOR.get_piece_size())
]
TEXT_FRAGMENT_STRATEGY = (
    st.integers(0, len(PIECES) - 1).map(PIECES.__getitem__)
    | st.text(max_size=4)
    | st.text(" ▁a=\n", max_size=40)
)


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENT_STRATEGY, max_size=20).map("".join), max_size=60)
)
def test_prefix_encoder_matches_sentencepiece(texts):
    assert ENCODER.encode(texts).to_pylist() == [
        REFERENCE_PROCESSOR.encode(text) for text in texts
    ]


def test_all_pieces_and_tied_merges_match_sentencepiece():
    texts = [a + b for a, b in zip(PIECES, PIECES[7:])] + [
        char * n + "x" for char in " =-a" for n in range(70)
    ]
    assert ENCODER.encode(texts).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


def test_encodes_and_decodes_edge_cases(spark):
    encoded_df = sentence_pieces.encode(
        documents(spark, EDGE_CASE_DOCS), MODEL_PATH.as_uri(), with_decoded=True
    )
    reference_rows = [
        (doc_id, REFERENCE_PROCESSOR.encode(text or ""))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    expected = [
        (doc_id, ids, REFERENCE_PROCESSOR.decode(ids), REFERENCE_PROCESSOR.decode(ids))
        for doc_id, ids in reference_rows
    ]
    assert_same_rows(collect_rows(sentence_pieces.decode(encoded_df)), expected)


def test_null_ids_decode_to_empty_string(spark):
    ids_df = spark.sql(
        "VALUES (CAST(NULL AS array<int>)), (array(NULL, 264)) AS t(ids)"
    )
    assert [row.text for row in sentence_pieces.decode(ids_df).collect()] == ["", "a"]


def test_handles_conflicting_columns_and_empty_input(spark):
    assert_conflicting_columns_preserved(
        sentence_pieces.encode(
            with_conflicting_columns(documents(spark, EDGE_CASE_DOCS[:4]))
        )
    )
    assert sentence_pieces.encode(documents(spark, [])).collect() == []


def test_query_matches_reference_on_generated_documents(generated):
    def build_expected_row(row):
        ids = REFERENCE_PROCESSOR.encode(row.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        )
        return row.doc_id, len(ids), *digests

    assert_same_rows(
        generated.run(queries.sentence_piece_digests),
        map(build_expected_row, generated.table("documents")),
    )
