import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    edited,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, write_tables
from topicmill.llm.tables import BENCHMARK, LABELS
from topicmill.operators.frames import create_local_df
from topicmill.sources.tables import DOCUMENTS
from topicmill.sources.workspace import materialize

# Synthetic documents that exercise every pipeline stage.
PASSAGE = generate_text(1, 70)
ITEM = generate_text(2, 20)
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(100, 130)]
JUNK_DOCS = [
    (n, generate_text(n, 100).upper().replace(" ", "!! ")) for n in range(200, 215)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, edited(CLEAN_DOCS[1][1], 0, 1)),
    (302, f"{generate_text(302, 90)}<{PASSAGE}>"),
    (303, f"[{PASSAGE}]{generate_text(303, 90)}"),
    (304, generate_text(304, 90) + ITEM),
]


@pytest.fixture
def tables(spark, tmp_path):
    def write_inputs(docs, labels, benchmark_items):
        write_tables(
            tmp_path,
            documents=[
                (*row, None, "test", row[1] and len(row[1]) or None) for row in docs
            ],
        )
        for table, rows in (LABELS, labels), (BENCHMARK, benchmark_items):
            create_local_df(spark, rows, table.columns).write.parquet(
                table.location(str(tmp_path))
            )
        return str(tmp_path)

    return write_inputs


def test_applies_every_stage_and_preserves_clean_documents(spark, tables):
    labels = [(n, 1) for n, _ in CLEAN_DOCS[10:]] + [(n, 0) for n, _ in JUNK_DOCS[5:]]
    data_dir = tables(
        CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS + EDGE_CASE_DOCS, labels, [(1, ITEM)]
    )
    docs = with_conflicting_columns(DOCUMENTS.load(spark, data_dir))
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs.filter("doc_id BETWEEN 100 AND 999").collect()
            }
        )

    ids_by_stage = [
        dict(CLEAN_DOCS + JUNK_DOCS + INJECTED_DOCS).keys(),
        *(rows.keys() for rows in stage_outputs),
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [dict(JUNK_DOCS).keys(), {300, 301}, set(), {304}, set()]
    expected = dict(CLEAN_DOCS) | {
        302: f"{generate_text(302, 90)}<>",
        303: f"[]{generate_text(303, 90)}",
    }
    assert {n: row.decoded for n, row in stage_outputs[-1].items()} == expected
    assert all(row.n_chars == len(row.decoded) for row in stage_outputs[-1].values())
    assert all(row.n_tokens == len(row.ids) > 0 for row in stage_outputs[-1].values())
    assert_conflicting_columns_preserved(docs)


def test_each_stage_handles_edge_cases(spark, tables):
    data_dir = tables(EDGE_CASE_DOCS, [], [(1, EDGE_CASE_DOCS[3][1]), (2, None)])
    stage_dfs = [DOCUMENTS.load(spark, data_dir).withColumn("ids", F.lit("theirs"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    scored, deduplicated, repeats_removed, decontaminated = (
        collect_rows(docs.select("doc_id", "text")) for docs in stage_dfs[1:5]
    )

    assert_same_rows(scored, EDGE_CASE_DOCS)
    assert_same_rows(deduplicated, set(EDGE_CASE_DOCS) - {(2, ""), (None, None)})
    assert_same_rows(
        repeats_removed, [row for row in deduplicated if row.doc_id not in (-5, 6, 7)]
    )
    assert_same_rows(
        decontaminated, [row for row in repeats_removed if row.doc_id is not None]
    )
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    expected_token_ids = [
        (row.doc_id, tokenizer.encode(row.text or "")) for row in decontaminated
    ]
    assert_same_rows(
        collect_rows(stage_dfs[-1].select("doc_id", "ids")), expected_token_ids
    )


def test_handles_empty_input(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [], [])).collect() == []
