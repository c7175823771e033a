"""Test that an operator's output columns replace input columns of the same name, ignoring case."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, collect_rows
from topicmill.llm import (
    decontamination,
    near_duplicates,
    quality_classifier,
    quality_rules,
    repeated_text,
    sentence_pieces,
    sharding,
    token_counts,
)

OPERATORS = {
    "shards": sharding.assign_shards,
    "rules": partial(quality_rules.apply_rules, sample_docs=0),
    "repeats": repeated_text.find_repeats,
    "classes": near_duplicates.assign_classes,
    "contamination": lambda docs: decontamination.flag_contaminated(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "tokens": lambda docs: token_counts.count_tokens(
        docs, token_counts.split_lead_and_body()
    ),
    "pieces": partial(sentence_pieces.encode, with_decoded=True),
    "scores": lambda docs: quality_classifier.fit(
        docs, docs.selectExpr("doc_id", "1 AS quality")
    ).score(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_columns_replace_conflicting_input_columns(spark, name):
    docs = documents(spark, [(1, generate_text(1, 60)), (2, None)], 1)
    expected_df = OPERATORS[name](docs)
    conflicting_columns = {
        column.upper(): F.lit("theirs")
        for column in expected_df.columns
        if column not in docs.columns
    }
    actual_df = OPERATORS[name](docs.withColumns(conflicting_columns))
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    assert_same_rows(
        collect_rows(actual_df.select(expected_df.columns)), collect_rows(expected_df)
    )
