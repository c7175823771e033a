"""Unit tests for column expressions, including inputs on which SQL engines disagree."""

import math

import pytest
from pyspark.ml.feature import RegexTokenizer, Tokenizer
from pyspark.sql import functions as F

from topicmill.functions import json_fields, posts, text, vectors
from topicmill.functions.stemming import stem_words
from topicmill.operators import dct


def evaluate_expression(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in spark.createDataFrame(zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_lower_uses_locale_independent_unicode_rules(spark):
    samples = ["TITLE é", "İ", "ΟΔΟΣ ΣΑΣ", "ẞ"]
    assert evaluate_expression(spark, text.lower("x"), samples) == [
        sample.lower() for sample in samples
    ]


def test_tokenizers_match_spark_ml(spark):
    samples = [" hello  world éa don't\tx ", "", " \n", "a\x0bb\fc\r\nd"]
    df = spark.createDataFrame(zip(samples), "x string")
    for expression, ml_tokenizer in [
        (text.whitespace_tokenize(F.col("x")), Tokenizer()),
        (text.regex_tokenize("x"), RegexTokenizer()),
        (
            text.regex_tokenize("x", r"\W", min_length=2),
            RegexTokenizer(pattern=r"\W", minTokenLength=2),
        ),
        (
            text.regex_tokenize("x", r"[a-z]+", gaps=False),
            RegexTokenizer(pattern=r"[a-z]+", gaps=False),
        ),
    ]:
        expected = [
            row.tokens
            for row in ml_tokenizer.setInputCol("x")
            .setOutputCol("tokens")
            .transform(df)
            .collect()
        ]
        assert evaluate_expression(spark, expression, samples) == expected


def test_stop_word_removal_preserves_order_and_is_idempotent(spark):
    once = text.remove_stop_words("x", "en", ignore_case=True)
    twice = text.remove_stop_words(once, "en", ignore_case=True)
    (results,) = evaluate_expression(
        spark,
        F.array(once, twice),
        [["I", "Saw", None, "THE", "saw", "isn't"]],
        "array<string>",
    )
    assert results == [["Saw", None, "saw"]] * 2


def test_stemming_uses_per_row_language(spark):
    rows = [
        (["cats", None, "cats"], "en"),
        (None, "en"),
        (["gatos"], "es"),
        (["cats"], None),
        ([], "es"),
        (["gatos"], "en"),
    ]
    stems = (
        spark.createDataFrame(rows, "x array<string>, lang string")
        .coalesce(1)
        .select(stem_words(F.col("x"), F.col("lang")))
    )
    assert [row[0] for row in stems.collect()] == [
        ["cat", None, "cat"],
        [],
        ["gat"],
        ["cats"],
        [],
        ["gato"],
    ]


def test_parse_json_object_accepts_only_a_single_well_formed_object(spark):
    # All of these are deliberately malformed. The last two try to close the parser's wrapper object early.
    malformed = [
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1}]',
        '{"a": 1}}',
        '{"a": 1}, "b": 2}',
    ]
    assert evaluate_expression(
        spark, json_fields.parse_json_object("x").isNull(), [*malformed, " {} "]
    ) == [True] * len(malformed) + [False]


def test_integer_text_accepts_only_integers_of_any_size(spark):
    cases = {
        "7": "7",
        "-0": "0",
        "9" * 30: "9" * 30,
        "9" * 50: "9" * 50,
        "7.0": None,
        "7e2": None,
        '"7"': None,
    }
    df = spark.createDataFrame(
        [(f'{{"id": {literal}}}',) for literal in cases], "x string"
    )
    result_df = df.withColumn("fields", json_fields.parse_json_object("x")).select(
        json_fields.integer_text("x", "fields", "id")
    )
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_long_headers_and_words_are_not_truncated(spark):
    # A synthetic post with a header folded 20,000 times, a long run of spaces and a 200,000-character word.
    folded_header = "References: <0>" + "\n <n>" * 20_000 + "\n " * 5000
    raw_post = folded_header + "\nSubject: a" + " " * 100_000 + "b\n\n" + "z" * 200_000
    header_block = posts.extract_header_block("x")
    sizes = F.array(
        F.size(posts.extract_message_ids(posts.header(header_block, "references"))),
        F.length(posts.header(header_block, "subject")),
        F.length(text.words(posts.body("x"))[0]),
    )
    assert evaluate_expression(spark, sizes, [raw_post]) == [[20_001, 100_002, 200_000]]


def test_dct_matches_known_coefficients_and_round_trips(spark):
    expected = {
        (0.0, 1.0, -2.0, 3.0): [1.0, -1.148050, 2.0, -2.771639],
        (1.0, 2.0, 3.0): [math.sqrt(12), -math.sqrt(2), 0.0],
        (5.0,): [5.0],
    }
    df = spark.createDataFrame(zip(map(list, expected)), "features array<double>")
    for row in dct.transform(
        dct.transform(df, "features", "there"), "there", "back", inverse=True
    ).collect():
        assert row.there == pytest.approx(expected[tuple(row.features)], abs=1e-6)
        assert row.back == pytest.approx(row.features)
