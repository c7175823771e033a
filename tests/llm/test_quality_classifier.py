import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from topicmill.llm import quality_classifier, queries
from topicmill.llm.quality_classifier import QualityModel
from topicmill.operators.frames import create_local_df


def make_example_text(n):
    """Return synthetic text: clean for even `n`, junk (all caps or one repeated line) for odd `n`."""
    return [
        generate_text(n, 60),
        generate_text(n, 60).upper(),
        generate_text(n, 90),
        f"{generate_text(n, 12)}\n" * 7,
    ][n % 4]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


ROWS = [(n, make_example_text(n)) for n in range(100, 180)]
LABELS = [(n, 1 - n % 2) for n, _ in ROWS] + [
    (None, 0),
    (1, None),
    (2, 1),
    (2, 0),
    (3, 7),
    (999, 1),
    (100, 1),
]


@pytest.fixture(scope="module")
def model(spark):
    return quality_classifier.fit(
        with_conflicting_columns(documents(spark, ROWS + EDGE_CASE_DOCS)),
        labels(spark, LABELS),
    )


def test_rejects_unseen_junk(spark, model):
    unseen_df = with_conflicting_columns(
        documents(spark, [(n, make_example_text(n)) for n in range(200, 240)])
    )
    assert sorted(row.doc_id for row in model.keep(unseen_df).collect()) == list(
        range(200, 240, 2)
    )
    assert_conflicting_columns_preserved(model.score(unseen_df))


def test_edge_case_scores_are_valid_and_unchanged_after_reload(spark, model, output):
    scored = collect_rows(model.score(documents(spark, EDGE_CASE_DOCS)))
    assert (
        len(scored) == len(EDGE_CASE_DOCS)
        and len({row.score for row in scored if not row.text}) == 1
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    model.save(spark, output)
    assert_same_rows(
        collect_rows(
            QualityModel.load(spark, output).score(documents(spark, EDGE_CASE_DOCS, 1))
        ),
        scored,
    )


def test_fit_is_independent_of_row_order_and_duplicates(spark, model):
    retrained = quality_classifier.fit(
        documents(spark, (ROWS * 2 + EDGE_CASE_DOCS)[::-1], 5),
        labels(spark, LABELS[::-1]),
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_word_and_character_ngram_features_match_reference():
    text = "ab cé ab cé ab cé ab x"
    words, padded = text.split(), f" {text} "
    char_ngrams = [
        padded[start : start + n]
        for n in (2, 3, 4)
        for start in range(len(padded) - n + 1)
    ]
    expected_counts = Counter(
        [
            *zip(words),
            *zip(words, words[1:]),
            *(ngram for ngram in char_ngrams if " " not in ngram[1:-1]),
        ]
    )
    expected_counts["one repeated run of five words"] = quality_classifier.REPEAT_WEIGHT
    ((_, frequencies),) = quality_classifier._iter_feature_bags(pa.array([text]))
    assert sorted(frequencies) == pytest.approx(
        sorted(count / expected_counts.total() for count in expected_counts.values())
    )


def test_training_and_scoring_match_reference_gradient_descent(spark, monkeypatch):
    def forward():
        hidden = sum(
            frequency * vector for frequency, vector in zip(frequencies, vectors)
        )
        exp_logits = np.exp(weights @ hidden + bias)
        return exp_logits / exp_logits.sum(), hidden

    monkeypatch.setattr(quality_classifier, "MIN_STEPS", 5)
    ((features, frequencies),), docs = quality_classifier._iter_feature_bags(
        pa.array(["ba de"])
    ), documents(spark, [(1, "ba de")])
    weights = quality_classifier.fit(docs, labels(spark, [])).weights.astype(float)
    vectors, bias = np.zeros((len(features), weights.shape[1])), np.zeros(2)
    for learning_rate in 0.5, 0.4, 0.3, 0.2, 0.1:
        predicted, hidden = forward()
        error = learning_rate * ([0, 1] - predicted)
        vectors = [
            vector + frequency * error @ weights
            for frequency, vector in zip(frequencies, vectors)
        ]
        weights, bias = (
            weights + np.outer(error, hidden),
            bias + error / weights.shape[1],
        )
    fitted = quality_classifier.fit(docs, labels(spark, [(1, 1)]))
    np.testing.assert_allclose(fitted.embeddings[features], vectors, atol=1e-6)
    assert fitted.score(docs).first().score == pytest.approx(forward()[0][1], abs=1e-6)


def test_training_sample_respects_row_and_byte_limits(spark):
    for max_examples, max_bytes in (10, 10**6), (80, 3000):
        input_dfs = documents(spark, ROWS), labels(spark, LABELS)
        texts, _ = quality_classifier._sample_training_data(
            *input_dfs, "quality", max_examples, max_bytes
        )
        assert (
            0 < len(texts) <= max_examples
            and sum(len(text.encode()) for text in texts.to_pylist()) <= max_bytes
        )


def test_handles_empty_input(spark, model):
    assert model.score(documents(spark, [])).collect() == []
    untrained = quality_classifier.fit(documents(spark, ROWS), labels(spark, []))
    assert {row.score for row in untrained.score(documents(spark, ROWS)).collect()} == {
        0.5
    }


def test_held_out_accuracy_on_generated_documents(spark, generated):
    rows = generated.run(queries.quality_scores)
    labels_by_id = dict(row[:2] for row in generated.table("labels"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    training_ids = {
        row.doc_id
        for row in queries.training_labels(spark, str(generated.folder)).collect()
    }
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels_by_id]
    assert training_ids == labels_by_id.keys() - {row.doc_id for row in held_out_rows}
    assert (
        np.mean([row.predicted == labels_by_id[row.doc_id] for row in held_out_rows])
        >= 0.97
    )
