"""Tests that training uses every row and term, and yields the same model regardless of execution strategy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from tests.support import assert_same_rows, collect_rows
from topicmill.functions.arrays import from_matrix
from topicmill.models import exact_sums, kmeans, seeding, text_clusters, training
from topicmill.models.corpus import Corpus
from topicmill.models.points import DenseLayout
from topicmill.operators import skew
from topicmill.plans import clustering


def test_exact_sums_preserve_precision_at_any_magnitude():
    partials = np.random.default_rng(0).standard_normal((50, 4)) * [1e-300, 1, 1e300, 0]
    digits = pa.Table.from_batches(
        exact_sums.to_digits([partial]) for partial in partials
    )
    digit_sums = (
        digits.group_by("place")
        .aggregate([("digit", "sum")])
        .rename_columns({"digit_sum": "digit"})
    )
    assert exact_sums.from_digits(digit_sums, [(4,)])[0] == pytest.approx(
        list(map(math.fsum, partials.T)), rel=1e-15, abs=0
    )


def test_exact_sums_propagate_infinity_and_nan():
    partials = np.array(
        [
            [np.nan, np.inf, np.inf, -np.inf, 1e308],
            [1, -1e308, -np.inf, -np.inf, -1e308],
        ]
    )
    digits = pa.Table.from_batches(
        exact_sums.to_digits([partial]) for partial in partials
    )
    np.testing.assert_equal(
        exact_sums.from_digits(digits, [(5,)])[0], [np.nan, np.inf, np.nan, -np.inf, 0]
    )


def test_kmeans_finds_small_outlier_cluster(spark, monkeypatch):
    monkeypatch.setattr(seeding, "FAN_IN", 2)
    rng = np.random.default_rng(0)
    centroids = rng.normal(0, 3, (10, 32))
    labels = np.append(rng.integers(9, size=59_988), [9] * 12)
    centroids[9] = np.eye(32)[0] * 300
    matrix = centroids[labels] + rng.normal(0, 0.5, (len(labels), 32))
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(labels)), "features": from_matrix(matrix)})
    )
    cost = (
        kmeans.cluster(df, "id", DenseLayout("features", 32), 10)
        .assignments.groupBy()
        .sum("sq_distance")
        .first()[0]
    )
    assert cost <= 1.01 * ((matrix - centroids[labels]) ** 2).sum()


def test_vocabulary_above_broadcast_threshold_keeps_all_terms_distinct(
    spark, monkeypatch
):
    # Four groups of 50 documents. Each document has 200 terms shared with its group and 1,700 unique terms.
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 1 << 20)
    terms_expr = "concat(sequence(id % 4 * 200, id % 4 * 200 + 199), sequence(800 + id * 1700, 2499 + id * 1700)) AS terms"
    df = spark.range(200).selectExpr(
        "id", terms_expr, "array_repeat(1 / sqrt(1900), 1900) AS weights"
    )
    assignments, clusters = text_clusters.cluster(
        Corpus(df, "id", "terms", "weights"), 4
    )
    expected = [
        (doc_id, doc_id % 4, 50, 1700 / 1900 * 49 / 50) for doc_id in range(200)
    ]
    assert_same_rows(collect_rows(assignments.drop("cosine")), expected)
    assert clusters.table.memory is None and clusters.means().count() == 340_800


@pytest.mark.parametrize(
    "query",
    [clustering.bisecting_post_tree],
)
def test_model_joined_by_term_matches_broadcast_model(awkward, query, monkeypatch):
    expected = awkward.run(query)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    assert_same_rows(awkward.run_again(query), expected)


def test_warns_when_fit_does_not_converge(awkward, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.warns(training.ConvergenceWarning):
        awkward.run_again(clustering.kmeans_vectors)
