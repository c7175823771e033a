"""Candidate filtering in the similarity join drops no matching pairs, even with high-frequency terms."""

import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force as plain
from tests.support import assert_same_rows
from topicmill.functions.arrays import from_matrix
from topicmill.operators import similar_pairs


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_matches_brute_force_on_short_texts_with_small_vocabulary(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similar_pairs, "TILE_ROWS", 6)
    monkeypatch.setattr(similar_pairs, "ROWS_PER_PART", 1)
    rng = np.random.default_rng(3)
    texts = {
        text_id: [f"t{rank % 40}" for rank in rng.zipf(1.4, rng.integers(0, 9))]
        for text_id in range(400)
    }
    unit_vectors = plain.normalize_nonzero_vectors(plain.tfidf(texts))
    cosines = (
        (a, b, plain.dot(unit_vectors[a], unit_vectors[b]))
        for a, b in combinations(unit_vectors, 2)
    )
    expected = [pair for pair in cosines if round(pair[2], 9) >= threshold]

    pairs_df = similar_pairs.find_similar_pairs(
        spark.createDataFrame(texts.items(), "id int, terms array<string>"),
        "id",
        threshold,
    )
    assert len(expected) > 500
    assert_same_rows(pairs_df.select("a.id", "b.id", "cosine").collect(), expected)


def test_duplicate_pairs_are_spread_across_partitions(spark):
    texts_df = spark.range(301).selectExpr(
        "id", "array(IF(id = 0, 'other', 'same')) AS terms"
    )
    partition_counts_df = (
        similar_pairs.find_similar_pairs(texts_df, "id", 0.8)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 300 * 299 / 2 and max(sizes) < sum(sizes) / 4


def test_dot_products_of_long_texts_use_less_memory_than_input():
    terms = np.tile(np.arange(2000), (500, 1))
    weights = np.random.default_rng(0).random((500, 2000))
    columns = {
        "terms_a": terms,
        "weights_a": weights,
        "terms_b": terms + 1,
        "weights_b": weights,
    }
    pairs = pa.record_batch(
        {name: from_matrix(matrix) for name, matrix in columns.items()}
    )
    tracemalloc.start()
    try:
        cosines, (_, peak_bytes) = (
            similar_pairs._dot_products(pairs)["cosine"],
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(cosines, (weights[:, 1:] * weights[:, :-1]).sum(axis=1))
    assert peak_bytes < pairs.nbytes / 2


def test_large_group_of_identical_sketches_yields_all_pairs_in_bounded_batches():
    sketch = bytes([16] * similar_pairs.SKETCH_BUCKETS)
    input_batch = pa.record_batch(
        {"vector_id": np.arange(1503), "sketch": [sketch] * 1503}
    )
    batches = list(
        similar_pairs._compare_sketches(
            input_batch, [(0, 1), (1, 1501), (1501, 1503)], 0.8
        )
    )
    expected = np.column_stack([np.add(np.triu_indices(1500, 1), 1), [1501, 1502]])
    np.testing.assert_equal(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns],
        list(expected),
    )
    assert max(map(len, batches)) < 300_000
