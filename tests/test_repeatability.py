"""Training results depend only on the input rows, and every query handles empty input."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import Dataset, assert_same_rows, settings
from topicmill.models.training import TrainingSet
from topicmill.plans import catalog, clustering, features


@pytest.fixture(scope="module")
def rearranged(spark, generated, tmp_path_factory):
    """Return the generated tables with their rows randomly reordered and split into five files each."""
    data_dir = tmp_path_factory.mktemp("rearranged")
    for name in ("post_files", "papers", "feature_vectors", "documents"):
        table = pq.read_table(generated.location(name))
        (data_dir / f"{name}.parquet").mkdir()
        for file_no, row_indices in enumerate(
            np.array_split(np.random.default_rng(1).permutation(len(table)), 5)
        ):
            pq.write_table(
                table.take(row_indices),
                data_dir / f"{name}.parquet" / f"{file_no}.parquet",
            )
    return Dataset(spark, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        clustering.kmeans_vectors,
        clustering.kmeans_k_sweep,
        clustering.gmm_dct_memberships,
        clustering.kmeans_cosine_documents,
        clustering.paper_clustering_job,
        clustering.post_clustering_comparison,
    ],
)
def test_results_are_independent_of_row_order_and_partitioning(
    spark, generated, rearranged, query
):
    expected = generated.run(query)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(rearranged.run(query), expected, tolerance=1e-12)


def test_fit_recovers_from_cache_and_shuffle_loss_before_every_pass(
    spark, generated, monkeypatch
):
    def totals_after_executor_loss(training_set, *args):
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_totals(training_set, *args)

    expected = generated.run(clustering.kmeans_vectors)
    original_totals = TrainingSet.totals
    monkeypatch.setattr(TrainingSet, "totals", totals_after_executor_loss)
    assert_same_rows(
        generated.run_again(clustering.kmeans_vectors), expected, tolerance=0
    )


@pytest.mark.parametrize("query", catalog.queries().values())
def test_query_handles_empty_tables(empty, query):
    expected = {
        features.approx_vocabulary_size: [("all", "", 0, 0)],
        features.hash_width_collisions: [
            (1 << bits, 0, 0, 0, None) for bits in (10, 14, 18, 20)
        ],
    }
    assert_same_rows(empty.run(query), expected.get(query, []))
