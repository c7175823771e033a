"""Test that streams neither lose nor duplicate records after a mid-batch failure or a batch replay."""

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from tests.awkward_rows import make_index_request
from tests.support import (
    assert_same_rows,
    read_snapshot_rows,
    collect_rows,
    write_table,
)
from topicmill.sources.tables import CLUSTERS, FEATURE_VECTORS, POST_FILES
from topicmill.streaming import index, text, vectors


def with_restart_on_failure(job, restarts):
    """Wrap ``job`` to restart on failure, as a scheduler would. Each failure is recorded in ``restarts``."""

    def run(spark, **options):
        for _ in range(10):
            with suppress(StreamingQueryException):
                return job(spark, **options)
            restarts.append(job)
        pytest.fail("the stream does not recover")

    return run


def test_two_streams_interleave_writes_to_same_index(spark, awkward, output, tmp_path):
    papers_path = awkward.location("papers")
    requests_dir = tmp_path / "requests"
    clusters_dir = tmp_path / "clusters"
    write_table(
        requests_dir / "0.parquet",
        "index_requests",
        [make_index_request(1, "delta", {"id": "a", "title": "First"}, 1)],
    )
    write_table(clusters_dir / "0.parquet", "clusters", [("a", "delta", 1, 4, None)])
    index.upsert_documents(spark, papers_path, str(requests_dir), output)
    index.set_clusters(spark, papers_path, str(clusters_dir), output)
    write_table(
        requests_dir / "1.parquet",
        "index_requests",
        [make_index_request(2, "delta", {"id": "b", "title": "Second"}, 2)],
    )
    documents_df = index.upsert_documents(
        spark, papers_path, str(requests_dir), output
    ).filter("project_id = 'delta'")
    assert_same_rows(
        collect_rows(documents_df.select("title", "cluster_no")),
        [("First", 4), ("Second", None)],
    )


def test_duplicate_invalid_request_is_quarantined_once(
    spark, awkward, output, tmp_path
):
    for file_no in range(2):
        write_table(
            tmp_path / "inbox" / f"{file_no}.parquet",
            "index_requests",
            [make_index_request(1, "alpha", "not JSON", 1)],
        )
        index.upsert_documents(
            spark, awkward.location("papers"), str(tmp_path / "inbox"), output
        )
    assert [
        row.request_id
        for row in read_snapshot_rows(spark, f"{output}/rejected_requests")
    ] == [1]
