"""Stale projects get one new run, with cluster numbers aligned to the last run, published atomically with the index."""

from collections import Counter

import pytest

from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_before_publishing,
    group_by_key,
    collect_rows,
    count_snapshot_versions,
)
from topicmill.jobs.recluster import recluster_projects
from topicmill.operators import cluster_runs
from topicmill.plans import clustering, index_sql, runs_sql
from topicmill.plans.common_sql import ASSIGNMENTS_CTE
from topicmill.sources.names import Catalog


def reference_cluster_numbers(clusters, previous_assignments):
    """Return each cluster's expected number, keyed by its first document. Clusters are sorted lists of document IDs."""
    overlaps = Counter(
        (previous_assignments[doc], docs[0])
        for docs in clusters
        for doc in docs
        if doc in previous_assignments
    )
    numbers = {}
    for previous_no, first_doc in sorted(
        overlaps, key=lambda pair: (-overlaps[pair], pair)
    ):
        if first_doc not in numbers and previous_no not in numbers.values():
            numbers[first_doc] = previous_no
    unmatched = sorted(docs[0] for docs in clusters if docs[0] not in numbers)
    return numbers | {
        first_doc: n
        for n, first_doc in enumerate(
            unmatched, max(previous_assignments.values(), default=-1) + 1
        )
    }


def test_stale_projects_get_new_run_aligned_with_previous_run(data):
    stale_projects = {
        row.project_id
        for row in data.sql(runs_sql.STALE_DOCUMENT_SHARES)
        if row.outdated_share >= 0.25
    }
    rows = sorted(data.run(clustering.project_recluster_job))
    documents = data.sql(index_sql.INDEXED_DOCUMENTS)
    assert [row[:2] for row in rows] == sorted(
        row[:2] for row in documents if row.project_id in stale_projects
    )
    is_latest_run = "run_no = max(run_no) OVER (PARTITION BY project_id)"
    latest_assignments = data.sql(
        f"WITH {ASSIGNMENTS_CTE} FROM assignments QUALIFY {is_latest_run}"
    )
    stored_by_project = group_by_key(data.table("clusters"), lambda row: row.project_id)
    for project, project_rows in group_by_key(rows, lambda row: row.project_id).items():
        previous = {
            row.doc_id: row.cluster_no
            for row in latest_assignments
            if row.project_id == project
        }
        run_no = (
            max((row.run_no for row in stored_by_project.get(project, [])), default=0)
            + 1
        )
        assert all(
            (row.run_no, row.previous_cluster) == (run_no, previous.get(row.doc_id))
            for row in project_rows
        )
        assert all(
            (row.cluster_no is None) == (row.sq_distance is None)
            for row in project_rows
        )
        clusters = group_by_key(
            (row for row in project_rows if row.cluster_no is not None),
            lambda row: row.cluster_no,
        )
        members = {
            cluster_no: [row.doc_id for row in cluster_rows]
            for cluster_no, cluster_rows in clusters.items()
        }
        assert len(members) <= 6
        assert {
            docs[0]: cluster_no for cluster_no, docs in members.items()
        } == reference_cluster_numbers(members.values(), previous)


def test_cluster_falls_back_to_next_best_match_when_best_is_taken(spark):
    pairs = (
        [(0, 7)] * 3
        + [(1, 7)] * 2
        + [(1, 4), (1, None), (1, None), (2, 7), (3, None), (None, 9)]
    )
    schema = "project_id string, doc_id string, cluster_no int, previous_cluster int"
    df = spark.createDataFrame(
        [("p", f"{n:02d}", *pair) for n, pair in enumerate(pairs)], schema
    )
    fitted_df = df.drop("previous_cluster").dropna()
    previous_df = df.drop("cluster_no").dropna()
    renumbered_df = cluster_runs.align_cluster_numbers(fitted_df, previous_df, 4)
    assert [row.cluster_no for row in sorted(renumbered_df.collect())] == [7] * 3 + [
        4
    ] * 5 + [10, 11]


def test_publishing_runs_and_index_is_atomic_and_idempotent(spark, awkward, output):
    def run_job():
        input_paths = map(awkward.location, ("papers", "index_requests", "clusters"))
        return collect_rows(recluster_projects(spark, *input_paths, output))

    catalog = Catalog(spark, output)
    with crash_before_publishing("paper_index"), pytest.raises(InjectedFailure):
        run_job()
    assert catalog.entries() == {}
    result = run_job()
    assert_same_rows(run_job(), result)
    assert count_snapshot_versions(spark, f"{output}/tables/clusters") == 1

    assignments = {row[:2]: row for row in result if row.cluster_no is not None}
    new_rows = [
        (row.doc_id, row.project_id, row.run_no, row.cluster_no)
        for row in assignments.values()
    ]
    existing_rows = [row[:4] for row in awkward.table("clusters")]
    assert_same_rows(
        [row[:4] for row in collect_rows(catalog.read("clusters"))],
        existing_rows + new_rows,
    )
    documents = awkward.sql(index_sql.INDEXED_DOCUMENTS)
    expected = [
        (*row[:6], assignments.get(row[:2], row).cluster_no) for row in documents
    ]
    assert_same_rows(
        collect_rows(catalog.read("paper_index").select(*documents[0]._fields[:7])),
        expected,
    )
