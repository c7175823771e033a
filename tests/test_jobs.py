"""Tests for batch job outputs, idempotency and recovery from partial runs."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests import awkward_rows
from tests import brute_force as plain
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_before_publishing,
    read_snapshot_rows,
    collect_rows,
    count_snapshot_versions,
    write_table,
)
from topicmill.jobs import (
    index,
    keyword_search,
    papers,
    post_clusters,
    posts,
    text,
    vectors,
)
from topicmill.models.text_clusters import TreeRule
from topicmill.plans import clustering
from topicmill.plans import index as index_queries
from topicmill.sources.snapshots import SnapshotTable, StateLog


def count_reasons(spark, location):
    return Counter(row.reason for row in read_snapshot_rows(spark, location))


def test_transform_preserves_input_columns_and_records_rejection_reasons(
    spark, awkward, output
):
    for _ in range(2):
        result_df = vectors.transform_vectors(
            spark, awkward.location("feature_vectors"), output
        )
    assert result_df.columns == [
        "vector_id",
        "label",
        "features",
        "created_at",
        "transformed",
    ]
    assert result_df.count() == len(awkward_rows.FEATURE_VECTORS) - 6
    expected = {"missing": 1, "empty": 1, "null_element": 2, "not_finite": 2}
    assert count_reasons(spark, f"{output}/rejected_vectors") == expected


def test_filter_stop_words_appends_filtered_column(spark, awkward, output):
    rows_by_id = {
        row[0]: row
        for row in collect_rows(
            text.filter_stop_words(spark, awkward.location("token_rows"), output, "es")
        )
    }
    assert [
        row[:-1] for _, row in sorted(rows_by_id.items())
    ] == awkward_rows.TOKEN_ROWS
    assert (rows_by_id[3].filtered, rows_by_id[5].filtered) == (
        ["niños", "jugando", "the"],
        [],
    )


def test_indexing_preserves_json_and_is_idempotent(spark, awkward, output, tmp_path):
    requests_path = awkward.location("index_requests")
    index_path = f"{output}/index"
    initial_rows = collect_rows(
        index.index_documents(spark, awkward.location("papers"), requests_path, output)
    )
    assert [
        json.loads(row.doc_json)["a.b"] for row in initial_rows if row.doc_id == "new"
    ] == [[1]]
    assert count_reasons(spark, f"{output}/rejected_requests") == {
        "no_project": 1,
        "bad_json": 10,
        "bad_id": 8,
    }

    for source in (awkward.location("papers"), index_path):
        assert_same_rows(
            collect_rows(index.index_documents(spark, source, requests_path, output)),
            initial_rows,
        )
    assert count_snapshot_versions(spark, index_path) == 1

    stale = awkward_rows.make_index_request(
        90, "alpha", {"id": 1, "title": "Stale"}, sent=9
    )
    fresh = awkward_rows.make_index_request(
        91, "alpha", {"id": "new", "title": "Fresh"}, sent=21
    )
    next_batch = write_table(
        tmp_path / "later.parquet", "index_requests", [stale, fresh]
    )
    docs_by_key = {
        (row.project_id, row.doc_id): row
        for row in index.index_documents(
            spark, index_path, next_batch, output
        ).collect()
    }
    assert (docs_by_key["alpha", "1"].title, docs_by_key["alpha", "1"].doc_version) == (
        "New sails",
        4,
    )
    assert (
        docs_by_key["alpha", "new"].title,
        docs_by_key["alpha", "new"].doc_version,
    ) == ("Fresh", 3)


def test_replay_quarantines_invalid_updates(spark, awkward, output):
    index.replay_logs(
        spark,
        *map(awkward.location, ("papers", "index_requests", "update_requests")),
        output,
    )
    expected = {
        "bad_json": 2,
        "no_doc_object": 4,
        "unknown_document": 3,
        "not_yet_created": 1,
    }
    assert count_reasons(spark, f"{output}/rejected_updates") == expected


def test_weekly_load_resumes_after_last_published_batch(spark, awkward, output):
    locations = awkward.location("papers"), awkward.location("index_requests"), output
    partial_rows = collect_rows(index.index_by_week(spark, *locations, stop_in_batch=3))
    assert (
        len({row.week_start for row in partial_rows})
        == count_snapshot_versions(spark, f"{output}/index")
        == 2
    )

    expected = awkward.run(index_queries.index_batches_resume)
    assert_same_rows(
        collect_rows(
            index.index_by_week(spark, *locations).select(*expected[0]._fields)
        ),
        expected,
    )
    num_data_dirs = len(list(Path(output, "index", "data").iterdir()))
    assert (count_snapshot_versions(spark, f"{output}/index"), num_data_dirs) == (3, 4)


def test_refreshed_frequencies_match_full_recount(spark, awkward, output):
    inputs = awkward.location("papers"), awkward.location("index_requests")
    index.refresh_term_statistics(spark, *inputs, output)
    documents = collect_rows(index.index_documents(spark, *inputs, output))
    doc_freqs = Counter(
        (row.project_id, word)
        for row in documents
        for word in set(plain.words(row.body))
    )
    assert_same_rows(
        read_snapshot_rows(spark, f"{output}/frequencies"),
        [(*key, doc_freq) for key, doc_freq in doc_freqs.items()],
    )


def test_write_back_is_idempotent_and_quarantines_unknown_documents(
    spark, awkward, output
):
    clusters_path = awkward.location("clusters")
    first_run_df = index.write_back_clusters(
        spark, awkward.location("papers"), clusters_path, output
    )
    second_run_df = index.write_back_clusters(
        spark, f"{output}/index", clusters_path, f"{output}/again"
    )
    assert_same_rows(collect_rows(second_run_df), collect_rows(first_run_df))
    assert sorted(
        row.doc_id for row in read_snapshot_rows(spark, f"{output}/unknown_documents")
    ) == ["", "ghost", "new"]


def test_fetch_document_uses_predicate_pushdown(spark, awkward, capsys):
    document_df = index.fetch_document(spark, awkward.location("papers"), "beta", "1")
    document_df.explain("formatted")
    assert "EqualTo(project_id,beta), EqualTo(doc_id,1)" in capsys.readouterr().out
    assert [row.title for row in document_df.collect()] == ["Alone"]
    assert index.fetch_document(
        spark, awkward.location("papers"), "beta", "01"
    ).isEmpty()


def test_export_overwrites_previous_output(spark, awkward, output):
    for _ in range(2):
        index.export_clusters(spark, awkward.location("clusters"), output)
    assert_same_rows(
        read_snapshot_rows(spark, f"{output}/clusters"), awkward_rows.CLUSTERS
    )


def test_ingest_appends_only_new_files_and_recovers_from_crash(
    spark, awkward, output, tmp_path
):
    source_dir = tmp_path / "tree"
    posts.unpack_posts(spark, awkward.location("post_files"), str(source_dir))
    with crash_before_publishing("posts"), pytest.raises(InjectedFailure):
        posts.ingest_posts(spark, str(source_dir), output)
    initial_rows = collect_rows(posts.ingest_posts(spark, str(source_dir), output))

    # Two synthetic posts: one is new, the other overwrites an already ingested file.
    (source_dir / "boats" / "77").write_text(
        "Message-ID: <77@a.test>\nNewsgroups: boats, bread\n\nAhoy"
    )
    (source_dir / "boats" / "1").write_text("Message-ID: <changed@a.test>\n\n")
    (new_post,) = (
        row
        for row in collect_rows(posts.ingest_posts(spark, str(source_dir), output))
        if row not in initial_rows
    )
    assert (new_post.post_id, new_post.newsgroup_names, len(new_post.headers)) == (
        77,
        ["boats", "bread"],
        2,
    )
    assert (
        len(read_snapshot_rows(spark, f"{output}/posts"))
        == len(initial_rows) + 1
        == len(awkward_rows.POST_FILES) - 6
    )
    assert count_reasons(spark, f"{output}/rejected_files") == {
        "bad_file_name": 3,
        "no_empty_line": 2,
        "no_message_id": 2,
    }


def test_post_clustering_resumes_and_saved_model_scores_posts(spark, awkward, output):
    source = awkward.location("post_files")
    with crash_before_publishing("assignments"), pytest.raises(InjectedFailure):
        post_clusters.cluster_posts(spark, source, output)
    assignments = collect_rows(post_clusters.cluster_posts(spark, source, output))
    assert_same_rows(assignments, awkward.run(clustering.post_clustering_job))
    assert [
        count_snapshot_versions(spark, f"{output}/{stage}")
        for stage in ("stem_counts", "vocabulary", "vectors")
    ] == [1, 1, 1]

    cluster_by_path = {
        row.file_path: row.cluster_no for row in assignments if row.stem_count
    }
    summary = {
        row.cluster_no: row for row in read_snapshot_rows(spark, f"{output}/summary")
    }
    assert {cluster_no: row.size for cluster_no, row in summary.items()} == Counter(
        cluster_by_path.values()
    )
    assert "bake" in summary[cluster_by_path["bread/2"]].top_stems
    assert {
        row.file_path: row.cluster_no
        for row in collect_rows(
            post_clusters.assign_posts(spark, source, output, output)
        )
    } == cluster_by_path


@pytest.mark.parametrize("job", [papers.cluster_papers, papers.assign_unclustered])
def test_paper_clustering_updates_index_atomically_and_preserves_other_fields(
    spark, awkward, output, job
):
    with crash_before_publishing("index"), pytest.raises(InjectedFailure):
        job(spark, awkward.location("papers"), output)
    assert count_snapshot_versions(spark, f"{output}/index") == 0

    cluster_by_key = {
        row[:2]: row.cluster_no
        for row in collect_rows(job(spark, awkward.location("papers"), output))
    }
    expected = []
    for paper in awkward.table("papers"):
        cluster_no = cluster_by_key.get((paper.project_id, paper.doc_id))
        is_changed = cluster_no not in (None, paper.cluster_no)
        expected.append(
            paper._replace(cluster_no=cluster_no, doc_version=paper.doc_version + 1)
            if is_changed
            else paper
        )
    assert_same_rows(read_snapshot_rows(spark, f"{output}/index"), expected)


def test_centroid_refinement_resumes_from_last_checkpoint(spark, generated, output):
    source = generated.location("feature_vectors")
    vectors.refine_class_centres(spark, source, output, max_passes=2)
    result = collect_rows(vectors.refine_class_centres(spark, source, output))
    assert_same_rows(result, generated.run(clustering.kmeans_from_label_means))
    passes = [
        snapshot.details["passes"]
        for snapshot in SnapshotTable(spark, f"{output}/centres").history()
    ][::-1]
    assert passes == list(range(len(passes))) and len(passes) > 3


def test_saved_centroids_reproduce_training_assignments(spark, awkward, output):
    source = awkward.location("feature_vectors")
    expected_df = vectors.cluster_vectors(spark, source, output, clusters=4).drop(
        "cluster_size"
    )
    assert_same_rows(
        collect_rows(vectors.assign_vectors(spark, source, output)),
        collect_rows(expected_df),
    )


def test_rare_vectors_get_own_clusters_among_many_duplicates(spark, output, tmp_path):
    rows = [
        (n, None, [float(max(n - 39_996, 0))], awkward_rows.START)
        for n in range(40_000)
    ]
    source = write_table(tmp_path / "copies.parquet", "feature_vectors", rows)
    cluster_sizes = (
        vectors.cluster_vectors(spark, source, output, length=1)
        .groupBy("cluster_no")
        .count()
    )
    assert dict(cluster_sizes.collect()) == {0: 39_997, 1: 1, 2: 1, 3: 1}


def test_pruning_empty_leaves_collapses_single_child_nodes():
    tree = TreeRule(np.ones(4), paths=("00", "01", "10", "11"))
    assert tree.paths_of([3, 0, 2]) == ("00", "1", "01")


def test_fit_mixture_saves_model_parameters(spark, awkward, output):
    vectors.fit_mixture(
        spark, awkward.location("feature_vectors"), output, components=3, coefficients=2
    )
    state = StateLog(spark, f"{output}/mixture").latest()
    assert [np.shape(state[name]) for name in ("weights", "means", "covariances")] == [
        (3,),
        (3, 2),
        (3, 2, 2),
    ]


def test_custom_stop_list_overrides_builtin(spark, awkward, output, tmp_path):
    stop_words_path = write_table(
        tmp_path / "own.parquet", "stop_words", [("NIÑOS",), ("niños",), (None,), ("",)]
    )
    tokens_path = write_table(
        tmp_path / "rows.parquet",
        "token_rows",
        [(1, 0, "es", ["Niños", "the", None, "", "Bread"])],
    )
    (row,) = text.extend_stop_list(
        spark, awkward.location("post_files"), tokens_path, output, stop_words_path
    ).collect()
    assert (row.filtered, row.removed_builtin, row.removed_added) == (
        ["the", None, ""],
        1,
        1,
    )


def test_project_search_matches_global_search_and_ignores_partial_rebuild(
    spark, awkward, output, tmp_path
):
    def build_index(bodies):
        rows = [
            (str(n), project_id, "pdf", None, body, "en", 0, 1, None)
            for n, body in enumerate(bodies)
            for project_id in "pq"
        ]
        keyword_search.build_search_index(
            spark,
            write_table(tmp_path / f"{len(rows)}.parquet", "papers", rows),
            output,
        )

    build_index(["rope rope", "rope knot", "sail"])
    queries_path = write_table(
        tmp_path / "searches.parquet", "search_queries", [(1, "Rope, rope!")]
    )
    expected_df = (
        keyword_search.search_all_projects(spark, output, queries_path)
        .filter("project_id = 'p'")
        .drop("search_id")
    )
    with crash_before_publishing("postings", version=2), pytest.raises(InjectedFailure):
        build_index(["rope"])
    actual = collect_rows(keyword_search.search_project(spark, output, "p", "rope"))
    assert [row.doc_id for row in actual] == ["0", "1"]
    assert_same_rows(actual, collect_rows(expected_df))
