"""An incremental refresh of related papers matches a full recompute and searches only the changed projects."""

import pytest

from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_before_publishing,
    read_snapshot_rows,
    collect_rows,
    write_table,
)
from topicmill.jobs import related_refresh
from topicmill.jobs.index import index_documents
from topicmill.jobs.neighbors import relate_papers
from topicmill.plans import search

BODIES = [
    "sail mast rope",
    "sail mast keel",
    "rope knot line",
    "knot line hook",
    "hook fish keel",
]


def papers(path, title="", **projects):
    rows = (
        (str(doc_id), project, "paper", title, body, "en", None, 1, None)
        for project, bodies in projects.items()
        for doc_id, body in enumerate(bodies)
    )
    return write_table(path, "papers", rows)


def test_refresh_searches_only_changed_projects_even_after_crash(
    spark, tmp_path, output, monkeypatch
):
    updated_projects = {
        "same": BODIES,
        "edited": [None, *BODIES[1:]],
        "shrunk": BODIES[:-1],
        "new": BODIES,
    }
    before_path = papers(
        tmp_path / "before",
        **dict.fromkeys(["same", "edited", "shrunk", "gone"], BODIES),
    )
    after_path = papers(tmp_path / "after", **updated_projects)
    related_refresh.refresh_related(spark, before_path, output)
    with crash_before_publishing("related", 2), pytest.raises(InjectedFailure):
        related_refresh.refresh_related(spark, after_path, output)
    expected = collect_rows(relate_papers(spark, after_path, f"{output}/anew"))
    assert_same_rows(
        collect_rows(related_refresh.refresh_related(spark, after_path, output)),
        expected,
    )
    searched = {
        row.project_id: row.searched
        for row in read_snapshot_rows(spark, f"{output}/related_projects")
    }
    assert searched == {project: project != "same" for project in updated_projects}

    def fail_if_called(*args):
        raise InjectedFailure

    monkeypatch.setattr(related_refresh, "project_weights", fail_if_called)
    retitled_path = papers(tmp_path / "retitled", "Another title", **updated_projects)
    assert_same_rows(
        collect_rows(related_refresh.refresh_related(spark, retitled_path, output)),
        expected,
    )
    with pytest.raises(InjectedFailure):
        related_refresh.refresh_related(spark, retitled_path, output, count=2)
