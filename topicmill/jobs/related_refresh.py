"""Job that incrementally refreshes related papers as the index changes.

Stem weights are computed per project, so a new document affects all cosine similarities in its project and none in
others. Each project is therefore recomputed in full, but only if its content hash has changed since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.papers import PAPER_KEY, project_weights
from topicmill.operators.related import find_related_papers
from topicmill.operators.skew import Lookup
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import PAPERS

_RELATED_COLUMNS = [*PAPER_KEY, "rank", "related_id", "cosine"]
_FINGERPRINT_COLUMNS = ["project_id", "papers", "digest"]


def refresh_related(
    spark: SparkSession,
    papers: str,
    output: str,
    count: int = 3,
    target_pct: float = 95.0,
) -> DataFrame:
    """Refresh related papers, recomputing only projects with inserted, updated or deleted documents.

    Publishes ``related_projects`` (with a ``searched`` flag per project), then ``related``, which references that
    snapshot, so a run that fails between the two has no effect. Updates to fields other than ``body`` and ``lang``
    are ignored. Changing ``count`` or ``target_pct`` triggers a full refresh.
    """
    related_table, projects_table = (
        SnapshotTable(spark, f"{output}/{name}")
        for name in ("related", "related_projects")
    )
    documents = PAPERS.read(spark, papers, spread=True)
    snapshot = related_table.latest()
    settings = [count, target_pct]
    is_reusable = snapshot is not None and snapshot.details.get("settings") == settings
    previous_states = (
        projects_table.read(projects_table.at(snapshot.details["projects"]))
        if is_reusable
        else None
    )
    project_states = projects_table.publish(
        _detect_project_changes(documents, previous_states)
    ).drop("digest")
    state_lookup = Lookup(
        project_states, ["project_id"], "papers", searched=F.count_if("searched")
    )

    results = (
        state_lookup.join(related_table.read(snapshot))
        .filter("NOT searched")
        .select(_RELATED_COLUMNS)
        if is_reusable
        else None
    )
    if results is None or state_lookup.measured["searched"]:
        weights = project_weights(state_lookup.join(documents).filter("searched"))
        recomputed = find_related_papers(weights, count, target_pct / 100).select(
            _RELATED_COLUMNS
        )
        results = recomputed if results is None else results.union(recomputed)
    return related_table.publish(
        results, settings=settings, projects=projects_table.current().version
    )


def _detect_project_changes(papers: DataFrame, before: DataFrame | None) -> DataFrame:
    """Return each project's ``papers`` count and content ``digest``, with ``searched`` set if it needs recomputing."""
    digest = F.expr(
        "bit_xor(xxhash64(doc_id, coalesce(lang, ''), coalesce(body, ''))) AS digest"
    )
    fingerprints = papers.groupBy("project_id").agg(
        F.expr("count(*) AS papers"), digest
    )
    if before is None:
        return fingerprints.withColumn("searched", F.lit(True))
    return fingerprints.join(
        before.selectExpr(*_FINGERPRINT_COLUMNS, "false AS searched"),
        _FINGERPRINT_COLUMNS,
        "left",
    ).fillna(True, "searched")
