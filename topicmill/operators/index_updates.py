"""Partial updates: changing some fields of an indexed document and keeping the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions import json_fields
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.operators.index_writes import JSON_FIELD_NAMES, extract_document_fields
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import salted_join


def get_document_lifetimes(
    papers: DataFrame, writes: DataFrame | None = None
) -> DataFrame:
    """Return every stored or written document with the timestamps of its first and latest write, if any."""
    stored = papers.selectExpr(*PAPER_KEY, "true AS stored")
    if writes is None:
        return stored.selectExpr(
            "*", "timestamp(NULL) AS created_at", "timestamp(NULL) AS replaced_at"
        )
    write_times = writes.selectExpr(
        *PAPER_KEY, "first_sent_at AS created_at", "winner.sent_at AS replaced_at"
    )
    return stored.join(write_times, PAPER_KEY, "full")


def parse_updates(updates: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Deduplicate and parse updates, validating them against the output of :func:`get_document_lifetimes`.

    Each document column gets its new value and a ``sets_<column>`` flag; a JSON null sets the column to null.
    A later replacement of the document makes the flags and ``survives`` false. ``reason`` holds the rejection
    reason, if any: ``bad_json``, ``no_doc_object``, ``unknown_document`` or ``not_yet_created``.
    """
    json_fields.allow_duplicate_json_keys(updates.sparkSession)
    joined = salted_join(updates.distinct(), lifetimes, PAPER_KEY, "left")
    parsed = with_pushdown_barrier(
        joined, "patch", json_fields.parse_json_object("patch_json")
    )
    parsed = with_pushdown_barrier(
        parsed, "doc", json_fields.object_field("patch", "doc")
    ).withColumns(extract_document_fields("doc"))
    not_superseded = F.expr("replaced_at IS NULL OR sent_at >= replaced_at")
    update_flags = {
        f"sets_{column}": not_superseded
        & (F.isnotnull(column) | json_fields.is_null_field("doc", field_name))
        for column, field_name in JSON_FIELD_NAMES.items()
    }
    reason = F.expr(
        """CASE WHEN patch IS NULL THEN 'bad_json' WHEN doc IS NULL THEN 'no_doc_object'
                            WHEN stored THEN NULL WHEN created_at IS NULL THEN 'unknown_document'
                            WHEN sent_at < created_at THEN 'not_yet_created' END"""
    )
    status_columns = {**update_flags, "survives": not_superseded, "reason": reason}
    return parsed.withColumns(status_columns).select(
        *updates.columns, *JSON_FIELD_NAMES, *status_columns
    )


def get_rejected_updates(parsed_updates: DataFrame) -> DataFrame:
    """Return the rejected updates with their original columns and rejection ``reason``."""
    columns = [
        "update_id",
        *PAPER_KEY,
        "patch_json",
        "sent_at",
        "received_at",
        "reason",
    ]
    return parsed_updates.filter("reason IS NOT NULL").select(columns)


def apply_updates(index: DataFrame, parsed_updates: DataFrame) -> DataFrame:
    """Apply valid updates from :func:`parse_updates`, last-write-wins per field. Each one increments the version."""
    latest_value_aggs = (
        F.expr(
            f"max(IF(sets_{column}, struct(sent_at, update_id, {column} AS value), NULL)) AS _new_{column}"
        )
        for column in JSON_FIELD_NAMES
    )
    changes = (
        parsed_updates.filter("reason IS NULL")
        .groupBy(PAPER_KEY)
        .agg(
            F.expr("count(*) AS _updates"),
            F.expr("max(sent_at) AS _updated_at"),
            *latest_value_aggs,
        )
    )
    columns = {
        column: F.expr(f"IF(_new_{column} IS NULL, {column}, _new_{column}.value)")
        for column in JSON_FIELD_NAMES
    }
    columns["doc_version"] = F.expr("doc_version + coalesce(_updates, 0)")
    columns["indexed_at"] = F.greatest("indexed_at", "_updated_at")
    return (
        index.join(changes, PAPER_KEY, "left")
        .withColumns(columns)
        .select(index.columns)
    )


def apply_cluster_assignments(index: DataFrame, assignments: DataFrame) -> DataFrame:
    """Update ``cluster_no`` in the index from at most one assignment per document. Unknown documents are ignored."""
    joined = index.join(
        assignments.selectExpr(*PAPER_KEY, "cluster_no AS _assigned"), PAPER_KEY, "left"
    )
    return with_assigned_cluster(joined, "_assigned").select(index.columns)


def with_assigned_cluster(documents: DataFrame, assignment_col: str) -> DataFrame:
    """Set ``cluster_no`` from ``assignment_col`` where that is non-null. Increment the version only on a change."""
    is_changed_sql = (
        f"{assignment_col} IS NOT NULL AND NOT {assignment_col} <=> cluster_no"
    )
    return documents.withColumns(
        {
            "cluster_no": F.coalesce(assignment_col, "cluster_no"),
            "doc_version": F.expr(f"doc_version + int({is_changed_sql})"),
        }
    )
