"""Requests that insert or wholly replace a document of the index, which is keyed by project and id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions import json_fields
from topicmill.operators.frames import with_pushdown_barrier, with_missing_columns
from topicmill.operators.papers import PAPER_KEY

# The columns that a request can fill, with the JSON field that each comes from.
JSON_FIELD_NAMES = {
    "title": "title",
    "body": "body",
    "lang": "lang",
    "cluster_no": "cluster",
}

# What an indexed document remembers of the request that last replaced it.
PROVENANCE_COLUMNS = {
    "request_id": "bigint",
    "sent_at": "timestamp",
    "doc_json": "string",
}


def extract_document_fields(fields: str) -> dict[str, Column]:
    """The document's columns from a parsed JSON object; null where a field is absent or of another type."""
    return {
        column: (
            json_fields.int_field
            if column == "cluster_no"
            else json_fields.string_field
        )(fields, name)
        for column, name in JSON_FIELD_NAMES.items()
    }


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``doc_id``, the document's columns and all its top-level ``fields``.

    ``reason`` tells why a request is invalid: ``no_project``, ``bad_json`` or ``bad_id``; else it is null.
    An id is a non-empty string or an integer.
    """
    json_fields.allow_duplicate_json_keys(requests.sparkSession)
    doc_id = F.coalesce(
        json_fields.string_field("fields", "id"),
        json_fields.integer_text("doc_json", "fields", "id"),
    )
    reason = """CASE WHEN project_id IS NULL THEN 'no_project' WHEN fields IS NULL THEN 'bad_json'
                     WHEN doc_id IS NULL OR doc_id = '' THEN 'bad_id' END"""
    parsed = with_pushdown_barrier(
        with_pushdown_barrier(
            requests, "fields", json_fields.parse_json_object("doc_json")
        ),
        "doc_id",
        doc_id,
    )
    return parsed.withColumns(
        {**extract_document_fields("fields"), "reason": F.expr(reason)}
    )


def get_rejected_requests(parsed: DataFrame) -> DataFrame:
    """The invalid requests as they were received, once each, with their ``reason``."""
    columns = [
        "request_id",
        "project_id",
        "doc_json",
        "sent_at",
        "received_at",
        "reason",
    ]
    return parsed.filter("reason IS NOT NULL").select(columns).distinct()


def get_latest_writes(parsed: DataFrame) -> DataFrame:
    """One row per document: the ``winner`` among its valid requests, their number and when they began.

    The winner is the request sent last, ties going to the greater id. Repeated rows do not change it,
    but they count in ``writes``, so drop them first where the number matters.
    """
    return (
        parsed.filter("reason IS NULL")
        .groupBy(PAPER_KEY)
        .agg(
            F.max(
                F.struct("sent_at", "request_id", "doc_json", *JSON_FIELD_NAMES)
            ).alias("winner"),
            F.expr("count(*) AS writes"),
            F.expr("min(sent_at) AS first_sent_at"),
        )
    )


def apply_writes(
    index: DataFrame, writes: DataFrame, count_superseded: bool = True
) -> DataFrame:
    """The index after :func:`latest_writes`. No old value of a replaced document survives.

    A winner that is no newer than the request a document already reflects leaves its fields alone. The
    version rises by all the ``writes`` or, without ``count_superseded``, by one for a replacement.
    """
    index = with_missing_columns(index, PROVENANCE_COLUMNS)
    replaces = F.expr(
        """winner IS NOT NULL AND (request_id IS NULL OR winner.sent_at > sent_at
                         OR winner.sent_at = sent_at AND winner.request_id > request_id)"""
    )
    new_values = dict.fromkeys(
        (name for name in index.columns if name not in (*PAPER_KEY, "doc_version")),
        "NULL",
    )
    new_values |= {
        name: f"winner.{name}" for name in (*JSON_FIELD_NAMES, *PROVENANCE_COLUMNS)
    }
    new_values |= {"doc_type": "'paper'", "indexed_at": "winner.sent_at"}
    columns = {
        name: F.expr(f"IF(_replaces, {value}, `{name}`)")
        for name, value in new_values.items()
    }
    versions = "coalesce(writes, 0)" if count_superseded else "int(_replaces)"
    # Unlike a full outer join, these two let a small batch be broadcast and the index stay where it is.
    writes = writes.select(*PAPER_KEY, "winner", "writes")
    return (
        index.join(writes, PAPER_KEY, "left")
        .unionByName(
            writes.join(index, PAPER_KEY, "left_anti"), allowMissingColumns=True
        )
        .withColumn("_replaces", replaces)
        .withColumns(
            {**columns, "doc_version": F.expr(f"coalesce(doc_version, 0) + {versions}")}
        )
        .drop("winner", "writes", "_replaces")
    )


def profile_field_types(requests: DataFrame) -> DataFrame:
    """Which JSON types each project's top-level fields have had, and which fields have had several."""
    return (
        parse_requests(requests)
        .filter("reason IS NULL")
        .select(
            "request_id", "project_id", json_fields.field_types("fields").alias("types")
        )
        .distinct()
        .selectExpr("project_id", "inline_outer(types) AS (field_name, json_type)")
        .groupBy("project_id", "field_name", "json_type")
        .agg(F.expr("count(*) AS requests"))
        .selectExpr(
            "*",
            "count_if(json_type != 'null') OVER (PARTITION BY project_id, field_name) > 1 AS conflicting",
        )
    )
