"""Document version history: request outcomes and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.index_writes import parse_requests
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import running
from topicmill.sources.workspace import materialize


def get_request_outcomes(papers: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's outcome: ``created`` or ``replaced`` with the resulting version, or its rejection reason."""
    parsed = materialize(
        parse_requests(requests)
        .select(*PAPER_KEY, "sent_at", "request_id", "reason")
        .distinct()
    )
    # The stored document sorts first in its history because its timestamp is null.
    events = papers.selectExpr(*PAPER_KEY, "doc_version", "1L AS writes").unionByName(
        parsed.filter("reason IS NULL").selectExpr(
            *PAPER_KEY, "1L AS doc_version", "1L AS writes", "sent_at", "request_id"
        ),
        allowMissingColumns=True,
    )
    accepted = (
        running(
            events, PAPER_KEY, ["sent_at", "request_id"], sums=["doc_version", "writes"]
        )
        .filter("request_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "IF(writes = 1, 'created', 'replaced') AS outcome",
            "doc_id",
            "doc_version",
        )
    )
    rejected = parsed.filter("reason IS NOT NULL").selectExpr(
        "request_id", "reason AS outcome"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def fetch_as_of(
    lookups: DataFrame, papers: DataFrame, requests: DataFrame
) -> DataFrame:
    """Resolve each lookup against the stored paper and the valid requests sent at or before ``asked_at``.

    Writes and lookups are merged into one timeline per document and scanned once, which avoids a
    many-to-many join between them.
    """
    stored = papers.selectExpr(
        *PAPER_KEY,
        "doc_version",
        "struct(timestamp(NULL) AS sent_at, bigint(NULL) AS request_id, title) AS seen",
    )
    write_events = (
        parse_requests(requests)
        .filter("reason IS NULL")
        .select(*PAPER_KEY, "sent_at", "request_id", "title")
        .distinct()
        .withColumn("seen", F.struct("sent_at", "request_id", "title"))
        .selectExpr(
            *PAPER_KEY, "1L AS doc_version", "seen", "sent_at AS moment", "request_id"
        )
    )
    lookup_events = lookups.selectExpr(
        *PAPER_KEY, "0L AS doc_version", "asked_at AS moment", "lookup_id"
    )
    events = stored.unionByName(write_events, allowMissingColumns=True).unionByName(
        lookup_events, allowMissingColumns=True
    )
    # Nulls sort first: the stored paper precedes everything, and requests precede lookups with the same timestamp.
    return (
        running(
            events,
            PAPER_KEY,
            ["moment", "lookup_id", "request_id"],
            sums=["doc_version"],
            maxima=["seen"],
        )
        .filter("lookup_id IS NOT NULL")
        .selectExpr(
            "lookup_id",
            "seen IS NOT NULL AS found",
            "seen.request_id",
            "seen.title",
            "IF(seen IS NULL, NULL, doc_version) AS doc_version",
        )
    )
