"""Reconstruct discussion threads by resolving each message's parent and root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.posts import extract_message_ids
from topicmill.operators.posts import parse_posts
from topicmill.operators.skew import Lookup, lookup_join
from topicmill.sources.workspace import materialize

# Pointer jumps per iteration when the links are small enough to broadcast, so that extra jumps need no shuffle.
MAX_BROADCAST_JUMPS = 7


def extract_reply_links(files: DataFrame) -> DataFrame:
    """Return each ``message_id`` with its ``parent_id``: the last other known message its earliest file references."""
    messages = materialize(
        parse_posts(files)
        .filter("reason IS NULL")
        .groupBy("message_id")
        .agg(
            extract_message_ids(
                F.expr("min(struct(modified_at, file_path, cites)).cites")
            ).alias("cited")
        )
    )
    citations = messages.selectExpr(
        "message_id", "posexplode_outer(cited) AS (pos, cited_id)"
    )
    known_ids = messages.selectExpr("message_id AS cited_id", "true AS known")
    return (
        lookup_join(citations, known_ids, ["cited_id"], "left")
        .groupBy("message_id")
        .agg(
            F.expr(
                "max_by(cited_id, IF(known AND cited_id != message_id, pos, NULL)) AS parent_id"
            )
        )
    )


def find_thread_roots(links: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` to (``message_id``, ``parent_id``); both are null if the parent chain has a cycle.

    Uses pointer jumping: each message replaces its ancestor pointer with that ancestor's pointer, so the
    number of iterations is logarithmic in the maximum thread depth. If an iteration resolves no new
    messages, the remaining ones can never reach a root and the loop stops.
    """
    pointers = links.selectExpr(
        "message_id",
        "parent_id",
        "coalesce(parent_id, message_id) AS ancestor",
        "IF(parent_id IS NULL, 0L, 1L) AS depth",
        "parent_id IS NULL AS at_root",
    )
    prev_unresolved_count = None
    while True:
        ancestor_lookup = Lookup(
            pointers.selectExpr(
                "message_id AS ancestor",
                "struct(parent_id, ancestor, depth, at_root) AS next",
            ),
            ["ancestor"],
            unresolved=F.expr("count_if(NOT next.at_root)"),
        )
        pointers = ancestor_lookup.table.selectExpr("ancestor AS message_id", "next.*")
        if ancestor_lookup.measured["unresolved"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = ancestor_lookup.measured["unresolved"]
        pending = pointers.filter("NOT at_root")
        for _ in range(MAX_BROADCAST_JUMPS if ancestor_lookup.is_small else 1):
            pending = ancestor_lookup.join(pending).selectExpr(
                "message_id",
                "parent_id",
                "next.ancestor",
                "depth + next.depth AS depth",
                "next.at_root",
            )
        pointers = pointers.filter("at_root").unionByName(pending)
    return pointers.selectExpr(
        "message_id",
        "parent_id",
        "IF(at_root, ancestor, NULL) AS root_id",
        "IF(at_root, depth, NULL) AS depth",
    )
