"""Streaming jobs for posts and sentences. Late-arriving rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.text import lower
from topicmill.functions.times import utc_date
from topicmill.operators import tfidf
from topicmill.operators.papers import content_stems
from topicmill.operators.posts import parse_posts, extract_post_terms
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES, TOKEN_ROWS
from topicmill.streaming.inbox import drain, drain_to_table

_MESSAGE_COLUMNS = ("modified_at", "file_path", "subject", "body")
_MESSAGE_DEDUP_AGGS = {
    name: f"min(struct({', '.join(_MESSAGE_COLUMNS)})).{name}"
    for name in _MESSAGE_COLUMNS
} | {"files": "sum(files)"}
_TERM_TOTAL_AGGS = {
    "occurrences": "sum(occurrences)",
    "df": "sum(df)",
    "first_day": "min(first_day)",
}


def ingest_messages(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Deduplicate incoming post files by Message-ID, keeping the earliest file's row and a total file count.

    Maintains ``messages`` and ``rejected_files``.
    """
    messages_table = SnapshotTable(spark, f"{output}/messages")
    rejected_table = SnapshotTable(spark, f"{output}/rejected_files")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = parse_posts(batch_df)
        rejected_table.append(
            parsed_df.filter("reason IS NOT NULL").select(*batch_df.columns, "reason"),
            label,
        )
        deduplicated_df = _aggregate_by_key(
            parsed_df.filter("reason IS NULL").withColumn("files", F.lit(1)),
            "message_id",
            _MESSAGE_DEDUP_AGGS,
        )
        messages_table.accumulate(
            deduplicated_df, ["message_id"], _MESSAGE_DEDUP_AGGS, label
        )

    drain(POST_FILES.stream(spark, inbox), output, "messages", process_batch)
    return messages_table.read()


def count_terms(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Update each term's occurrence count, document frequency and first-seen date as posts arrive.

    Maintains ``term_counts``. IDF depends on the total post count, so it is computed at read time and
    each batch writes only the terms it contains.
    """
    table = SnapshotTable(spark, f"{output}/term_counts")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        latest = table.latest()
        total_posts = batch_df.count() + (latest.details["posts"] if latest else 0)
        terms_df = extract_post_terms(batch_df).withColumn(
            "first_day", utc_date("modified_at")
        )
        counts_df = tfidf.term_counts(terms_df).withColumn("df", F.lit(1))
        table.accumulate(
            _aggregate_by_key(counts_df, "term", _TERM_TOTAL_AGGS),
            ["term"],
            _TERM_TOTAL_AGGS,
            label,
            posts=total_posts,
        )

    drain(POST_FILES.stream(spark, inbox), output, "term_counts", process_batch)
    snapshot = table.latest()
    return table.read(snapshot).withColumn("idf", tfidf.idf(snapshot.details["posts"]))


def stem_sentences(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Lowercase incoming tokens, remove language-specific stop words and stem the rest.

    Appends to ``sentence_stems`` through Spark's file sink; the output is read as plain Parquet.
    """
    tokens = F.transform(
        F.array_remove(F.array_compact("raw_tokens"), ""), lambda token: lower(token)
    )
    stems_df = TOKEN_ROWS.stream(spark, inbox).select(
        "sentence_id", "label", content_stems(tokens).alias("stems")
    )
    return drain_to_table(stems_df, output, "sentence_stems")


def _aggregate_by_key(df: DataFrame, key: str, aggregates: dict[str, str]) -> DataFrame:
    return df.groupBy(key).agg(
        *(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    )
