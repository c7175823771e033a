"""Parsing raw post files and reducing them to messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions import posts
from topicmill.functions.stemming import stem_words
from topicmill.functions.text import bag_of_words, english_terms
from topicmill.functions.times import DAY_MICROS
from topicmill.operators.frames import with_pushdown_barrier

# The headers that get a column of their own.
HEADER_COLUMNS = {
    "message_id": "Message-ID",
    "subject": "Subject",
    "sender": "From",
    "newsgroups": "Newsgroups",
    "date": "Date",
    "lines": "Lines",
    "cites": "References",
}


def parse_posts(files: DataFrame) -> DataFrame:
    """Add ``body``, all ``headers`` and a column for each common one. Unused columns cost nothing.

    ``reason`` tells why a file is no message: ``no_empty_line`` or ``no_message_id``; else it is null.
    """
    columns = {
        column: posts.header("_head", name) for column, name in HEADER_COLUMNS.items()
    }
    reason = "CASE WHEN _head IS NULL THEN 'no_empty_line' WHEN coalesce(message_id, '') = '' THEN 'no_message_id' END"
    return (
        with_pushdown_barrier(files, "_head", posts.extract_header_block("raw_text"))
        .withColumns(
            {
                **columns,
                "headers": posts.headers("_head"),
                "body": posts.body("raw_text"),
            }
        )
        .withColumn("reason", F.expr(reason))
        .drop("_head")
    )


def extract_post_bodies(files: DataFrame) -> DataFrame:
    """Replace ``raw_text`` by ``text``, the body; null for a file without one."""
    return files.withColumn("text", posts.body("raw_text")).drop("raw_text")


def extract_post_terms(files: DataFrame) -> DataFrame:
    """Replace ``raw_text`` by ``terms``: the words of the body without English stop words, in order."""
    return files.withColumn("terms", english_terms(posts.body("raw_text"))).drop(
        "raw_text"
    )


def extract_post_stems(files: DataFrame) -> DataFrame:
    """Like :func:`post_terms`, with each term replaced by its English stem."""
    return extract_post_terms(files).withColumn(
        "terms", stem_words(F.col("terms"), F.lit("en"))
    )


def split_by_age(
    rows: DataFrame, days: float, time: str = "modified_at"
) -> tuple[DataFrame, DataFrame]:
    """The older rows, and those that arrived less than ``days`` before the newest one."""
    newest = rows.selectExpr(f"coalesce(unix_micros(max({time})), 0)").first()[0]
    is_new = F.expr(f"{time} > timestamp_micros({newest - round(days * DAY_MICROS)}L)")
    return rows.filter(~is_new), rows.filter(is_new)


def build_header_table(files: DataFrame) -> DataFrame:
    """One row per file and header name, with the first value and the number of repeats."""
    listed = with_pushdown_barrier(
        files, "headers", posts.headers(posts.extract_header_block("raw_text"))
    )
    return (
        listed.selectExpr(
            "file_path", "headers.name AS names", "headers.value AS texts"
        )
        .select("*", F.inline(bag_of_words("names")))
        .selectExpr(
            "file_path",
            "term AS header_name",
            "element_at(texts, int(array_position(names, term))) AS header_value",
            "occurrences",
        )
    )


def parse_posting_times(files: DataFrame) -> DataFrame:
    """Each post's Date header as a UTC time, with a ``status``: ok, zone_assumed, missing or invalid."""
    return (
        with_pushdown_barrier(
            parse_posts(files), "fields", posts.parse_date_header("date")
        )
        .withColumns(
            {
                "clock": posts.wall_clock_timestamp("fields"),
                "east": posts.utc_offset_minutes("fields"),
            }
        )
        .selectExpr(
            "file_path",
            """CASE WHEN clock IS NULL THEN IF(date IS NULL, 'missing', 'invalid')
                    WHEN east IS NULL THEN 'zone_assumed' ELSE 'ok' END AS status""",
            "timestamp_seconds(unix_seconds(clock) - 60 * coalesce(east, 0)) AS posted_at",
        )
    )


def deduplicate_messages(files: DataFrame) -> DataFrame:
    """One row per message: its earliest file, how many files and which folders hold it, and if they agree."""
    copies = (
        parse_posts(files)
        .filter("reason IS NULL")
        .withColumn("digest", F.sha2("raw_text", 256))
    )
    return copies.groupBy("message_id").agg(
        F.expr("min(struct(modified_at, file_path)).file_path AS kept_path"),
        F.expr("count(*) AS files"),
        F.expr("array_join(sort_array(collect_set(folder)), ',') AS folders"),
        F.expr("min(digest) = max(digest) AS identical"),
    )


def profile_folders(files: DataFrame) -> DataFrame:
    """Size and damage of each folder."""
    line_feeds = r"octet_length(body) - octet_length(replace(body, '\n'))"
    stated_lines = r"int(regexp_substr(lines, '^[0-9]{1,9}\\z'))"
    return (
        parse_posts(files)
        .withColumn("groups", posts.newsgroup_names("newsgroups"))
        .groupBy("folder")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(octet_length(raw_text)) AS total_bytes"),
            F.expr("bigint(max(octet_length(raw_text))) AS max_bytes"),
            F.expr("count_if(body IS NULL) AS unsplit"),
            F.expr(r"count_if(body NOT RLIKE '[^ \t\n]') AS blank_bodies"),
            F.expr("count_if(size(groups) > 1) AS crossposts"),
            F.expr(f"count_if({stated_lines} != {line_feeds}) AS wrong_lines"),
        )
    )
