"""Queries on the structure of the post corpus: files, headers, dates, duplicates and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicmill.jobs import posts as jobs
from topicmill.operators import posts, threads
from topicmill.sources.tables import POST_FILES
from topicmill.sources.workspace import new_temp_location


def post_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the posts table into a directory tree of text files, ingest it and return the accepted posts."""
    output_path = new_temp_location(spark, "post-ingest")
    jobs.unpack_posts(spark, POST_FILES.location(data_dir), f"{output_path}/tree")
    return jobs.ingest_posts(spark, f"{output_path}/tree", output_path).drop(
        "newsgroup_names", "headers"
    )


def post_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's headers by lowercase name, handling folded and repeated headers."""
    return posts.build_header_table(POST_FILES.load(spark, data_dir, spread=True))


def post_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the various Date header formats into UTC timestamps."""
    return posts.parse_posting_times(POST_FILES.load(spark, data_dir, spread=True))


def post_message_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cross-posted and redelivered posts to one row per message."""
    return posts.deduplicate_messages(POST_FILES.load(spark, data_dir, spread=True))


def post_corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and data quality metrics for each newsgroup folder."""
    return posts.profile_folders(POST_FILES.load(spark, data_dir, spread=True))


def post_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's parent, thread root and depth in the thread."""
    return threads.find_thread_roots(
        threads.extract_reply_links(POST_FILES.load(spark, data_dir, spread=True))
    )
