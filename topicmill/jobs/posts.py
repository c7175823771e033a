"""Jobs that ingest raw posts and extract features from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.posts import newsgroup_names
from topicmill.jobs.stem_vectors import StemVectors
from topicmill.operators import tfidf
from topicmill.operators.posts import parse_posts, extract_post_terms
from topicmill.sources import post_tree
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES
from topicmill.sources.workspace import materialize


def unpack_posts(spark: SparkSession, posts: str, tree: str) -> None:
    """Write a table of post files to a directory tree, with one text file per row."""
    post_tree.write_tree(POST_FILES.read(spark, posts, spread=True), tree)


def ingest_posts(spark: SparkSession, tree: str, output: str) -> DataFrame:
    """Incrementally ingest posts from a directory tree, skipping files processed by previous runs.

    Appends to ``posts``, which is returned, and to ``rejected_files``. A file is accepted if its name
    is 1 to 18 digits and it contains an empty line and a Message-ID.
    """
    posts_table = SnapshotTable(spark, f"{output}/posts")
    rejected_table = SnapshotTable(spark, f"{output}/rejected_files")
    listing = post_tree.list_tree(spark, tree)
    for table in (posts_table, rejected_table):
        if table.latest():
            listing = listing.join(table.read(), "file_path", "left_anti")
    files = materialize(post_tree.read_files(listing, tree))
    parsed = (
        parse_posts(files)
        .withColumn(
            "post_id",
            F.regexp_extract("file_path", r"(?:^|/)([0-9]{1,18})\z", 1).try_cast(
                "bigint"
            ),
        )
        .withColumn("reason", F.expr("IF(post_id IS NULL, 'bad_file_name', reason)"))
        .withColumn("newsgroup_names", newsgroup_names("newsgroups"))
    )
    rejected_table.append(
        parsed.filter("reason IS NOT NULL").select(*files.columns, "reason")
    )
    columns = [
        "message_id",
        "subject",
        "sender",
        "newsgroups",
        "newsgroup_names",
        "headers",
        "body",
    ]
    return posts_table.append(
        parsed.filter("reason IS NULL").select(
            "file_path", "folder", "post_id", *columns
        )
    )


def build_vocabulary(
    spark: SparkSession, posts: str, output: str, size: int = 1 << 18
) -> DataFrame:
    """Index the most frequent terms found in at least two and at most half of the posts. Publishes ``vocabulary``."""
    files = POST_FILES.read(spark, posts, spread=True)
    vocabulary = tfidf.vocabulary(
        tfidf.term_counts(extract_post_terms(files)), files.count()
    ).filter(f"term_index < {size}")
    columns = ["term", "int(term_index) AS term_index", "occurrences", "df"]
    return SnapshotTable(spark, f"{output}/vocabulary").publish(
        vocabulary.selectExpr(*columns)
    )


def build_stem_vectors(spark: SparkSession, posts: str, output: str) -> DataFrame:
    """Build the stem counts and TF-IDF vectors used to train the clustering and topic models.

    Publishes ``stem_counts``, ``vocabulary`` and ``vectors``. Jobs with the same output path reuse them.
    """
    return StemVectors.build(spark, posts, output).vectors
