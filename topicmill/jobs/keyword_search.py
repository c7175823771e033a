"""Jobs that index each project's documents for keyword search and rank results with BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.numbers import score_desc
from topicmill.functions.text import bag_of_words, words
from topicmill.operators import tfidf
from topicmill.operators.frames import with_pushdown_barrier, create_local_df
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import lookup_join, top_n_per_group
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import PAPERS, SEARCH_QUERIES, fingerprint
from topicmill.sources.workspace import materialize, release

# k1 controls term frequency saturation; b controls document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75


def build_search_index(spark: SparkSession, papers: str, output: str) -> DataFrame:
    """Build an inverted index of document titles and bodies, without stop word removal or stemming.

    Publishes ``projects`` (count and mean length of documents with terms), then ``postings`` (term frequency and
    document length per term and document). Searches see a build only after both tables are published.
    """
    documents = PAPERS.read(spark, papers, spread=True)
    label = fingerprint(documents)
    tokenised = with_pushdown_barrier(
        documents, "terms", words(F.concat_ws(" ", "title", "body"))
    ).filter("size(terms) > 0")
    term_counts = materialize(
        tokenised.select(
            *PAPER_KEY,
            F.size("terms").alias("length"),
            bag_of_words("terms").alias("bag"),
        )
    )
    project_stats = term_counts.groupBy("project_id").agg(
        F.expr("count(*) AS documents"), F.expr("avg(length) AS mean_length")
    )
    SnapshotTable(spark, f"{output}/projects").publish_once(
        label, lambda: project_stats
    )
    # Sort by project first so a single-project search can skip other projects' files.
    postings = term_counts.selectExpr(*PAPER_KEY, "length", "inline(bag)").orderBy(
        "project_id", "term", "doc_id"
    )
    published = SnapshotTable(spark, f"{output}/postings").publish_once(
        label, lambda: postings
    )
    release(term_counts)
    return published


def search_project(
    spark: SparkSession, index: str, project_id: str, text: str, count: int = 10
) -> DataFrame:
    """Return one project's top-ranked documents for a query, using the output of build-search-index."""
    query = create_local_df(spark, [(0, text)], SEARCH_QUERIES.columns)
    return (
        _search(index, query, count, F.col("project_id") == project_id)
        .drop("search_id")
        .orderBy("rank")
    )


def search_all_projects(
    spark: SparkSession, index: str, searches: str, count: int = 10
) -> DataFrame:
    """Return the top-ranked documents per project for each query in a table, using the output of build-search-index."""
    return _search(index, SEARCH_QUERIES.read(spark, searches), count, F.lit(True))


def _search(
    index: str, searches: DataFrame, count: int, project_filter: Column
) -> DataFrame:
    postings, projects = (
        SnapshotTable(searches.sparkSession, f"{index}/{name}")
        for name in ("postings", "projects")
    )
    snapshot = postings.latest()
    query_terms = tfidf.distinct_terms(
        searches.select("search_id", words("query_text").alias("terms"))
    )
    matched_postings = materialize(
        lookup_join(
            postings.read(snapshot).filter(project_filter),
            query_terms.select("term").distinct(),
            ["term"],
        )
    )
    doc_frequencies = matched_postings.groupBy("project_id", "term").agg(
        F.expr("count(*) AS df")
    )
    term_stats = doc_frequencies.join(
        projects.read(projects.find(snapshot.label)).filter(project_filter),
        "project_id",
    )

    length_norm_expr = (
        f"{BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / mean_length)"
    )
    term_score_expr = f"ln(1 + (documents - df + 0.5D) / (df + 0.5D)) * occurrences / (occurrences + {length_norm_expr}) AS part"
    term_scores = lookup_join(
        matched_postings, term_stats, ["project_id", "term"], popularity="df"
    ).selectExpr(*PAPER_KEY, "term", term_score_expr)
    scores = (
        lookup_join(term_scores, query_terms, ["term"])
        .groupBy("search_id", *PAPER_KEY)
        .agg(F.expr("sum(part) AS score"))
    )
    top_hits = top_n_per_group(
        scores, ["search_id", "project_id"], [score_desc("score"), "doc_id"], count
    )
    return top_hits.select("search_id", "project_id", "rank", "doc_id", "score")
