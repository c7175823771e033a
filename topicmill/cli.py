"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicmill.jobs import (
    feature_model,
    folders,
    index,
    keyed_index,
    keyword_search,
    named_tables,
    neighbors,
    papers,
    post_clusters,
    posts,
    recluster,
    related_refresh,
    text,
    topics,
    vectors,
    word_vectors,
)
from topicmill.plans import catalog
from topicmill.streaming import index as index_streams
from topicmill.streaming import text as text_streams
from topicmill.streaming import topics as topic_streams
from topicmill.streaming import vectors as vector_streams
from topicmill.streaming import word_vectors as word_streams

# Spark config defaults, applied unless overridden at submit time.
DEFAULT_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> DataFrame:
    """Run a predefined query on a directory of tables.

    If an output path is given, the result is written there as Parquet. The path must not already exist.
    """
    queries = catalog.queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name}; query --help lists them")
    result_df = queries[name](spark, data_dir)
    if not output:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


COMMANDS = (
    query,
    text.filter_stop_words,
    text.extend_stop_list,
    text.filter_with_stop_list,
    text.stem_word_lists,
    text.build_stem_vocabulary,
    text.prepare_papers,
    vectors.transform_vectors,
    vectors.cluster_vectors,
    vectors.refine_class_centres,
    vectors.assign_vectors,
    vectors.fit_projection,
    vectors.project_vectors,
    vectors.fit_mixture,
    vectors.score_memberships,
    index.index_documents,
    index.index_by_week,
    index.update_documents,
    index.replay_logs,
    index.merge_documents,
    index.fetch_document,
    index.fetch_documents,
    index.fetch_merged_documents,
    index.refresh_term_statistics,
    index.write_back_clusters,
    index.export_clusters,
    keyed_index.shard_index,
    keyed_index.list_shards,
    keyed_index.list_documents,
    keyed_index.write_document,
    keyed_index.write_documents,
    named_tables.name_table,
    named_tables.refresh_tables,
    named_tables.refresh_project,
    named_tables.read_table,
    named_tables.run_sql,
    named_tables.export_table,
    keyword_search.build_search_index,
    keyword_search.search_project,
    keyword_search.search_all_projects,
    neighbors.build_vector_index,
    neighbors.add_vectors,
    neighbors.find_neighbors,
    neighbors.link_vectors,
    neighbors.relate_papers,
    related_refresh.refresh_related,
    neighbors.build_text_index,
    neighbors.find_posts,
    papers.cluster_papers,
    papers.assign_unclustered,
    recluster.recluster_projects,
    posts.unpack_posts,
    posts.ingest_posts,
    posts.build_vocabulary,
    posts.build_stem_vectors,
    feature_model.fit_feature_model,
    feature_model.vectorize_texts,
    folders.fit_folder_model,
    folders.file_posts,
    post_clusters.cluster_posts,
    post_clusters.assign_posts,
    post_clusters.report_trends,
    post_clusters.build_post_tree,
    post_clusters.route_posts,
    post_clusters.compare_methods,
    topics.learn_topics,
    topics.list_stem_probabilities,
    topics.infer_mixtures,
    topics.infer_new_mixtures,
    topics.select_topic_count,
    word_vectors.learn_word_vectors,
    word_vectors.embed_posts,
    word_vectors.embed_new_posts,
    word_vectors.cluster_posts_by_meaning,
    text_streams.ingest_messages,
    text_streams.count_terms,
    text_streams.stem_sentences,
    index_streams.upsert_documents,
    index_streams.set_clusters,
    index_streams.monitor_requests,
    vector_streams.watch_vectors,
    vector_streams.index_vectors,
    vector_streams.follow_centres,
    topic_streams.follow_topics,
    word_streams.follow_words,
)


def build_parser(jobs: Sequence[Callable] = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="topicmill", description="Prepare, index and cluster documents on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=description.splitlines()[0]
        )
        subparser.description, subparser.formatter_class = (
            description,
            argparse.RawDescriptionHelpFormatter,
        )
        if job is query:
            summaries = (
                f"  {name}: {query_fn.__doc__.splitlines()[0]}"
                for name, query_fn in catalog.queries().items()
            )
            subparser.epilog = "\n".join(["queries:", *summaries]).replace("``", "")
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(option, required=True)
        elif isinstance(default, bool):
            subparser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            subparser.add_argument(
                option,
                type=type(default[0]),
                nargs="+",
                default=default,
                help="default: %(default)s",
            )
        else:
            subparser.add_argument(
                option, type=type(default), default=default, help="default: %(default)r"
            )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = COMMANDS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    rows_to_show = options.pop("show")
    spark = (
        SparkSession.builder.appName(f"topicmill {job.__name__}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for name, value in DEFAULT_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    result_df = job(spark, **options)
    if result_df is not None and rows_to_show:
        result_df.show(rows_to_show, truncate=False)
