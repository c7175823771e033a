"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the input tables. Empty input
produces empty output. Extra columns pass through regardless of name, except that the last stage overwrites ``ids``,
``decoded`` and ``n_tokens``. Null ids and nulls in other columns are preserved.
Duplicate rows are treated identically until the second stage deduplicates them. Texts are never truncated on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.llm import (
    decontamination,
    near_duplicates,
    quality_classifier,
    repeated_text,
    sentence_pieces,
)
from topicmill.llm.queries import training_labels
from topicmill.llm.tables import BENCHMARK
from topicmill.sources.tables import DOCUMENTS
from topicmill.sources.workspace import materialize, release


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-scoring ones. Keep all if none are labelled."""
    return quality_classifier.fit(docs, training_labels(spark, sf_dir)).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each class of exact and near duplicates. Null and empty texts form one class."""
    return near_duplicates.deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 200-byte substrings and recompute ``n_chars``. Documents emptied by this are dropped."""
    return repeated_text.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match a benchmark item. Null and empty texts never match."""
    return decontamination.remove_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, ``n_tokens`` and ``decoded`` text. A null text yields no ids."""
    return sentence_pieces.encode(docs, with_decoded=True).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result to the shared directory for the next stage to read."""
    docs = DOCUMENTS.load(spark, sf_dir, spread=True)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
