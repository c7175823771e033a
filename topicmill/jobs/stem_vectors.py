"""Stem count and TF-IDF vectors for posts, shared by the clustering and topic jobs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.arrays import list_rows, list_values
from topicmill.functions.text import bag_of_words
from topicmill.models.corpus import Corpus
from topicmill.operators import tfidf
from topicmill.operators.posts import extract_post_stems
from topicmill.operators.skew import fits_broadcast, lookup_join
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES, fingerprint
from topicmill.sources.workspace import materialize, release

_VECTOR_SCHEMA = (
    "file_path string, folder string, "
    "stems array<string>, stem_indices array<bigint>, occurrences array<bigint>, unit_weights array<double>"
)


@dataclass(frozen=True)
class StemVectors:
    """Published features for a set of posts. ``label`` identifies the posts they were built from.

    ``vectors`` has one row per post, with the parallel arrays ``stems``, ``stem_indices``, ``occurrences``
    and ``unit_weights``. ``vocabulary`` has one row per ``stem``, with its ``stem_index``, counts and ``idf``.
    """

    label: str
    vocabulary: DataFrame
    vectors: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, posts: str, output: str) -> StemVectors:
        files = POST_FILES.read(spark, posts, spread=True)
        return cls.of(files, fingerprint(files), output)

    @classmethod
    def of(cls, files: DataFrame, label: str, output: str) -> StemVectors:
        """Publish ``stem_counts``, ``vocabulary`` and ``vectors``, skipping any already published with ``label``."""

        def open_table(name: str) -> SnapshotTable:
            return SnapshotTable(files.sparkSession, f"{output}/{name}")

        stem_counts = open_table("stem_counts").publish_once(
            label, lambda: count_stems(files)
        )
        vocabulary = open_table("vocabulary").publish_once(
            label, lambda: _select_vocabulary(stem_counts)
        )
        return cls(
            label,
            vocabulary,
            open_table("vectors").publish_once(
                label, lambda: compute_stem_weights(stem_counts, vocabulary)
            ),
        )

    @classmethod
    def under_saved_vocabulary(
        cls, files: DataFrame, model: str, label: str
    ) -> StemVectors:
        """Vectorise new posts using the vocabulary published under ``model`` with the given ``label``."""
        vocabulary_table = SnapshotTable(files.sparkSession, f"{model}/vocabulary")
        vocabulary = vocabulary_table.read(vocabulary_table.find(label))
        # Materialize first: stemming and weighting in one task would start two Python workers per core and keep both alive.
        stem_counts = materialize(count_stems(files))
        vectors = materialize(compute_stem_weights(stem_counts, vocabulary))
        release(stem_counts)
        return cls(label, vocabulary, vectors)

    @property
    def non_zero(self) -> DataFrame:
        return self.vectors.filter("size(stem_indices) > 0")

    def corpus(self, values: str, *extra_cols: str) -> Corpus:
        """Return a corpus of ``unit_weights`` or ``occurrences`` vectors, excluding posts with no vocabulary stems."""
        vectors = self.non_zero.select("file_path", "stem_indices", values, *extra_cols)
        return Corpus(vectors, "file_path", "stem_indices", values)

    def named(self, rows: DataFrame) -> DataFrame:
        """Add ``stem`` by joining the vocabulary on ``term``, the models' column name for the stem index."""
        return rows.join(
            self.vocabulary.selectExpr("stem_index AS term", "stem"), "term"
        )


def count_stems(files: DataFrame) -> DataFrame:
    return extract_post_stems(files).select(
        "file_path", "folder", bag_of_words("terms").alias("bag")
    )


def _select_vocabulary(stem_counts: DataFrame) -> DataFrame:
    num_posts = stem_counts.count()
    vocabulary = tfidf.vocabulary(
        stem_counts.selectExpr("inline(bag)"), num_posts
    ).withColumn("idf", tfidf.idf(num_posts))
    return vocabulary.withColumnsRenamed({"term": "stem", "term_index": "stem_index"})


def compute_stem_weights(stem_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors from :func:`count_stems` output. The vocabulary may come from other posts.

    A vocabulary small enough to broadcast is applied map-side. A larger one is joined to the exploded counts.
    """
    idfs = vocabulary.select("stem", "stem_index", "idf")
    if not fits_broadcast(idfs):
        return _compute_weights_by_join(stem_counts, vocabulary)
    idf_table = idfs.toArrow().combine_chunks()
    counts = stem_counts.selectExpr(
        "file_path", "folder", "bag.term AS stems", "bag.occurrences AS occurrences"
    )
    return counts.mapInArrow(
        lambda batches: (_compute_batch_weights(batch, idf_table) for batch in batches),
        _VECTOR_SCHEMA,
    )


def _compute_batch_weights(
    posts: pa.RecordBatch, idf_table: pa.Table
) -> pa.RecordBatch:
    vocab_positions = (
        pc.index_in(posts["stems"].flatten(), idf_table["stem"])
        .fill_null(-1)
        .to_numpy()
    )
    matched_indices = np.flatnonzero(vocab_positions >= 0)
    row_indices = list_rows(posts["stems"])
    stems = idf_table.take(vocab_positions[matched_indices])
    counts = list_values(posts["occurrences"])[matched_indices]
    row_indices = row_indices[matched_indices]
    weights = counts * stems["idf"].to_numpy()
    flat_columns = {
        "stems": stems["stem"].combine_chunks(),
        "stem_indices": stems["stem_index"].combine_chunks(),
        "occurrences": counts,
        "unit_weights": weights
        / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    }
    offsets = np.searchsorted(row_indices, np.arange(len(posts) + 1)).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in flat_columns.items()
    }
    return pa.record_batch(
        {"file_path": posts["file_path"], "folder": posts["folder"], **list_columns}
    )


def _compute_weights_by_join(
    stem_counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    exploded_counts = stem_counts.selectExpr(
        "file_path", "folder", "inline_outer(bag) AS (stem, occurrences)"
    )
    entry_expr = "IF(idf IS NULL, NULL, struct(stem, stem_index, occurrences, occurrences * idf AS weight))"
    # Compute the L2 norm over the sorted array so the result is bitwise identical regardless of row order.
    return (
        lookup_join(
            exploded_counts,
            vocabulary.drop("occurrences"),
            ["stem"],
            "left",
            popularity="df",
        )
        .groupBy("file_path", "folder")
        .agg(F.expr(f"sort_array(collect_list({entry_expr})) AS entries"))
        .selectExpr(
            "file_path",
            "folder",
            "entries.stem AS stems",
            "entries.stem_index AS stem_indices",
            "entries.occurrences AS occurrences",
            """aggregate(entries.weight, 0D, (total, weight) -> total + weight * weight,
                         total -> transform(entries.weight, weight -> weight / sqrt(total))) AS unit_weights""",
        )
    )
