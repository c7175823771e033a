"""Cluster near-duplicate documents using LSH banding of DartMinHash signatures and exact verification.

Two texts share an edge if the Jaccard similarity of their shingles, weighted by occurrence count, meets the
threshold. A cluster is a connected component of that graph. Candidate pairs are never materialized as a table:

1. Exact duplicates collapse into one node. Nodes that share a band form a group, with the smallest node as leader.
2. Groups are split into size-limited tiles, each with a copy of the group's leader. A task finds all edges in
   a tile with one matrix product and emits only enough of them to preserve connectivity.
3. A multi-tile group may still contain several clusters. Texts with too many unique shingles to match anything
   are pruned, and the remaining tiles are compared pairwise unless both belong to the group's largest cluster.

Large sets of near duplicates, or of distinct texts sharing one passage, therefore take linear work without losing
candidates. Metadata for the largest buckets, groups and clusters is broadcast to avoid join skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import from_matrix
from topicmill.llm import dart_minhash
from topicmill.llm.columns import (
    namespace_columns,
    text_bytes,
    restore_columns,
    sanitized_text,
)
from topicmill.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from topicmill.llm.words import (
    GOLDEN_RATIO,
    HashSequences,
    expand_counts,
    mix64,
    sizes_to_offsets,
    hash_whitespace_words,
    chunk_texts,
)
from topicmill.operators.blocks import map_blocks
from topicmill.operators.skew import Lookup, salted_join
from topicmill.sources.workspace import materialize, release, eager_shuffle_cleanup

# Approximate maximum number of texts per tile. Tiles hold fewer if their texts would exceed SHINGLES_PER_TILE.
TILE_TEXTS = 256
SHINGLES_PER_TILE = 1 << 19
TEXTS_PER_FILE = 10_000
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching. Text is lowercased and split into words on ASCII whitespace.

    A pair with similarity s shares no band with probability ``(1 - s ** band_rows) ** bands``. With the
    defaults, that is 1 in 20,000 at 0.8 and 1 in 5 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5

    @classmethod
    def at(
        cls, threshold: float, shingle_words: int = 5, max_miss_rate: float = 5e-5
    ) -> SimilarityConfig:
        """Build a config whose false negative rate for pairs exactly at ``threshold`` is at most ``max_miss_rate``.

        Bands are sized so that such a pair collides in about a third of them, which requires roughly two dozen bands.
        """
        if not 0 < threshold <= 1:
            raise ValueError(
                f"a similarity threshold is above 0 and at most 1, not {threshold}"
            )
        collision_prob = min(threshold, 0.9)
        rows = max(round(math.log(1 / 3, collision_prob)), 1)
        return cls(
            threshold,
            shingle_words,
            math.ceil(math.log(max_miss_rate, 1 - collision_prob**rows)),
            rows,
        )

    def weighted_shingles(self, texts: pa.Array) -> tuple[HashSequences, np.ndarray]:
        """Return each text's distinct shingles and their occurrence counts."""
        shingles = hash_whitespace_words(pc.utf8_lower(texts)).shingles(
            self.shingle_words
        )
        values = shingles.values
        for start, stop in pairwise(shingles.offsets.tolist()):
            values[start:stop].sort()
        is_first = values != np.roll(values, 1)
        is_first[shingles.offsets[:-1][shingles.counts > 0]] = True
        return shingles.select(values, is_first), np.diff(
            np.flatnonzero(is_first), append=len(values)
        )

    def tokens(self, texts: pa.Array) -> HashSequences:
        """Return unweighted sets with the same Jaccard similarities by making each shingle occurrence a distinct token."""
        shingles, weights = self.weighted_shingles(texts)
        shingle_idx, occurrence = expand_counts(weights)
        values = (
            shingles.values[shingle_idx] + occurrence.view(np.uint64) * GOLDEN_RATIO
        )
        return HashSequences(values, sizes_to_offsets(weights)[shingles.offsets])


def assign_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in the document's cluster, and ``kept``, which flags the row with that id.

    Null texts are treated as empty. A text shorter than one shingle becomes a single shingle, and a text with no
    words matches only its exact duplicates. Null ids sort last. Rows with the same id and text get the same
    result. Long texts are not truncated, and empty input gives empty output. Other columns are preserved unless
    an output column of the same name overwrites them.
    """
    texts, roots = _cluster_texts(docs, similarity)
    class_ids = texts.selectExpr("node AS root", "first_id AS class_id")
    store = _IntermediateStore(texts)
    clusters = store.by("root", roots.groupBy("root").count().join(class_ids, "root"))
    non_root_nodes = clusters.join(roots).selectExpr(
        "node", "class_id", "true AS follows"
    )
    duplicate_texts = (
        texts.join(non_root_nodes, "node", "left")
        .filter("follows OR copies > 1")
        .drop("size", "buckets")
    )
    rows = store.by("digest", duplicate_texts, "copies").join(
        namespace_columns(docs, digest=_text_digest(), doc_id=F.col("doc_id")), "left"
    )
    is_canonical = F.expr("node IS NULL OR (follows IS NULL AND doc_id <=> first_id)")
    return restore_columns(
        rows, class_id=F.coalesce("class_id", "first_id", "doc_id"), kept=is_canonical
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per cluster (see :func:`assign_classes`), choosing the smallest ``doc_id``."""
    texts, roots = _cluster_texts(docs, similarity)
    canonical_keys = texts.join(roots, "node", "left_anti").select(
        _salted_join_key("digest", "first_id").alias("key")
    )
    rows = namespace_columns(
        docs, key=_salted_join_key(_text_digest(), "doc_id")
    ).dropDuplicates(["key"])
    return restore_columns(rows.join(canonical_keys, "key", "left_semi"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_bytes(), 256)).substr(1, 16)


def _salted_join_key(digest: Column | str, doc_id: str) -> Column:
    """Salt the digest with the document id so that joins spread large groups of exact duplicates across tasks."""
    return F.named_struct(
        F.lit("digest"), digest, F.lit("id"), F.col(doc_id).cast("long")
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts as nodes, and the root (smallest node in the cluster) of every non-root node."""
    with eager_shuffle_cleanup(docs.sparkSession):
        texts = _sketch_distinct_texts(docs, similarity)
        store = _IntermediateStore(texts)
        members = _build_candidate_groups(texts, store)
        candidate_texts = store(
            _fetch_candidate_texts(docs, texts.join(members, "node", "left_semi"))
        )
        tile_ids = F.expr(
            "IF(node = leader, sequence(0L, tiles - 1), array(pmod(xxhash64(leader, node), tiles)))"
        )
        edges = store(
            _build_similarity_edges(
                members.select("node", "leader", F.explode(tile_ids).alias("block")),
                candidate_texts,
                similarity,
            )
        )
        roots = connected_components(edges)
        cross_tile_blocks = _build_cross_tile_blocks(
            members.filter("tiles > 1"), roots, candidate_texts, similarity, store
        )
        if cross_tile_blocks is not None:
            roots = connected_components(
                roots.union(
                    materialize(
                        _build_similarity_edges(
                            cross_tile_blocks, candidate_texts, similarity
                        )
                    )
                )
            )
    release(members, candidate_texts, edges)
    return texts, roots


class _IntermediateStore:
    """Materializes intermediate tables, scaling the file count with the number of ``texts`` instead of partitions."""

    def __init__(self, texts: DataFrame):
        self._files = max(
            texts.sparkSession.sparkContext.defaultParallelism,
            texts.count() // TEXTS_PER_FILE,
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        return materialize(rows.coalesce(self._files))

    def by(self, key: str, groups: DataFrame, count_column: str = "count") -> Lookup:
        """Build a lookup with one row per group for joining to its members. ``count_column`` holds the group size."""
        return Lookup(groups.coalesce(self._files), [key], popularity=count_column)


def _sketch_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``size`` in shingles and LSH ``buckets``. Node ids follow ``first_id`` order."""

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        shingles, weights = similarity.weighted_shingles(texts)
        signatures = dart_minhash.compute_signatures(
            shingles, weights, similarity.bands * similarity.band_rows
        )
        buckets = from_matrix(dart_minhash.band_keys(signatures, similarity.bands))
        sizes = np.diff(sizes_to_offsets(weights)[shingles.offsets])
        return pa.StructArray.from_arrays([sizes, buckets], ["size", "buckets"])

    def sketch_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                sketch_chunk(texts[row_slice])
                for row_slice in chunk_texts(texts, overhead=4096)
            ]
        )

    sketch_col = F.arrow_udf(sketch_batch, "size long, buckets array<long>")(
        sanitized_text()
    ).alias("sketch")
    return materialize(
        docs.select("doc_id", _text_digest().alias("digest"), sketch_col)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("sketch").alias("sketch"),
        )
        .orderBy(F.asc_nulls_last("first_id"), "digest")
        .select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first_id",
            "copies",
            "sketch.*",
        )
    )


def _tile_count(predicate: str = "true") -> Column:
    tile_fraction = (
        f"least(1D, greatest(size / {SHINGLES_PER_TILE}D, 1D / {TILE_TEXTS}))"
    )
    return F.expr(f"ceil(sum(IF({predicate}, {tile_fraction}, 0)))")


def _build_candidate_groups(texts: DataFrame, store: _IntermediateStore) -> DataFrame:
    """Group nodes by the smallest node in their bucket (``leader``) and add the number of ``tiles`` per group."""
    bucketed = texts.filter("size > 0").select(
        "node", "size", F.explode("buckets").alias("bucket")
    )
    buckets = bucketed.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("count")
    )
    leaders = store.by("bucket", buckets.filter("count > 1"))
    members = store(leaders.join(bucketed).select("leader", "node", "size").distinct())
    tile_counts = store.by(
        "leader",
        members.groupBy("leader").agg(
            _tile_count().alias("tiles"), F.count("*").alias("count")
        ),
    )
    groups = store(tile_counts.join(members).drop("count"))
    release(leaders.table, members, tile_counts.table)
    return groups


def _fetch_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    candidate_keys = candidates.select(
        "node", _salted_join_key("digest", "first_id").alias("key")
    )
    rows = docs.select(
        _salted_join_key(_text_digest(), "doc_id").alias("key"),
        sanitized_text().alias("text"),
    )
    return (
        rows.join(candidate_keys, "key").select("node", "text").dropDuplicates(["node"])
    )


def _build_similarity_edges(
    blocks: DataFrame, candidate_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that preserve the connected components of the similarity graph within each (leader, block)."""

    def compute_edges(
        batch: pa.RecordBatch, spans: list[tuple[int, int]]
    ) -> Iterator[pa.RecordBatch]:
        nodes, edges = batch["node"].to_numpy(), []
        for start, stop in spans:
            left, right = _find_similar_pairs(
                similarity.tokens(batch["text"][start:stop]), similarity.threshold
            )
            edges.append(
                local_connected_components(nodes[start + left], nodes[start + right])
            )
        yield pa.concat_batches(edges)

    return map_blocks(
        salted_join(blocks, candidate_texts, ["node"]),
        ["leader", "block"],
        [],
        compute_edges,
        EDGE_SCHEMA,
    )


def _find_similar_pairs(
    tokens: HashSequences, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of texts whose Jaccard similarity is at least ``threshold``.

    Tokens that occur in the same set of texts share one weighted column, keeping the matrix narrow for similar texts.
    """
    text_idx, sizes = tokens.owners, tokens.counts
    _, token_idx, doc_freq = np.unique(
        tokens.values, return_inverse=True, return_counts=True
    )
    text_set_hashes = np.zeros(len(doc_freq), np.uint64)
    np.add.at(
        text_set_hashes,
        token_idx,
        mix64(np.arange(len(sizes), dtype=np.uint64))[text_idx],
    )
    column_hashes, weights = np.unique(
        text_set_hashes[doc_freq > 1], return_counts=True
    )
    is_shared = doc_freq[token_idx] > 1
    row_idx = text_idx[is_shared]
    col_idx = np.searchsorted(column_hashes, text_set_hashes[token_idx[is_shared]])

    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(column_hashes), _MATRIX_COLUMNS):
        in_chunk = col_idx // _MATRIX_COLUMNS == start // _MATRIX_COLUMNS
        chunk_weights = weights[start : start + _MATRIX_COLUMNS]
        matrix = np.zeros((len(sizes), len(chunk_weights)))
        matrix[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlap += (matrix * chunk_weights) @ matrix.T
    return np.nonzero(
        np.triu(overlap / (sizes[:, None] + sizes - overlap) >= threshold, 1)
    )


def _build_cross_tile_blocks(
    members: DataFrame,
    roots: DataFrame,
    candidate_texts: DataFrame,
    similarity: SimilarityConfig,
    store: _IntermediateStore,
) -> DataFrame | None:
    """Return blocks covering every pair in a group that could still merge two clusters, or None if there are none.

    Groups with the same largest cluster are merged, with its root as leader, to avoid comparing a pair once per band.
    """
    if members.isEmpty():
        return None
    members = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    largest_cluster = F.max_by("root", F.struct("count", "root")).alias("main")
    totals = F.count("*").alias("classes"), F.sum("count").alias("count")
    group_stats = (
        members.groupBy("leader", "root")
        .count()
        .groupBy("leader")
        .agg(largest_cluster, *totals)
    )
    unresolved = store.by("leader", group_stats.filter("classes > 1")).join(members)
    unresolved = store(
        unresolved.selectExpr(
            "main AS leader", "node", "size", "root != main AS outside"
        ).distinct()
    )

    matchable = store(
        unresolved.join(
            _find_unmatchable_members(unresolved, candidate_texts, similarity),
            ["leader", "node"],
            "left_anti",
        )
    )
    if matchable.filter("outside").isEmpty():
        return None
    tile_aggs = _tile_count("outside").alias("outer"), _tile_count("NOT outside").alias(
        "inner"
    )
    tile_counts = store.by(
        "leader",
        matchable.groupBy("leader")
        .agg(*tile_aggs, F.count("*").alias("count"))
        .filter("outer > 0"),
    )
    tiles_to_compare = "filter(sequence(0L, outer + IF(outside, inner, 0) - 1), other -> other != tile OR outer + inner = 1)"
    return (
        tile_counts.join(matchable)
        .withColumn(
            "tile",
            F.expr(
                "IF(outside, pmod(xxhash64(node), outer), outer + pmod(xxhash64(node), inner))"
            ),
        )
        .withColumn("other", F.explode(F.expr(tiles_to_compare)))
        .selectExpr(
            "node",
            "leader",
            "greatest(tile, other) * outer + least(tile, other) AS block",
        )
    )


def _find_unmatchable_members(
    members: DataFrame, candidate_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return members whose similarity upper bound (fraction of tokens shared within the group) is below the threshold."""

    def explode_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["text"])
        ):
            tokens = similarity.tokens(chunk["text"])
            yield chunk.drop_columns("text").take(tokens.owners).append_column(
                "token", tokens.values.view(np.int64)
            )

    member_cols = "leader", "node", "size"
    return (
        members.join(candidate_texts, "node")
        .select(*member_cols, "text")
        .mapInArrow(explode_tokens, "leader long, node long, size long, token long")
        .groupBy("leader", "token")
        .agg(
            F.count("*").alias("holders"),
            F.first("node").alias("node"),
            F.first("size").alias("size"),
        )
        .filter("holders = 1")
        .groupBy(*member_cols)
        .count()
        .filter((F.col("size") - F.col("count")) / F.col("size") < similarity.threshold)
    )
