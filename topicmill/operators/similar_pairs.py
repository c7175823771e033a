"""Exact all-pairs similarity search: find every document pair whose TF-IDF cosine reaches a threshold.

Four lossless filters prune candidate pairs before cosines are computed. The last three rely on the same property:
the terms shared by two similar vectors have a norm of at least the threshold times each vector's full norm.

1. Documents with the same terms are deduplicated into one vector and only expanded into pairs in the output.
2. With terms ordered from rare to common, a vector's *prefix* ends where the suffix norm drops below the threshold.
   The first shared term of two similar vectors is in both prefixes, so only vectors with overlapping prefixes are compared.
3. Their second shared term is likewise among the next few terms after the first, its *followers*. If a term is in
   many prefixes, its vectors are further partitioned by follower.
4. Hashing a vector's terms into a few buckets, each storing the norm of its terms, gives an upper bound on the
   dot product. These *sketches* are compared within each block before any candidate pair is emitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import (
    list_offsets,
    list_rows,
    list_values,
    split_row_ranges,
)
from topicmill.functions.numbers import SCORE_DECIMALS, quantize_score
from topicmill.operators import tfidf
from topicmill.operators.blocks import map_blocks, tile_pair_blocks
from topicmill.operators.frames import repartition_for_expansion, with_numpy_columns
from topicmill.operators.skew import Lookup, salted_join
from topicmill.sources.workspace import materialize

# Groups of vectors to compare, and the duplicates of a vector, are split into tiles of about this many rows.
TILE_ROWS = 1024

# A hot term's vectors are partitioned by follower, with one part per this many vectors.
ROWS_PER_PART = 8

SKETCH_BUCKETS = 256
_SKETCH_LEVELS = 255

# The filters lower the threshold by this much so that floating-point error cannot drop a valid pair.
_SAFETY_MARGIN = 1e-6

# Approximate number of vector entries a task processes, or pairs it buffers, at a time.
_BATCH_ENTRIES = 1 << 17


def find_similar_pairs(documents: DataFrame, key: str, threshold: float) -> DataFrame:
    """Return the pairs (``a``, ``b``, ``cosine``) that reach ``threshold``, with ``a.<key>`` < ``b.<key>``.

    ``documents`` must have a ``terms`` array; ``a`` and ``b`` are structs of the remaining columns.
    """
    hashed_docs = materialize(
        documents.withColumn("terms", F.sort_array("terms")).select(
            F.struct(*(name for name in documents.columns if name != "terms")).alias(
                "document"
            ),
            F.expr("unhex(sha2(array_join(terms, ' '), 256)) AS vector_id"),
            "terms",
        )
    )
    vectors = materialize(_deduplicate_vectors(hashed_docs, threshold - _SAFETY_MARGIN))
    candidates = materialize(
        _find_candidate_pairs(_assign_blocks(vectors), threshold - _SAFETY_MARGIN)
    )
    similar_pairs = _with_cosines(candidates, vectors).filter(
        quantize_score("cosine") >= round(threshold * 10**SCORE_DECIMALS)
    )
    duplicate_pairs = vectors.filter("copies > 1").selectExpr(
        "vector_id", "copies", "vector_id", "copies", "1D"
    )
    return _expand_to_document_pairs(
        similar_pairs.union(duplicate_pairs), hashed_docs, key
    )


def _deduplicate_vectors(hashed_docs: DataFrame, threshold: float) -> DataFrame:
    """Return one row per distinct vector with its ``copies``, ``terms`` and ``weights`` (rarest first) and ``summary``.

    Terms are represented by their 64-bit hashes from this step onward.
    """
    distinct_vectors = hashed_docs.groupBy("vector_id").agg(
        F.expr("count(*) AS copies"), F.expr("first(terms) AS terms")
    )
    counts = tfidf.build_idf_lookup(
        tfidf.compute_idf(hashed_docs).filter("idf > 0")
    ).join(tfidf.term_counts(distinct_vectors))
    # A term unique to one document contributes to the norm, but never to a dot product.
    shared_entry_sql = "IF(df > 1, struct(df, xxhash64(term) AS term, occurrences * idf AS weight), NULL)"

    def summarize_batch(weights: pa.Array, terms: pa.Array) -> pa.Array:
        spans = split_row_ranges(list_offsets(terms), _BATCH_ENTRIES)
        return pa.concat_arrays(
            [
                _summarize_vectors(weights[start:stop], terms[start:stop], threshold)
                for start, stop in spans
            ]
        )

    return (
        counts.groupBy("vector_id", "copies")
        .agg(
            F.expr(f"sort_array(collect_list({shared_entry_sql})) AS entries"),
            F.expr("sqrt(sum(pow(occurrences * idf, 2))) AS length"),
        )
        .selectExpr(
            "vector_id",
            "copies",
            "entries.term AS terms",
            "transform(entries.weight, weight -> weight / length) AS weights",
        )
        .withColumn(
            "summary",
            F.arrow_udf(summarize_batch, "followers array<int>, sketch binary")(
                "weights", "terms"
            ),
        )
    )


def _summarize_vectors(
    weights: pa.Array, terms: pa.Array, threshold: float
) -> pa.Array:
    """Compute each vector's sketch and the follower count of each of its prefix terms.

    The end of the vector counts as an extra follower if the term alone could reach the threshold.
    """
    offsets = list_offsets(weights)
    row_idx = list_rows(weights)
    squares = list_values(weights) ** 2
    cum_squares = np.concatenate([[0], np.cumsum(squares)])
    row_end = offsets[1:][row_idx]
    last_follower = (
        np.searchsorted(
            cum_squares, cum_squares[row_end] + squares - threshold**2, side="right"
        )
        - 1
    )
    follower_counts = (
        np.minimum(last_follower, row_end) - np.arange(len(row_idx))
    ).astype(np.int32)
    prefix_offsets = np.concatenate([[0], np.cumsum(follower_counts > 0)])[
        offsets
    ].astype(np.int32)

    bucket_idx = row_idx * SKETCH_BUCKETS + list_values(terms) % SKETCH_BUCKETS
    bucket_norms = np.sqrt(
        np.bincount(bucket_idx, squares, len(weights) * SKETCH_BUCKETS)
    ).clip(0, 1)
    sketches = (
        np.ceil(bucket_norms * _SKETCH_LEVELS)
        .astype(np.uint8)
        .reshape(-1, SKETCH_BUCKETS)
    )
    columns = [
        pa.ListArray.from_arrays(prefix_offsets, follower_counts[follower_counts > 0]),
        pa.array(map(bytes, sketches)),
    ]
    return pa.StructArray.from_arrays(columns, ["followers", "sketch"])


def _assign_blocks(vectors: DataFrame) -> DataFrame:
    """Emit each vector's ``sketch`` once per comparison block (``term``, ``part``, ``meeting``) it belongs to."""
    prefixes = vectors.selectExpr(
        "*", "posexplode(summary.followers) AS (pos, followers)"
    )
    postings = prefixes.selectExpr(
        "vector_id", "summary.sketch", "terms[pos] AS term", "terms", "pos", "followers"
    )
    posting_counts = postings.groupBy("term").agg(F.expr("count(*) AS holders"))
    hot_terms = Lookup(
        posting_counts.filter(f"holders > {TILE_ROWS}"), ["term"], popularity="holders"
    )
    if hot_terms.is_empty:
        return postings.selectExpr(
            "vector_id", "sketch", "term", "0 AS part", "0 AS meeting"
        )

    followers_sql = "slice(array_append(terms, 0L), pos + 2, followers)"
    parts_sql = f"array_distinct(transform({followers_sql}, follower -> pmod(follower, ceil(holders / {ROWS_PER_PART}))))"
    partitioned = hot_terms.join(postings, "left").selectExpr(
        "vector_id",
        "sketch",
        "term",
        f"explode(IF(holders IS NULL, array(0L), {parts_sql})) AS part",
    )
    tile_counts = partitioned.groupBy("term", "part").agg(
        F.expr(f"ceil(count(*) / {TILE_ROWS}) AS tiles")
    )
    tiled = Lookup(
        tile_counts.filter("tiles > 1"), ["term", "part"], popularity="tiles"
    ).join(partitioned, "left")
    return tiled.withColumn(
        "meeting", F.explode(tile_pair_blocks("vector_id", "coalesce(tiles, 1)"))
    ).drop("tiles")


def _find_candidate_pairs(blocks: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (``id_a``, ``id_b``) pairs that share a block and whose sketch bound reaches the threshold."""
    compare = partial(_compare_sketches, threshold=threshold)
    schema = "id_a binary, id_b binary"
    return map_blocks(
        blocks, ["term", "part", "meeting"], ["vector_id"], compare, schema
    ).distinct()


def _compare_sketches(
    batch: pa.RecordBatch, spans: list, threshold: float
) -> Iterator[pa.RecordBatch]:
    sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
    sketches = sketches.reshape(-1, SKETCH_BUCKETS).astype(np.float32)
    index_pairs, pair_count = [], 0
    for start, stop in spans:
        chunk_size = _BATCH_ENTRIES // (stop - start) + 1
        for chunk_start in range(start, stop - 1, chunk_size):
            upper_bounds = (
                sketches[chunk_start : min(chunk_start + chunk_size, stop)]
                @ sketches[chunk_start:stop].T
            )
            index_pairs.append(
                np.argwhere(upper_bounds >= threshold * _SKETCH_LEVELS**2) + chunk_start
            )
            pair_count += len(index_pairs[-1])
            if pair_count >= _BATCH_ENTRIES:
                yield _to_id_pairs(batch["vector_id"], index_pairs)
                index_pairs, pair_count = [], 0
    if index_pairs:
        yield _to_id_pairs(batch["vector_id"], index_pairs)


def _to_id_pairs(ids: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
    idx_a, idx_b = np.concatenate(found).T
    return pa.record_batch(
        {"id_a": ids.take(idx_a[idx_a < idx_b]), "id_b": ids.take(idx_b[idx_a < idx_b])}
    )


def _with_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    for side in "ab":
        columns = (
            f"{name} AS {name}_{side}" for name in ("copies", "terms", "weights")
        )
        pairs = salted_join(
            pairs,
            vectors.selectExpr(f"vector_id AS id_{side}", *columns),
            [f"id_{side}"],
        )
    scored_pairs = with_numpy_columns(
        pairs,
        ["terms_a", "weights_a", "terms_b", "weights_b"],
        _dot_products,
        "cosine double",
    )
    return scored_pairs.select("id_a", "copies_a", "id_b", "copies_b", "cosine")


def _dot_products(pairs: pa.RecordBatch) -> dict[str, np.ndarray]:
    spans = split_row_ranges(
        list_offsets(pairs["terms_a"]) + list_offsets(pairs["terms_b"]), _BATCH_ENTRIES
    )
    return {
        "cosine": np.concatenate(
            [_sparse_dot_products(pairs[start:stop]) for start, stop in spans]
        )
    }


def _sparse_dot_products(pairs: pa.RecordBatch) -> np.ndarray:
    # Encode each (pair, term) as a unique integer key so that a single intersection covers all pairs.
    term_lists = pa.concat_arrays([pairs["terms_a"], pairs["terms_b"]])
    terms = term_lists.flatten().dictionary_encode()
    pair_idx = list_rows(term_lists) % len(pairs)
    keys = np.split(
        pair_idx * len(terms.dictionary) + terms.indices.to_numpy(),
        [list_offsets(term_lists)[len(pairs)]],
    )
    _, idx_a, idx_b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
    products = (
        list_values(pairs["weights_a"])[idx_a] * list_values(pairs["weights_b"])[idx_b]
    )
    return np.bincount(pair_idx[idx_a], products, len(pairs))


def _expand_to_document_pairs(
    pairs: DataFrame, hashed_docs: DataFrame, key: str
) -> DataFrame:
    """Expand vector pairs into document pairs, one tile of duplicates at a time."""
    tile_counts = hashed_docs.groupBy("vector_id").agg(
        F.expr(f"ceil(count(*) / {TILE_ROWS}) AS tiles")
    )
    with_tile_counts = Lookup(
        tile_counts.filter("tiles > 1"), ["vector_id"], popularity="tiles"
    ).join(hashed_docs, "left")
    tile_sql = f"pmod(xxhash64(document.{key}), coalesce(tiles, 1)) AS tile"
    for side, partition_col in (("a", "id_b"), ("b", f"a.{key}")):
        members = with_tile_counts.selectExpr(
            f"vector_id AS id_{side}", tile_sql, f"document AS {side}"
        )
        tiled = pairs.withColumn(
            "tile",
            F.expr(f"explode(sequence(0L, ceil(copies_{side} / {TILE_ROWS}) - 1))"),
        )
        pairs = (
            repartition_for_expansion(tiled, f"id_{side}", "tile", partition_col)
            .join(members, [f"id_{side}", "tile"])
            .drop("tile")
        )
    is_ordered_sql = f"a.{key} < b.{key}"
    return pairs.filter(f"id_a != id_b OR {is_ordered_sql}").selectExpr(
        f"IF({is_ordered_sql}, a, b) AS a", f"IF({is_ordered_sql}, b, a) AS b", "cosine"
    )
