"""Deduplicate word sequences across a corpus using Rabin-Karp hashes of fixed-length sliding windows.

1. Hash every window and deduplicate map-side within each chunk of texts, so a chunk shuffles a passage only once,
   no matter how common it is.
2. Partition the windows into buckets and rank those with the same hash by corpus position.
3. Merge the windows that have an earlier occurrence into maximal intervals and join them back to their documents.

Each window has two independent hashes: one selects its bucket, and a 64-bit fingerprint identifies it within that
bucket. The collision probability per window is about 10^-13 for up to 300 GB of text, and 10^-10 at 100 TB.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.arrays import list_offsets, list_rows, list_values
from topicmill.llm.columns import (
    namespace_columns,
    namespaced_name,
    text_bytes,
    restore_columns,
)
from topicmill.llm.words import (
    GOLDEN_RATIO,
    expand_counts,
    mix64,
    hash_whitespace_words,
    chunk_texts,
)
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.operators.skew import Lookup, lookup_join
from topicmill.sources.workspace import eager_shuffle_cleanup

WINDOW_WORDS = 20

# Bytes of text per chunk. Windows are deduplicated within each chunk before the shuffle.
CHUNK_BYTES = 4 << 20

# Target bytes of text per bucket, with one task per bucket. Past MAX_BUCKETS, buckets grow and sorts spill to disk.
BUCKET_BYTES = 16 << 20
MAX_BUCKETS = 20_000

# Bases of the two polynomial hashes. Both are odd, so they are invertible modulo 2^64.
_IDENTITY_BASE = 0xD1342543DE82EF95
_BUCKET_BASE = 0xAF251AF3B0F025B5

_DOCUMENT_KEY = ["id", "tie"]

# The low bytes of id and start are shuffled in separate columns. The remaining high bytes form runs that compress
# well even when a bucket receives only a few windows per document.
_WINDOW_FIELD_TYPES = {
    "hash": "long",
    "id": "long",
    "tie": "long",
    "start": "int",
    "settled": "int",
}
_LOW_BYTE_COLUMNS = {"id": "id_byte", "start": "start_byte"}

_INTERVALS_TYPE = "array<struct<start int, stop int>>"


def find_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the maximal ``removed_intervals`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it belongs to a
    sequence of ``window`` words that also starts earlier, in the same document or one with a smaller ``doc_id``.
    Intervals are zero-based, half-open (start, stop) word ranges. The remaining words are joined by single spaces.

    Null text has no words, texts are never truncated, and empty input gives empty output. Null ids sort last.
    Different texts with the same id are ordered by hash; duplicate rows count as one document and all get the same
    result. Other columns are preserved unless an output column of the same name overwrites them.
    """
    result = F.arrow_udf(_cut, "n_words long, n_removed long, kept binary")(
        text_bytes(namespaced_name("text")), "intervals"
    )
    return restore_columns(
        with_pushdown_barrier(_with_repeat_intervals(docs, window), "cut", result),
        n_words=F.col("cut.n_words"),
        n_removed=F.col("cut.n_removed"),
        removed_intervals=F.col("intervals"),
        kept_text=F.col("cut.kept").cast("string"),
    )


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from :func:`find_repeated_windows`.

    Documents with no words removed, including null texts, are unchanged. Those with all words removed are dropped.
    """
    annotated = find_repeated_windows(
        namespace_columns(docs, doc_id=F.col("doc_id"), text=F.col("text")), window
    )
    return restore_columns(
        annotated.filter("n_removed = 0 OR kept_text != ''"),
        text=F.expr("IF(n_removed = 0, text, kept_text)"),
    )


def rolling_hashes(values: np.ndarray, window: int, base: int) -> np.ndarray:
    """Return the polynomial hash of the window at each start ``i``: the sum of ``values[i + k] * base ** k`` mod 2^64."""

    def compute_powers(factor: int, count: int) -> np.ndarray:
        factors = np.full(count, factor, np.uint64)
        factors[:1] = 1
        return np.cumprod(factors)

    num_windows = max(len(values) - window + 1, 0)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(values * compute_powers(base, len(values)))]
    )
    return (prefix_sums[window:] - prefix_sums[:num_windows]) * compute_powers(
        pow(base, -1, 1 << 64), num_windows
    )


def _with_repeat_intervals(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = _with_corpus_order_key(docs)
    texts = rows.select(
        *_DOCUMENT_KEY, text_bytes(namespaced_name("text")).alias("bytes")
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        total_bytes = texts.selectExpr("coalesce(sum(length(bytes)), 0)").first()[0]
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_buckets = max(
            parallelism, min(math.ceil(total_bytes / BUCKET_BYTES), MAX_BUCKETS)
        )
        intervals_sql = f"sort_array(collect_set(shiftleft(bigint(start), 32) + start + greatest(settled, 1) + {window - 1}))"
        by_document = (
            _find_duplicate_windows(texts, window, num_buckets)
            .groupBy(_DOCUMENT_KEY)
            .agg(F.expr(intervals_sql).alias("covered"))
        )
        merged = by_document.select(
            *_DOCUMENT_KEY,
            F.arrow_udf(_merge_intervals, _INTERVALS_TYPE)("covered").alias(
                "intervals"
            ),
        )
        joined = lookup_join(rows, merged, _DOCUMENT_KEY, "left")
    return joined.withColumn(
        "intervals", F.coalesce("intervals", F.array().cast(_INTERVALS_TYPE))
    )


def _with_corpus_order_key(docs: DataFrame) -> DataFrame:
    """Namespace the columns and add ``id`` and the tiebreaker ``tie``, which is 0 for unique ids to keep shuffles small."""
    rows = namespace_columns(
        docs, id=F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    )
    duplicate_ids = Lookup(
        rows.groupBy("id").agg(F.expr("count(*) AS holders")).filter("holders > 1"),
        ["id"],
        "holders",
    )
    if duplicate_ids.is_empty:
        return rows.withColumn("tie", F.expr("0L"))
    return duplicate_ids.join(rows, "left").withColumn(
        "tie", F.expr(f"IF(holders > 1, xxhash64({namespaced_name('text')}), 0L)")
    )


def _find_duplicate_windows(
    texts: DataFrame, window: int, num_buckets: int
) -> DataFrame:
    """Return the ``start`` of each window that occurred earlier, or of each run of ``settled`` map-side duplicates."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["bytes"], CHUNK_BYTES):
                yield _pack_by_bucket(
                    *_hash_chunk_windows(batch[chunk], window), num_buckets
                )

    field_types = _WINDOW_FIELD_TYPES | dict.fromkeys(
        _LOW_BYTE_COLUMNS.values(), "byte"
    )
    schema = ", ".join(
        [
            "bucket int",
            *(f"{name} array<{data_type}>" for name, data_type in field_types.items()),
        ]
    )
    # Map-side deduplication depends on row order, so sort to keep task retries deterministic.
    packed = (
        texts.sortWithinPartitions(_DOCUMENT_KEY)
        .mapInArrow(hash_windows, schema)
        .repartitionById(num_buckets, "bucket")
    )
    windows = packed.selectExpr("*", "explode(sequence(0, size(hash) - 1)) AS i")
    windows = windows.selectExpr(
        "bucket", *(f"{name}[i] AS {name}" for name in field_types)
    )
    windows = windows.withColumns(
        {
            name: F.expr(f"{name} | ({byte_col} & 255)")
            for name, byte_col in _LOW_BYTE_COLUMNS.items()
        }
    )
    windows = windows.drop(*_LOW_BYTE_COLUMNS.values())
    num_earlier = (
        F.rank().over(
            Window.partitionBy("hash", "bucket").orderBy(*_DOCUMENT_KEY, "start")
        )
        - 1
    )
    return windows.withColumn("earlier", num_earlier).filter(
        "earlier > 0 OR settled > 0"
    )


def _hash_chunk_windows(
    chunk: pa.RecordBatch, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return bucket hashes and fields for a sorted chunk: each window's first occurrence, then runs of duplicates."""
    ids, tiebreakers = (chunk[name].to_numpy() for name in _DOCUMENT_KEY)
    is_new_doc = np.append(
        True, (ids[1:] != ids[:-1]) | (tiebreakers[1:] != tiebreakers[:-1])
    )
    words = hash_whitespace_words(chunk["bytes"])
    doc_idx, start = expand_counts(
        np.maximum(words.counts - window + 1, 0) * is_new_doc
    )
    word_idx = words.offsets[doc_idx] + start
    fingerprints, bucket_hashes = (
        rolling_hashes(words.values, window, base)[word_idx]
        for base in (_IDENTITY_BASE, _BUCKET_BASE)
    )

    order = np.argsort(fingerprints)
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(fingerprints[order]) != 0) | (
        np.diff(bucket_hashes[order]) != 0
    )
    first_idx = np.sort(np.minimum.reduceat(order, np.flatnonzero(is_group_start)))
    duplicate_idx = np.delete(np.arange(len(order)), first_idx)
    run_starts = np.flatnonzero(
        (np.diff(duplicate_idx, prepend=-2) != 1) | (start[duplicate_idx] == 0)
    )
    run_idx = duplicate_idx[run_starts]
    run_lengths = np.diff(run_starts, append=len(duplicate_idx))

    # Runs of known duplicates need no further comparison, so derive both hashes from their position.
    fingerprints[run_idx] = bucket_hashes[run_idx] = mix64(
        (ids ^ tiebreakers)[doc_idx[run_idx]].view(np.uint64) * GOLDEN_RATIO
        + run_idx.view(np.uint64)
    )
    output_idx = np.concatenate([first_idx, run_idx])
    return bucket_hashes[output_idx], {
        "hash": fingerprints[output_idx].view(np.int64),
        "id": ids[doc_idx[output_idx]],
        "tie": tiebreakers[doc_idx[output_idx]],
        "start": start[output_idx].astype(np.int32),
        "settled": np.pad(run_lengths, (len(first_idx), 0)).astype(np.int32),
    }


def _pack_by_bucket(
    bucket_hashes: np.ndarray, fields: dict[str, np.ndarray], num_buckets: int
) -> pa.RecordBatch:
    """Pack windows into one row of parallel arrays per bucket, which is far cheaper to shuffle than a row per window."""
    bucket_ids = (mix64(bucket_hashes) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    sorted_bucket_ids = bucket_ids[order].astype(np.int32)
    offsets = np.flatnonzero(
        np.diff(sorted_bucket_ids, prepend=-1, append=num_buckets)
    ).astype(np.int32)
    fields = {name: values[order] for name, values in fields.items()}
    for name, byte_col in _LOW_BYTE_COLUMNS.items():
        fields[name], fields[byte_col] = fields[name] & ~255, fields[name].astype(
            np.int8
        )
    arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in fields.items()
    }
    return pa.record_batch({"bucket": sorted_bucket_ids[offsets[:-1]]} | arrays)


def _merge_intervals(covered: pa.Array) -> pa.Array:
    """Merge each document's adjacent or overlapping intervals, given sorted and encoded as start * 2^32 + stop."""
    doc_base, (starts, stops) = list_rows(covered) << 32, np.divmod(
        list_values(covered), 1 << 32
    )
    starts = doc_base + starts
    max_stops = np.maximum.accumulate(doc_base + stops)
    is_interval_start = starts > np.append(-1, max_stops)[:-1]
    starts = starts[is_interval_start]
    stops = max_stops[np.roll(is_interval_start, -1)]
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(covered) + 1)).astype(np.int32),
        merged,
    )


def _cut(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    starts, stops = (field.to_pylist() for field in intervals.flatten().flatten())

    def remove_intervals(
        text: pa.Scalar, bounds: tuple[int, int]
    ) -> tuple[int, int, bytes]:
        words = text.as_py().split()
        doc_slice = slice(*bounds)
        kept_words = chain.from_iterable(
            words[a:b]
            for a, b in zip([0, *stops[doc_slice]], [*starts[doc_slice], len(words)])
        )
        return (
            len(words),
            sum(stops[doc_slice]) - sum(starts[doc_slice]),
            b" ".join(kept_words),
        )

    result_type = pa.struct(
        {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.binary()}
    )
    return pa.array(
        map(remove_intervals, texts, pairwise(list_offsets(intervals).tolist())),
        result_type,
    )
