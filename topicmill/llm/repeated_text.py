"""Exact substring deduplication using suffix arrays and prefix-free parsing.

Suffixes with a common prefix of ``min_length`` bytes share the same trigger (see :mod:`topicmill.llm.suffix_order`),
so only phrases that end in the same trigger need to be sorted together, and the work is partitioned by trigger:

1. Parse the texts and shuffle only the phrase fingerprints. No repeat starts in a phrase with a unique trigger.
   If a phrase is duplicated along with its trailing context, a repeat starts at each of its positions.
2. The remaining phrases lie on repeat boundaries. Fetch the bytes of each distinct phrase once, combine the suffix
   arrays of the dictionary and the parse into corpus suffix order, and compare adjacent suffixes to find repeats.
   A trigger with too many phrases for one task is range-partitioned in parse order. Each range is sorted in the
   same way, and only its boundary suffixes are compared across ranges.
3. Merge the repeated positions into spans and join them back to their documents.

The sorting cost therefore scales with the number of distinct repeat boundaries rather than with corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from topicmill.functions.arrays import list_offsets, list_rows
from topicmill.llm.columns import (
    namespace_columns,
    namespaced_name,
    document_key,
    text_bytes,
    restore_columns,
)
from topicmill.llm.suffix_order import PrefixFreeParser, slices
from topicmill.llm.words import (
    expand_counts,
    sizes_to_offsets,
    chunk_by_size,
    chunk_texts,
)
from topicmill.operators.blocks import map_blocks
from topicmill.operators.frames import with_pushdown_barrier
from topicmill.sources.workspace import materialize, release, eager_shuffle_cleanup

MIN_LENGTH = 200

# Maximum number of distinct phrases per trigger to sort together in one task.
BUCKET_PHRASES = 512

# Fraction of documents sampled up front to detect hot triggers. Affects only the query plan, not the result.
SCOUTED_SHARE = 1 / 64
HOT_FROM_SCOUTED = 16
MAX_HOT_TRIGGERS = 50_000
POSITIONS_PER_PIECE = 8

PARSE_CHUNK_BYTES = 1 << 20

_KEY_SCHEMA = "key struct<id long, tag long>"
_PHRASE_SCHEMA = f"{_KEY_SCHEMA}, start int, stop int, lead int, trigger long, context long, repeated boolean"
_MARKER_SCHEMA = f"{_KEY_SCHEMA}, start int, stop int, weight int"
_UNMATCHED_SCHEMA = f"{_KEY_SCHEMA}, start int, repeated boolean, string binary"
_SPANS_TYPE = "array<struct<start int, stop int>>"


def find_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges covered by repeated substrings) and ``kept_bytes``.

    A substring of ``min_length`` bytes is repeated if it also starts at any other position, in the same document
    or another one; all of its occurrences are covered. Spans are zero-based, half-open (start, stop) ranges.
    Null text is treated as empty. Each row is a separate document regardless of id, so duplicate rows count as
    repeats of each other. Texts are never truncated, and empty input gives empty output. Other columns are
    preserved unless an output column of the same name overwrites them.
    """
    kept_bytes = F.arrow_udf(_remove_spans_as_bytes, "binary")(
        text_bytes(namespaced_name("text")), "spans"
    )
    return restore_columns(
        _with_repeat_spans(docs, min_length),
        removed_spans=F.col("spans"),
        kept_bytes=kept_bytes,
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, along with any partial UTF-8 characters left.

    Documents reduced to whitespace are dropped. Documents without repeats, including null texts, are unchanged.
    """
    no_repeats = F.size("spans") == 0
    remainder = F.arrow_udf(_remove_spans_as_text, "string")(
        F.when(~no_repeats, text_bytes(namespaced_name("text"))), "spans"
    )
    rows = with_pushdown_barrier(
        _with_repeat_spans(docs, min_length), "remainder", remainder
    )
    text = F.when(no_repeats, F.col(namespaced_name("text"))).otherwise(
        F.col("remainder")
    )
    return restore_columns(
        rows.filter(no_repeats | F.col("remainder").rlike(r"\S")), text=text
    )


def _with_repeat_spans(docs: DataFrame, min_length: int) -> DataFrame:
    parser = PrefixFreeParser(min_length)
    texts = docs.select(
        document_key().alias("key"), text_bytes().alias("bytes")
    ).filter(F.length("bytes") >= min_length)
    with eager_shuffle_cleanup(docs.sparkSession):
        phrases = materialize(_find_candidate_phrases(texts, parser))
        excerpts = _fetch_excerpts(texts, phrases.filter("fetch"), min_length)
        unmatched = materialize(
            _find_unmatched_in_ranges(excerpts.filter("crowded"), parser)
        )
        # Mark every position of a `crowded` phrase as repeated, then subtract those found to be unique.
        assumed_repeats = phrases.filter("repeated OR crowded").selectExpr(
            "key", "start", "stop", "1 AS weight"
        )
        markers = assumed_repeats.union(
            _mark_repeats_by_suffix_order(excerpts.filter("NOT crowded"), parser)
        )
        markers = markers.union(_mark_unique_starts(unmatched))
        by_document = (
            markers.distinct()
            .groupBy("key")
            .agg(F.expr("collect_list(struct(start, stop, weight)) AS marks"))
        )
        spans_udf = F.arrow_udf(
            lambda marker_lists: _compute_covered_spans(marker_lists, min_length),
            _SPANS_TYPE,
        )
        spans = materialize(
            by_document.select("key", spans_udf("marks").alias("spans"))
        )
    release(phrases, excerpts, unmatched)
    joined = namespace_columns(docs, key=document_key()).join(spans, "key", "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE)))


def _find_candidate_phrases(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Return the phrases in which a repeat may start.

    ``repeated`` flags phrases where a repeat starts at every position. ``fetch`` flags one representative of each
    distinct phrase whose bytes are needed, and ``crowded`` flags those whose trigger has too many phrases to sort
    in one task. To reduce skew, hot triggers are extended, which makes most of them unique at the boundaries of a
    common passage. Triggers that remain hot are salted.
    """
    sample = materialize(texts.sample(SCOUTED_SHARE, seed=0))
    hot_triggers = (
        _find_hot_triggers(_parse_phrases(sample, parser))
        .toArrow()["trigger"]
        .to_numpy()
    )
    salt_counts = texts.sparkSession.createDataFrame(
        _find_hot_triggers(_parse_phrases(sample, parser, hot_triggers)).toArrow()
    )
    release(sample)
    parsed = _parse_phrases(texts, parser, hot_triggers).join(
        F.broadcast(salt_counts), "trigger", "left"
    )
    salted_key = F.when(
        F.col("salts").isNotNull(),
        F.xxhash64("trigger", F.pmod(F.xxhash64("key", "start"), "salts")),
    )
    # Runs without a trigger need no comparison, so they can go to any partition.
    fallback_key = F.xxhash64("context", F.spark_partition_id())
    keyed = parsed.withColumns(
        {
            "trigger": F.coalesce(salted_key, "trigger", fallback_key),
            "hot": salted_key.isNotNull(),
        }
    )

    trigger_window = Window.partitionBy("trigger").orderBy("context", "key", "start")
    full_window = trigger_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbours = {
        "before": F.lag("context").over(trigger_window),
        "after": F.lead("context").over(trigger_window),
    }
    totals = {
        "kinds": F.count_if("first").over(full_window),
        "undecided": F.bool_or(~F.col("repeated")).over(full_window),
    }
    return (
        keyed.withColumns(neighbours)
        .filter("before IS NOT NULL OR after IS NOT NULL OR repeated OR hot")
        .withColumn("first", F.expr("NOT before <=> context"))
        .withColumn(
            "repeated", F.expr("repeated OR before <=> context OR after <=> context")
        )
        .withColumns(totals)
        .withColumn("fetch", F.expr("first AND (hot OR undecided)"))
        .withColumn("crowded", F.expr(f"hot OR kinds > {BUCKET_PHRASES}"))
        .withColumn("trigger", F.expr("IF(fetch, trigger, NULL)"))
        .select(
            "key", "start", "stop", "lead", "trigger", "repeated", "fetch", "crowded"
        )
    )


def _find_hot_triggers(sampled_phrases: DataFrame) -> DataFrame:
    counts = (
        sampled_phrases.filter("trigger IS NOT NULL")
        .groupBy("trigger")
        .count()
        .filter(F.col("count") >= HOT_FROM_SCOUTED)
    )
    salts = F.ceil(F.col("count") / SCOUTED_SHARE / BUCKET_PHRASES).alias("salts")
    return (
        counts.orderBy(F.desc("count"), "trigger")
        .limit(MAX_HOT_TRIGGERS)
        .select("trigger", salts)
    )


def _parse_phrases(
    texts: DataFrame, parser: PrefixFreeParser, hot_triggers: Sequence[int] = ()
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["bytes"], PARSE_CHUNK_BYTES):
                yield _build_phrase_batch(
                    batch["key"][chunk],
                    batch["bytes"][chunk].to_pylist(),
                    parser,
                    hot_triggers,
                )

    # Row order determines which phrase represents its duplicates, so sort to keep task retries deterministic.
    return texts.sortWithinPartitions("key").mapInArrow(parse_batches, _PHRASE_SCHEMA)


def _build_phrase_batch(
    keys: pa.Array,
    texts: list[bytes],
    parser: PrefixFreeParser,
    hot_triggers: Sequence[int],
) -> pa.RecordBatch:
    """Build one row per phrase, covering positions [``start``, ``stop``) with the next trigger at ``start + lead``.

    ``trigger`` is the fingerprint of that trigger, and ``context`` is the fingerprint of all bytes covered by the
    ``min_length``-byte substrings starting at those positions. Phrases are deduplicated by context within ``texts``,
    and the duplicates are merged into runs with a null trigger. A phrase whose trigger is in ``hot_triggers`` is
    split into pieces, each using the bytes common to all of its substrings as an extended trigger.
    """
    data = b"".join(texts)
    doc_offsets = sizes_to_offsets([len(text) for text in texts])
    doc_idx, trigger_pos = parser.triggers(data, doc_offsets)
    starts = np.maximum(np.append(0, trigger_pos[:-1] + 1), doc_offsets[doc_idx])
    stops = np.minimum(trigger_pos, doc_offsets[doc_idx + 1] - parser.min_length) + 1
    doc_idx, trigger_pos, starts, stops = (
        values[starts < stops] for values in (doc_idx, trigger_pos, starts, stops)
    )

    contexts = _compute_fingerprints(data, starts, stops + parser.min_length - 1)
    _, first_idx, counts = np.unique(contexts, return_index=True, return_counts=True)
    duplicate_idx = np.delete(np.arange(len(contexts)), first_idx)
    is_run_start = starts[duplicate_idx] != np.append(-1, stops[duplicate_idx][:-1])
    run_idx = duplicate_idx[is_run_start[: len(duplicate_idx)]]
    stops[run_idx] = stops[
        duplicate_idx[np.roll(is_run_start, -1)[: len(duplicate_idx)]]
    ]

    # Align pieces backwards from the trigger so that equal substrings get the same extended trigger.
    triggers = _compute_fingerprints(
        data, trigger_pos[first_idx], trigger_pos[first_idx] + parser.trigger_length
    )
    is_hot = np.isin(triggers, hot_triggers)
    hot_idx, piece_idx = expand_counts(
        is_hot * ((trigger_pos - starts)[first_idx] // POSITIONS_PER_PIECE + 1)
    )
    last_pos = trigger_pos[first_idx[hot_idx]] - piece_idx * POSITIONS_PER_PIECE
    low, high = np.maximum(
        last_pos - POSITIONS_PER_PIECE + 1, starts[first_idx[hot_idx]]
    ), np.minimum(last_pos + 1, stops[first_idx[hot_idx]])
    hot_idx, last_pos, low, high = (
        values[low < high] for values in (hot_idx, last_pos, low, high)
    )
    extended_triggers = _compute_fingerprints(
        data, last_pos, last_pos - POSITIONS_PER_PIECE + 1 + parser.min_length
    )

    def build_rows(
        phrase_idx: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        *match_values: np.ndarray,
    ) -> pa.RecordBatch:
        doc_start = doc_offsets[doc_idx[phrase_idx]]
        position_cols = {
            "start": start - doc_start,
            "stop": stop - doc_start,
            "lead": trigger_pos[phrase_idx] - start,
        }
        position_cols = {
            name: values.astype(np.int32) for name, values in position_cols.items()
        }
        match_cols = dict(zip(("trigger", "context", "repeated"), match_values))
        return pa.record_batch(
            {"key": keys.take(doc_idx[phrase_idx])} | position_cols | match_cols
        )

    unsplit_idx = first_idx[~is_hot]
    piece_contexts = _compute_fingerprints(data, low, high + parser.min_length - 1)
    run_keys = keys.field("tag").to_numpy()[doc_idx[run_idx]] ^ starts[run_idx]
    null_triggers = pa.nulls(len(run_idx), pa.int64())
    return pa.concat_batches(
        [
            build_rows(
                unsplit_idx,
                starts[unsplit_idx],
                stops[unsplit_idx],
                triggers[~is_hot],
                contexts[unsplit_idx],
                counts[~is_hot] > 1,
            ),
            build_rows(
                first_idx[hot_idx],
                low,
                high,
                extended_triggers,
                piece_contexts,
                counts[hot_idx] > 1,
            ),
            build_rows(
                run_idx,
                starts[run_idx],
                stops[run_idx],
                null_triggers,
                run_keys,
                np.ones(len(run_idx), bool),
            ),
        ]
    )


def _compute_fingerprints(
    data: bytes, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, slices(data, starts, stops)), np.uint64, len(starts)
    ).view(np.int64)


def _fetch_excerpts(texts: DataFrame, phrases: DataFrame, min_length: int) -> DataFrame:
    """Add each phrase's ``excerpt``: the bytes covered by the ``min_length``-byte substrings that start in it."""
    phrase_struct = F.struct("start", "stop", "lead", "trigger", "repeated", "crowded")
    phrases_by_doc = materialize(
        phrases.groupBy("key").agg(F.collect_list(phrase_struct).alias("phrases"))
    )

    def with_excerpt(phrase: Column) -> Column:
        length = phrase.stop - phrase.start + min_length - 1
        return phrase.withField(
            "excerpt", F.substring("bytes", phrase.start + 1, length)
        )

    excerpts = materialize(
        texts.join(phrases_by_doc, "key").select(
            "key", F.inline(F.transform("phrases", with_excerpt))
        )
    )
    release(phrases_by_doc)
    return excerpts


def _mark_repeats_by_suffix_order(
    excerpts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Return weight 1 markers for runs of positions that share ``min_length`` bytes with a neighbour in suffix order."""

    def mark_repeats(
        batch: pa.RecordBatch, buckets: list[tuple[int, int]]
    ) -> Iterator[pa.RecordBatch]:
        bucket_offsets = np.array([0] + [stop for _, stop in buckets])
        for chunk in chunk_by_size(np.diff(bucket_offsets), BUCKET_PHRASES):
            rows = batch[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
            row_idx, offset = parser.repeated_suffixes(
                rows["excerpt"].to_pylist(), rows["lead"].to_numpy()
            )
            run_starts = np.flatnonzero(
                (np.diff(row_idx, prepend=-1) != 0) | (np.diff(offset, prepend=0) != 1)
            )
            starts = (
                rows["start"].to_numpy()[row_idx[run_starts]] + offset[run_starts]
            ).astype(np.int32)
            stops = starts + np.diff(run_starts, append=len(row_idx)).astype(np.int32)
            markers = {
                "key": rows["key"].take(row_idx[run_starts]),
                "start": starts,
                "stop": stops,
                "weight": np.ones_like(stops),
            }
            yield pa.record_batch(markers)

    return map_blocks(
        excerpts.select("trigger", "key", "start", "lead", "excerpt"),
        ["trigger"],
        [],
        mark_repeats,
        _MARKER_SCHEMA,
    )


def _find_unmatched_in_ranges(
    excerpts: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Range-partition ``crowded`` phrases in parse order and return each range's unmatched and boundary positions.

    Rows with a null ``string`` are globally unique positions. The others are boundary suffixes that may have a
    match in another range; ``repeated`` indicates whether they are already known to be repeated.
    """

    def find_unmatched(rows: pa.RecordBatch) -> pa.RecordBatch:
        texts = rows["excerpt"].to_pylist()
        leads = rows["lead"].to_numpy()
        starts = rows["start"].to_numpy()
        position_counts = rows["stop"].to_numpy() - starts
        (row_idx, offset), row_offsets = expand_counts(
            position_counts
        ), sizes_to_offsets(position_counts)
        repeated, on_boundary = rows["repeated"].to_numpy(False)[row_idx], np.zeros(
            len(row_idx), bool
        )
        for mask, find_suffixes in (repeated, parser.repeated_suffixes), (
            on_boundary,
            parser.border_suffixes,
        ):
            excerpt_idx, suffix_offset = find_suffixes(texts, leads)
            mask[row_offsets[excerpt_idx] + suffix_offset] = True
        row_idx, offset, repeated, on_boundary = (
            values[on_boundary | ~repeated]
            for values in (row_idx, offset, repeated, on_boundary)
        )
        byte_starts = sizes_to_offsets([len(text) for text in texts])[row_idx] + offset
        substrings = pa.array(
            slices(b"".join(texts), byte_starts, byte_starts + parser.min_length),
            pa.binary(),
            ~on_boundary,
        )
        position_cols = {
            "key": rows["key"].take(row_idx),
            "start": (starts[row_idx] + offset).astype(np.int32),
        }
        return pa.record_batch(
            position_cols | {"repeated": repeated, "string": substrings}
        )

    def process_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                find_unmatched(batch.slice(start, BUCKET_PHRASES))
                for start in range(0, len(batch), BUCKET_PHRASES)
            )

    # Break ties by key and start so that identical suffixes can be split across ranges, avoiding skew.
    ordered = excerpts.orderBy(F.expr("substring(excerpt, lead + 1)"), "key", "start")
    return ordered.select(
        "key", "start", "stop", "lead", "repeated", "excerpt"
    ).mapInArrow(process_ranges, _UNMATCHED_SCHEMA)


def _mark_unique_starts(unmatched: DataFrame) -> DataFrame:
    """Return weight -1 markers for positions with no match within their range or across range boundaries."""
    positions = unmatched.select("key.*", "start", "repeated", "string")
    position_aggs = [F.first(name).alias(name) for name in ("id", "tag", "start")]
    is_unique = F.expr("count(*) = 1 AND NOT bool_or(repeated) AS alone")
    boundary_unique = (
        positions.filter("string IS NOT NULL")
        .groupBy("string")
        .agg(*position_aggs, is_unique)
        .filter("alone")
    )
    unique = (
        positions.filter("string IS NULL")
        .select("id", "tag", "start")
        .union(boundary_unique.select("id", "tag", "start"))
    )
    return unique.selectExpr(
        "struct(id, tag) AS key", "start", "start + 1 AS stop", "-1 AS weight"
    )


def _compute_covered_spans(markers: pa.Array, min_length: int) -> pa.Array:
    """Return each document's merged byte spans for the substrings that start where total marker weight is positive."""
    starts, stops, weights = (
        field.to_numpy() for field in pc.list_flatten(markers).flatten()
    )
    doc_base = list_rows(markers) << 32
    endpoints, endpoint_idx = np.unique(
        np.concatenate([doc_base + starts, doc_base + stops]), return_inverse=True
    )
    positive_idx = np.flatnonzero(
        np.cumsum(np.bincount(endpoint_idx, np.concatenate([weights, -weights]))) > 0
    )
    starts = endpoints[positive_idx]
    stops = endpoints[positive_idx + 1] + min_length - 1
    is_span_start = starts > np.append(-1, stops)[:-1]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(len(markers) + 1)).astype(np.int32),
        spans,
    )


def _iter_remaining_pieces(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    starts, stops = (field.to_pylist() for field in pc.list_flatten(spans).flatten())
    for value, (low, high) in zip(texts, pairwise(list_offsets(spans).tolist())):
        text = value.as_py() or b""
        yield [
            text[a:b]
            for a, b in zip([0, *stops[low:high]], [*starts[low:high], len(text)])
        ]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_remaining_pieces(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining = _iter_remaining_pieces(texts, spans)
    return pa.array(
        (
            "".join(piece.decode(errors="ignore") for piece in pieces)
            for pieces in remaining
        ),
        pa.string(),
    )
