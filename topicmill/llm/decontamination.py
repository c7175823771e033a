"""Detect exact and edited copies of benchmark items in a corpus using seed-based alignment.

Seeds are an item's rare word pairs, either adjacent or one word apart. Rarity is estimated from corpus word
frequencies rather than the pair's own count, so an item stays detectable however often it has leaked. When a document
contains two seeds at roughly the same distance as in the item (the two-hit rule of Altschul et al. 1997), the
surrounding passage is aligned with the item, allowing for word substitutions, insertions and deletions.

Items and seeds are DataFrames, so the benchmark can be any size. The corpus is tokenized twice, once to count words
and once to find seeds. Both scans apply a Bloom filter before the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from topicmill.functions.arrays import list_offsets, list_rows, list_values
from topicmill.llm.alignment import MATCH, align
from topicmill.llm.bloom import BloomFilter
from topicmill.llm.columns import (
    namespace_columns,
    document_key,
    restore_columns,
    sanitized_text,
)
from topicmill.llm.words import (
    HashSequences,
    hash_normalized_words,
    expand_counts,
    chunk_by_size,
    chunk_texts,
)
from topicmill.operators.skew import Lookup, lookup_join
from topicmill.sources.workspace import materialize

# A word pair is rare if its expected number of random item matches per corpus word is below this threshold.
# The rarer half of an item's pairs always counts as rare.
RARE_FREQUENCY_THRESHOLD = 1e-7

# Maximum difference, in words, between the spacing of two seeds in a document and in the item.
MAX_DRIFT_WORDS = 4

# An n-gram of BOILERPLATE_WORDS words is boilerplate if it occurs in more than BOILERPLATE_ITEMS items.
BOILERPLATE_WORDS, BOILERPLATE_ITEMS = 5, 10

# A one- or two-word item is not evidence of contamination if each of its words exceeds this corpus frequency.
COMMON_FREQUENCY_THRESHOLD = 1e-3

_CHUNK_BYTES = 1 << 20
_MAX_CELLS_PER_BATCH = 1 << 18

_KEY_SCHEMA = "key struct<id long, tag long>"
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, item long, item_id long, similarity double, start_word long, stop_word long"


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for a match: an alignment must score as high as an exact copy of ``share`` of the item's words.

    The required word count is clamped between ``least_words`` and ``enough_words``. Boilerplate, such as an instruction
    shared by many items, is neither counted nor scored. An item with too few non-boilerplate words must match in full.
    """

    share: float = 0.5
    least_words: int = 7
    enough_words: int = 13

    def words_needed(self, scored_word_count: Column) -> Column:
        return F.least(
            F.greatest(scored_word_count * self.share, F.lit(self.least_words)),
            F.lit(self.enough_words),
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Add a ``contaminated`` flag, the number of matched items (``n_items``) and the best match to each document.

    The best match is described by ``item_id``, ``similarity`` (alignment score divided by the item's maximum score)
    and the word range from ``start_word`` to ``stop_word`` (exclusive); all are null for a clean document. Ties and
    items with identical text resolve to the smallest id. Case and punctuation are ignored.

    Null texts are treated as empty, and empty items match nothing. Long texts are not truncated. Each row, including
    duplicates, is evaluated on its text alone. Empty input gives empty output, and an empty benchmark flags nothing.
    Other columns are preserved unless an output column of the same name overwrites them.
    """
    fields = "item_id", "similarity", "start_word", "stop_word"
    best_match = F.min_by(
        F.struct(*fields),
        F.struct(-F.col("similarity"), "item_id", "start_word", "stop_word"),
    )
    matches = _find_matches(docs, benchmark, criteria).distinct()
    summary = matches.groupBy("key").agg(
        F.count("*").alias("n_items"), best_match.alias("copy")
    )
    return restore_columns(
        lookup_join(
            namespace_columns(docs, key=document_key()), summary, ["key"], "left"
        ),
        contaminated=F.col("copy").isNotNull(),
        n_items=F.coalesce("n_items", F.lit(0)),
        **{name: F.col("copy")[name] for name in fields},
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` considers clean, unchanged."""
    contaminated = _find_matches(docs, benchmark, criteria).groupBy("key").count()
    return restore_columns(
        lookup_join(
            namespace_columns(docs, key=document_key()), contaminated, ["key"], "left"
        ).filter("count IS NULL")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    """Return the best alignment for each (document, item) pair that meets the match criteria."""
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    words = _explode_item_words(benchmark, criteria)
    seeds = Lookup(_select_seeds(_with_frequencies(words, texts)), ["seed"])
    sites = _find_candidate_sites(
        seeds.join(_find_seed_occurrences(texts, BloomFilter.of(seeds.table, "seed")))
    )

    required_words = F.when(F.first("verbatim"), F.count("*")).otherwise(
        criteria.words_needed(F.expr("count_if(reward > 0)"))
    )
    ordered_words = F.expr("sort_array(collect_list(struct(offset, word, reward)))")
    item_aggs = (
        ordered_words["word"].alias("words"),
        ordered_words["reward"].alias("rewards"),
        (MATCH * required_words).alias("needed"),
    )
    candidates = lookup_join(
        sites, words.groupBy("item", "item_id").agg(*item_aggs), ["item"]
    )
    candidates_by_doc = candidates.groupBy("key").agg(
        F.collect_list(F.struct(candidates.drop("key").columns)).alias("wanted")
    )
    return lookup_join(texts, candidates_by_doc, ["key"]).mapInArrow(
        _align_sites, _MATCH_SCHEMA
    )


def _item_window() -> WindowSpec:
    return Window.partitionBy("item").orderBy("offset")


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, HashSequences]]:
    for batch in batches:
        for row_slice in chunk_texts(batch["text"], _CHUNK_BYTES):
            words = hash_normalized_words(batch["text"][row_slice])
            yield batch[row_slice], HashSequences(
                words.values.view(np.int64), words.offsets
            )


def _explode_item_words(benchmark: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Return one row per distinct ``item`` and ``offset``, with the ``word`` hash and its match ``reward``."""

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _tokenize_batches(batches):
            item_idx, offset = expand_counts(words.counts)
            ids = {name: chunk[name].take(item_idx) for name in ("item", "item_id")}
            yield pa.record_batch(ids | {"offset": offset, "word": words.values})

    items = benchmark.groupBy(sanitized_text().alias("text")).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    words = items.withColumn("item", F.xxhash64("text"))
    words = words.mapInArrow(
        explode_words, "item long, item_id long, offset long, word long"
    )
    ngram_words = [
        F.lead("word", step).over(_item_window()) for step in range(BOILERPLATE_WORDS)
    ]
    ngrams = materialize(
        words.withColumn(
            "run", F.when(ngram_words[-1].isNotNull(), F.xxhash64(*ngram_words))
        )
    )
    item_counts = (
        ngrams.dropna(subset="run")
        .groupBy("run")
        .agg(F.expr("count(DISTINCT item) AS holders"))
    )
    with_boilerplate = lookup_join(
        ngrams, item_counts.filter(f"holders > {BOILERPLATE_ITEMS}"), ["run"], "left"
    )
    not_boilerplate = (
        F.max("holders")
        .over(_item_window().rowsBetween(1 - BOILERPLATE_WORDS, 0))
        .isNull()
    )
    verbatim_expr = f"count_if(is_own) OVER (PARTITION BY item) < {max(criteria.least_words, 3)} AS verbatim"
    flagged = with_boilerplate.withColumn("is_own", not_boilerplate).selectExpr(
        *words.columns, "is_own", verbatim_expr
    )
    return materialize(
        flagged.selectExpr(
            *words.columns, "verbatim", f"IF(is_own OR verbatim, {MATCH}, 0L) AS reward"
        )
    )


def _with_frequencies(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``share``, each word's relative frequency in the corpus with add-one smoothing."""
    word_filter = BloomFilter.of(words, "word")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, corpus in _tokenize_batches(batches):
            unique_words, occurrences = np.unique(corpus.values, return_counts=True)
            candidate_idx = word_filter.candidates(unique_words)
            yield pa.record_batch(
                {
                    "word": unique_words[candidate_idx],
                    "uses": occurrences[candidate_idx],
                }
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "uses": [len(corpus.values)]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word long, uses long"
    )
    word_counts = Lookup(
        partial_counts.groupBy("word").agg(F.expr("sum(uses) AS uses")),
        ["word"],
        total=F.max("uses"),
    )
    frequency = F.expr(
        f"(coalesce(uses, 0) + 1) / {(word_counts.measured['total'] or 0) + 1}"
    )
    return word_counts.join(words, "left").withColumn("share", frequency)


def _select_seeds(words: DataFrame) -> DataFrame:
    """Return each item's ``seed`` hashes with their ``offset``. Items that must match in full need only the best seed."""

    def pair_seed(gap: int) -> Column:
        second_word = F.lead(F.struct("word", "share", "reward"), gap).over(
            _item_window()
        )
        seed = F.col("word").bitwiseXOR(F.shiftleft(second_word["word"], gap))
        probability = F.when(
            second_word["reward"] > 0, F.col("share") * second_word["share"]
        )
        return F.struct(seed.alias("seed"), probability.alias("chance"))

    over_item = "OVER (PARTITION BY item)"
    with_stats = words.selectExpr(
        "*", f"count(*) {over_item} AS length", f"min(share) {over_item} AS rarest"
    )
    unigram_seed = F.expr("struct(word AS seed, IF(length = 1, share, NULL) AS chance)")
    with_pairs = with_stats.withColumn(
        "pairs", F.array(unigram_seed, pair_seed(1), pair_seed(2))
    )
    informative = with_pairs.filter(
        f"reward > 0 AND (length > 2 OR rarest <= {COMMON_FREQUENCY_THRESHOLD})"
    )
    pairs = materialize(
        informative.selectExpr("item", "offset", "verbatim", "inline(pairs)").filter(
            "chance IS NOT NULL"
        )
    )
    seed_counts = (
        pairs.groupBy("seed").agg(F.expr("count(*) AS sharing")).filter("sharing > 1")
    )
    with_counts = lookup_join(pairs, seed_counts, ["seed"], "left", "sharing").fillna(
        1, "sharing"
    )

    # If a pair repeats within an item, its first two occurrences are enough for the two-hit rule.
    numbered = with_counts.withColumn(
        "nth", F.row_number().over(Window.partitionBy("item", "seed").orderBy("offset"))
    )
    rarity_window = "(PARTITION BY item ORDER BY IF(verbatim, sharing, 1), sharing * chance, seed, offset)"
    ranked = numbered.filter("nth <= 2").selectExpr(
        "*", f"row_number() OVER {rarity_window} AS rank", f"count(*) {over_item} AS n"
    )
    is_rare = f"IF(verbatim, rank = 1, rank <= n div 2 + 1 OR sharing * chance < {RARE_FREQUENCY_THRESHOLD})"
    return ranked.filter(is_rare).select("seed", "item", "offset", "verbatim")


def _find_seed_occurrences(texts: DataFrame, seed_filter: BloomFilter) -> DataFrame:
    """Return the ``position`` and ``seed`` hash of every corpus word and word pair that passes the Bloom filter."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, corpus in _tokenize_batches(batches):
            for gap in range(3):
                hashes = (
                    corpus.values[:-gap] ^ (corpus.values[gap:] << gap)
                    if gap
                    else corpus.values
                )
                hit_idx = seed_filter.candidates(hashes)
                doc_idx = np.searchsorted(corpus.offsets, hit_idx, "right") - 1
                columns = {
                    "key": chunk["key"].take(doc_idx),
                    "position": hit_idx - corpus.offsets[doc_idx],
                    "seed": hashes[hit_idx],
                }
                yield pa.record_batch(columns).filter(
                    hit_idx + gap < corpus.offsets[doc_idx + 1]
                )

    return texts.mapInArrow(scan_batches, f"{_KEY_SCHEMA}, position long, seed long")


def _find_candidate_sites(hits: DataFrame) -> DataFrame:
    """Return sorted seed ``positions`` per (document, item) pair, applying the two-hit rule to non-verbatim items."""
    with_origin = hits.selectExpr(
        "key", "item", "verbatim", "seed", "position", "position - offset AS origin"
    ).distinct()
    origin_window = Window.partitionBy("key", "item").orderBy("origin", "position")
    with_drift = with_origin.withColumn(
        "drift", F.col("origin") - F.lag("origin").over(origin_window)
    )
    sites = with_drift.filter(f"verbatim OR drift <= {MAX_DRIFT_WORDS}")
    return sites.groupBy("key", "item").agg(
        F.expr("sort_array(collect_set(position)) AS positions")
    )


def _align_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, corpus in _tokenize_batches(batches):
        candidates = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
        item_offsets, words, rewards = list_offsets(candidates["words"]), *map(
            list_values, (candidates["words"], candidates["rewards"])
        )
        pair_idx, doc_idx, passage_spans = _build_passage_spans(
            candidates["positions"],
            list_rows(chunk["wanted"]),
            np.diff(item_offsets),
            corpus,
        )
        item_spans = np.stack(
            [item_offsets[pair_idx], item_offsets[pair_idx + 1]], axis=1
        )
        batch_slices = chunk_by_size(
            np.diff(passage_spans).ravel(), _MAX_CELLS_PER_BATCH
        )
        score, start, stop = np.hstack(
            [
                align(words, item_spans[s], corpus.values, passage_spans[s], rewards)
                for s in batch_slices
            ]
        )
        match_idx = np.flatnonzero(score >= candidates["needed"].to_numpy()[pair_idx])
        match_idx = match_idx[np.argsort(-score[match_idx], kind="stable")]
        columns = {
            "key": chunk["key"].take(doc_idx),
            "item": candidates["item"].take(pair_idx),
            "item_id": candidates["item_id"].take(pair_idx),
            "similarity": score / np.add.reduceat(rewards, item_offsets[:-1])[pair_idx],
            "start_word": start - corpus.offsets[doc_idx],
            "stop_word": stop - corpus.offsets[doc_idx],
        }
        yield pa.record_batch(columns).take(
            match_idx[np.unique(pair_idx[match_idx], return_index=True)[1]]
        )


def _build_passage_spans(
    positions: pa.Array,
    pair_to_doc: np.ndarray,
    item_lengths: np.ndarray,
    corpus: HashSequences,
) -> tuple[np.ndarray, ...]:
    """Return pair indices, document indices and spans to align, merging overlaps within each (document, item) pair."""
    pair_idx = list_rows(positions)
    doc_idx = pair_to_doc[pair_idx]
    # Gap penalties would cancel out the score of any alignment longer than this radius.
    position = corpus.offsets[doc_idx] + list_values(positions)
    radius = (MATCH + 1) * item_lengths[pair_idx]
    start, stop = np.clip(
        [position - radius, position + radius],
        corpus.offsets[doc_idx],
        corpus.offsets[doc_idx + 1],
    )
    is_span_start = (np.diff(pair_idx, prepend=-1) != 0) | (start >= np.roll(stop, 1))
    return (
        pair_idx[is_span_start],
        doc_idx[is_span_start],
        np.stack([start[is_span_start], stop[np.roll(is_span_start, -1)]], axis=1),
    )
