"""Vocabulary divergence of each source from its language and from other sources, in exact integer arithmetic.

A group is a (``lang``, ``source``) pair. Within a group or language, a term with ``count`` occurrences has the
smoothed share ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``, where V is the language's vocabulary
size and N is the total count over that vocabulary. The divergence between two shares is the triangular
discrimination ``floor((p - q)^2 / (p + q))``.

A share depends on a term only through its count, so terms with equal counts are bucketed into cells. Scoring and
ranking run per cell, and only the few top-ranked cells are joined back to their terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.llm.columns import sanitized_text
from topicmill.llm.words import chunk_texts
from topicmill.operators.frames import repartition_for_expansion
from topicmill.operators.skew import Lookup, lookup_join, top_n_per_group
from topicmill.sources.workspace import materialize, release, eager_shuffle_cleanup

SCALE = 1_000_000_000

# Bytes of text pre-aggregated at a time within a task, before Spark sums the partial counts.
CHUNK_BYTES = 4 << 20

# Approximate number of sources per tile in the self-join of sources that share a term.
TILE_SOURCES = 64

_GROUP = ["lang", "source"]
_CELL = ["lang", "source", "uses", "lang_uses"]

# Lowercases ASCII letters, preserves non-ASCII bytes and maps all other ASCII bytes to a space.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 32 for byte in range(256)
).lower()


def audit_source_divergence(
    docs: DataFrame, min_documents: int = 10, top_terms: int = 10, smoothing: int = 2
) -> DataFrame:
    """Return a divergence report with columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Where ``part`` is ``pair``, the items are the language's other sources, and the value is the divergence summed
    over the whole vocabulary. Where it is ``term``, the items are the group's ``top_terms`` most overrepresented
    terms relative to its language. Rows are ranked by descending value, with ties broken by the item's UTF-8 bytes.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. A language's vocabulary contains the terms
    found in at least ``min_documents`` of its documents. Null ``text``, ``lang`` and ``source`` are treated as empty
    strings; a group without terms still gets pair rows. Texts are not truncated and rows are not deduplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    if smoothing < 1:
        raise ValueError(
            "smoothing must be at least 1, or a group without terms would have no shares"
        )
    texts = docs.select(
        *(sanitized_text(name).alias(name) for name in (*_GROUP, "text"))
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        term_counts = materialize(_count_terms(texts))
        vocab_counts, groups = _filter_to_vocabulary(
            term_counts, min_documents, smoothing
        )
        release(term_counts)
        cell_sizes = groups.join(
            vocab_counts.groupBy(_CELL).agg(F.expr("count(*) AS terms"))
        )
        shares = {
            "p": _smoothed_share("uses", "mass", smoothing),
            "q": _smoothed_share("lang_uses", "lang_mass", smoothing),
        }
        cells = materialize(
            cell_sizes.withColumns(shares).select(*_CELL, "terms", "p", "q", "absent")
        )
    postings = groups.join(vocab_counts.filter("holders > 1")).withColumn(
        "p", shares["p"]
    )
    rank = F.row_number().over(
        Window.partitionBy(_GROUP).orderBy(F.desc("value"), "item")
    )
    pairs = _compute_pairwise_divergence(postings, cells, groups.table).withColumn(
        "rank", rank
    )
    terms = _find_overrepresented_terms(vocab_counts, cells, top_terms)
    output_exprs = "item", "value", "int(rank) AS rank"
    return pairs.selectExpr(*_GROUP, "'pair' AS part", *output_exprs).union(
        terms.selectExpr(*_GROUP, "'term'", *output_exprs)
    )


def _count_terms(texts: DataFrame) -> DataFrame:
    """Compute term frequency (``uses``) and document frequency (``documents``) per group.

    Every group also gets a row for the empty term.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "ascending") for name in _GROUP])
            yield from (
                _count_chunk_terms(sorted_batch[chunk])
                for chunk in chunk_texts(sorted_batch["text"], CHUNK_BYTES)
            )

    partial_counts = texts.mapInArrow(
        count_partition,
        "lang string, source string, term string, uses long, documents long",
    )
    return partial_counts.groupBy(*_GROUP, "term").agg(
        F.expr("sum(uses) AS uses"), F.expr("sum(documents) AS documents")
    )


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Count terms per group in one chunk.

    The chunk must be sorted by group, so that sorting tokens by (term, text) makes each group's occurrences contiguous.
    """
    normalized = (
        b" " + text.translate(_TERM_TRANSLATION_TABLE)
        for text in chunk["text"].cast(pa.large_binary()).to_pylist()
    )
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.large_binary()).view(pa.large_string())
    )
    terms = tokens.flatten().dictionary_encode()
    occurrences = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | tokens.value_parent_indices().to_numpy()
    )
    term_ids = occurrences >> 32
    text_ids = occurrences & 0xFFFFFFFF

    key_changes = [
        pc.not_equal(chunk[name][1:], chunk[name][:-1]).to_numpy(False)
        for name in _GROUP
    ]
    group_ids = np.append(0, np.cumsum(np.any(key_changes, axis=0)))
    run_starts = np.flatnonzero(
        np.diff(term_ids << 32 | group_ids[text_ids], prepend=-1)
    )
    counts = {
        "term": terms.dictionary.take(term_ids[run_starts]).cast(pa.string()),
        "uses": np.diff(run_starts, append=len(occurrences)),
        "documents": np.add.reduceat(
            np.diff(occurrences, prepend=-1) != 0, run_starts, dtype=np.int64
        ),
    }
    return pa.record_batch(
        {name: chunk[name].take(text_ids[run_starts]) for name in _GROUP} | counts
    )


def _filter_to_vocabulary(
    term_counts: DataFrame, min_documents: int, smoothing: int
) -> tuple[DataFrame, Lookup]:
    """Return the in-vocabulary term counts and a lookup of each group's share denominators.

    ``holders`` is the number of sources containing a term, and ``absent`` is a group's share for an unseen term.
    """
    agg_exprs = (
        "sum(uses) AS lang_uses",
        "sum(documents) AS documents",
        "count(*) AS holders",
    )
    term_totals = (
        term_counts.filter("term != ''")
        .groupBy("lang", "term")
        .agg(*map(F.expr, agg_exprs))
    )
    vocabulary = Lookup(
        term_totals.filter(f"documents >= {min_documents}").drop("documents"),
        ["lang", "term"],
        "holders",
    )
    vocab_counts = materialize(vocabulary.join(term_counts.drop("documents")))

    languages = vocabulary.table.groupBy("lang").agg(
        F.expr("count(*) AS size"), F.expr("sum(lang_uses) AS lang_total")
    )
    frequencies = vocab_counts.select(*_GROUP, "uses").union(
        term_counts.filter("term = ''").selectExpr(*_GROUP, "0L")
    )
    groups = lookup_join(
        frequencies.groupBy(_GROUP).agg(F.expr("sum(uses) AS total")),
        languages,
        ["lang"],
        "left",
    ).fillna(0)
    denominators = (
        f"total + {smoothing} * size AS mass",
        f"lang_total + {smoothing} * size AS lang_mass",
    )
    groups = groups.selectExpr(*_GROUP, "size", *denominators).withColumn(
        "absent", _smoothed_share("0", "mass", smoothing)
    )
    return vocab_counts, Lookup(groups, _GROUP)


def _smoothed_share(count: str, denominator: str, smoothing: int) -> Column:
    """Compute the smoothed share, using decimals because the product can overflow 64 bits.

    An empty vocabulary has a denominator of 0; the resulting share never contributes to a sum.
    """
    return F.expr(
        f"1 + (CAST({count} + {smoothing} AS decimal(20)) * {SCALE}) div greatest({denominator}, {smoothing})"
    )


def _divergence_sql(p: str, q: str) -> str:
    return f"((({p} - {q}) * ({p} - {q})) div ({p} + {q}))"


def _find_overrepresented_terms(
    kept: DataFrame, cells: DataFrame, count: int
) -> DataFrame:
    """Return each group's ``count`` most overrepresented terms from the in-vocabulary counts in ``kept``.

    Cells with equal divergence form a tier. A tier is retained if fewer than ``count`` terms rank above it.
    """
    tier_keys = [*_GROUP, "value"]
    scored_cells = cells.filter("p > q").selectExpr(
        *_CELL, "terms", f"{_divergence_sql('p', 'q')} AS value"
    )
    tiers = top_n_per_group(
        scored_cells.groupBy(tier_keys).agg(F.expr("sum(terms) AS terms")),
        _GROUP,
        [F.desc("value")],
        count,
    )
    rank_offset = F.sum("terms").over(
        Window.partitionBy(_GROUP).orderBy("rank")
    ) - F.col("terms")
    top_tiers = tiers.select(*tier_keys, rank_offset.alias("above")).filter(
        f"above < {count}"
    )
    top_cells = lookup_join(scored_cells, top_tiers, tier_keys).drop("terms")
    ranked_terms = top_n_per_group(
        lookup_join(kept, top_cells, _CELL), tier_keys, ["term"], count
    )
    return ranked_terms.selectExpr(
        *tier_keys, "term AS item", "above + rank AS rank"
    ).filter(f"rank <= {count}")


def _compute_pairwise_divergence(
    postings: DataFrame, cells: DataFrame, groups: DataFrame
) -> DataFrame:
    """Sum the divergence for every pair of sources in a language, without generating rows for zero counts.

    The baseline assumes that neither source contains any term. Each source's cells then add a correction that
    assumes the other source lacks those terms. A final correction covers the terms present in both.
    """
    pair_keys = [*_GROUP, "item"]
    both_absent = _divergence_sql("absent", "other_absent")
    one_sided_delta = f"{_divergence_sql('p', 'other_absent')} - {both_absent}"
    other_sources = Lookup(
        groups.selectExpr("lang", "source AS item", "absent AS other_absent"), ["lang"]
    )
    baseline_pairs = other_sources.join(
        repartition_for_expansion(groups, *_GROUP)
    ).filter("source < item")
    by_share = cells.groupBy(*_GROUP, "p", "absent").agg(F.expr("sum(terms) AS terms"))
    one_sided_pairs = other_sources.join(
        repartition_for_expansion(by_share, *_GROUP, "p")
    ).filter("source != item")

    num_tiles = f"ceil(holders / {TILE_SOURCES})"
    join_keys = ["lang", "term", "tile"]
    salted = postings.selectExpr(
        "lang",
        "term",
        f"pmod(xxhash64(source), {num_tiles}) AS tile",
        "source",
        "p",
        "absent",
    )
    replicated = postings.selectExpr(
        "lang",
        "term",
        f"explode(sequence(0L, {num_tiles} - 1))",
        "source",
        "p",
        "absent",
    )
    replicated = replicated.toDF(*join_keys, "item", "q", "other_absent")
    shared = repartition_for_expansion(salted, *join_keys).join(
        repartition_for_expansion(replicated, *join_keys).hint("merge"), join_keys
    )
    two_sided_delta = f"{_divergence_sql('p', 'q')} - {_divergence_sql('absent', 'q')} - ({one_sided_delta})"

    contributions = (
        baseline_pairs.selectExpr(*pair_keys, f"size * {both_absent} AS value")
        .union(one_sided_pairs.selectExpr(*pair_keys, f"terms * ({one_sided_delta})"))
        .union(
            shared.filter("source < item")
            .groupBy(pair_keys)
            .agg(F.expr(f"sum({two_sided_delta})"))
        )
    )
    symmetric = contributions.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )
    return symmetric.groupBy(pair_keys).agg(F.expr("sum(value) AS value"))
