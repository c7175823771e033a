"""Top-k cosine similarity search for papers within a project, either exact or at a calibrated recall.

Small projects are compared in a single block. Large projects are searched through their stems' posting lists:

1. A cheap initial pass gives every paper a lower bound (``floor``): the cosine of its k-th best match so far.
2. With stems ordered from rare to common, a paper's suffix norm (``rest``) is its vector's norm from a stem onward.
   The cosine of two papers is at most the product of their suffix norms at their first shared stem (the L2-norm bound
   of Anastasiu and Karypis 2015), so a paper only probes the lists where that product can reach its lower bound.
3. For a recall below 1, exact results for a sample of each project determine the margin by which the product must
   exceed the lower bound.

A paper falls back to a full scan of its project when probing would cost more. Long posting lists are split into
tiles, so no task holds a frequent stem's entire list and candidates are never capped per list or per paper.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import list_offsets, list_values
from topicmill.functions.numbers import (
    ZERO_TOLERANCE,
    SCORE_DECIMALS,
    score_desc,
    hash_to_unit_interval,
)
from topicmill.functions.sparse import SparseRows, dot_products
from topicmill.operators.blocks import top_k_columns, map_blocks, with_tile_grid
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.recall import DEFAULT_RECALL, RecallTarget
from topicmill.operators.skew import Lookup, lookup_join, top_n_per_group
from topicmill.sources.workspace import materialize, materialize_with_metrics

# A block holds about this many query papers and as many candidate papers.
TILE_ROWS = 512

# The initial pass compares a paper with one tile of its project and one tile for each of this many top-weighted stems.
INITIAL_STEMS = 4

# A stem with more postings than fit in a tile is split into this many lists, bucketed by suffix norm.
LEVELS = 8

# Approximate cost of shuffling a paper to a posting list, measured in pairwise comparisons.
PROBE_COST = 128

_PAIR = [*PAPER_KEY, "related_id"]
_LIST = ["project_id", "list"]
_DUPLICATE_KEY = ["project_id", "vector_hash", "vector_check"]
_VECTOR_COLUMNS = [*PAPER_KEY, "terms", "weights", "floor"]


def find_related_papers(
    weights: DataFrame, count: int, recall: float = DEFAULT_RECALL
) -> DataFrame:
    """Return up to ``count`` rows per paper with ``rank``, ``related_id`` and the pair's exact, positive ``cosine``.

    Every project gets at least the fraction ``recall`` of its exact results; 1 returns all of them. Among papers with
    identical vectors, only the first ``count`` + 1 are searched. Later duplicates cannot outrank them and reuse the
    last one's matches.
    """
    target = RecallTarget(recall)
    vectors = materialize(_build_paper_vectors(weights))
    first_copies = top_n_per_group(
        vectors, _DUPLICATE_KEY, ["doc_id"], count + 1
    ).withColumnRenamed("rank", "copy_no")
    papers, metrics = materialize_with_metrics(
        first_copies, crowds=F.expr(f"count_if(copy_no > {count})")
    )
    project_sizes = papers.groupBy("project_id").agg(F.expr("count(*) AS project_size"))
    large_projects = Lookup(
        project_sizes.filter(f"project_size > {TILE_ROWS}"),
        ["project_id"],
        "project_size",
    )
    with_sizes = large_projects.join(papers, "left")
    matches = _top_matches_in_blocks(
        with_sizes.filter("project_size IS NULL").select(_VECTOR_COLUMNS),
        ["project_id"],
        count,
    )
    if not large_projects.is_empty:
        matches = matches.union(
            _search_posting_lists(
                with_sizes.filter("project_size IS NOT NULL"), count, target
            )
        )
    top_matches = _rank_matches(matches, count)
    return (
        _with_duplicate_matches(materialize(top_matches), papers, vectors, count)
        if metrics["crowds"]
        else top_matches
    )


def _build_paper_vectors(weights: DataFrame) -> DataFrame:
    """Return one row per paper, with its shared stems as hashed ``terms`` and the posting ``lists`` it belongs to."""
    suffix_norm_sql = "sqrt(sum(unit_weight * unit_weight) OVER (PARTITION BY project_id, doc_id ORDER BY df DESC, term DESC))"
    list_id_sql = (
        f"xxhash64(term, IF(df > {TILE_ROWS}, ceil(float(rest) * {LEVELS}), 0L))"
    )
    entry_sql = f"struct(xxhash64(term) AS term, unit_weight, struct({list_id_sql} AS list, rest) AS listed)"
    shared_terms = weights.filter("df > 1").withColumn("rest", F.expr(suffix_norm_sql))
    return (
        shared_terms.groupBy(PAPER_KEY)
        .agg(F.expr(f"sort_array(collect_list({entry_sql})) AS entries"))
        .selectExpr(
            *PAPER_KEY,
            "entries.term AS terms",
            "entries.unit_weight AS weights",
            "entries.listed AS lists",
        )
        .withColumn(
            "rounded", F.expr("transform(weights, weight -> rint(weight * 1e12))")
        )
        .selectExpr(
            "*",
            "xxhash64(terms, rounded) AS vector_hash",
            "xxhash64(rounded, terms) AS vector_check",
        )
        .selectExpr("* EXCEPT (rounded)", "0D AS floor")
    )


def _search_posting_lists(
    papers: DataFrame, count: int, target: RecallTarget
) -> DataFrame:
    known_matches = materialize(
        _rank_matches(_find_initial_matches(papers, count), count)
    )
    lower_bounds = known_matches.filter(f"rank = {count}").selectExpr(
        *PAPER_KEY, f"greatest(cosine - {2 * ZERO_TOLERANCE}, 0D) AS floor"
    )
    papers = materialize(
        papers.drop("floor").join(lower_bounds, PAPER_KEY, "left").fillna(0.0, "floor")
    )
    postings = papers.selectExpr(*PAPER_KEY, "project_size", "floor", "inline(lists)")
    list_stats = postings.groupBy(_LIST).agg(
        F.expr("count(*) AS holders"), F.expr("max(rest) AS greatest_rest")
    )
    margin = F.expr(
        "float(coalesce(try_divide(rest * greatest_rest, floor), double('Infinity')))"
    )
    visits = (
        lookup_join(postings, list_stats, _LIST, popularity="holders")
        .withColumn("margin", margin)
        .filter("margin >= 1")
    )
    if not target.is_exact:
        sample = papers.filter(
            hash_to_unit_interval("doc_id") * F.col("project_size") < target.sample_size
        )
        ground_truth = materialize(_rank_matches(_scan(sample, papers, count), count))
        margin_thresholds = _calibrate_margins(
            ground_truth, known_matches, visits, postings, target
        )
        visits = (
            lookup_join(visits, margin_thresholds, ["project_id"])
            .filter("margin >= needed")
            .join(ground_truth, PAPER_KEY, "left_anti")
        )
        known_matches = known_matches.union(ground_truth)
    return known_matches.drop("rank").union(_pay_visits(papers, visits, count))


def _find_initial_matches(papers: DataFrame, count: int) -> DataFrame:
    """Find initial matches within tiles of each paper's project and top-weighted stems.

    Duplicates hash to the same tiles, so the representative of a duplicate group always finds the others.
    """
    top_stems_sql = f"slice(sort_array(arrays_zip(CAST(weights AS array<float>), terms), false).terms, 1, {INITIAL_STEMS})"
    postings = papers.selectExpr(
        *_VECTOR_COLUMNS,
        "vector_hash",
        f"explode(array_append({top_stems_sql}, 0L)) AS list",
    )
    large_lists = (
        postings.groupBy(_LIST)
        .agg(F.expr(f"ceil(count(*) / {TILE_ROWS}) AS tiles"))
        .filter("tiles > 1")
    )
    tile = F.expr("pmod(xxhash64(vector_hash, list), coalesce(tiles, 1))")
    tiled = lookup_join(postings, large_lists, _LIST, "left", "tiles").withColumn(
        "tile", tile
    )
    return _top_matches_in_blocks(tiled, [*_LIST, "tile"], count)


def _calibrate_margins(
    ground_truth: DataFrame,
    known_matches: DataFrame,
    visits: DataFrame,
    postings: DataFrame,
    target: RecallTarget,
) -> DataFrame:
    """Return the largest margin per project at which the sampled papers still meet the recall target."""
    match_postings = postings.selectExpr(*_LIST, "doc_id AS related_id").join(
        ground_truth.select(_PAIR), ["project_id", "related_id"]
    )
    reachable = match_postings.join(visits, [*PAPER_KEY, "list"]).select(
        *_PAIR, "margin"
    )
    already_found = ground_truth.join(known_matches, _PAIR, "left_semi").selectExpr(
        *_PAIR, "float('Infinity')"
    )
    margins = (
        reachable.union(already_found)
        .groupBy(_PAIR)
        .agg(F.expr("max(margin) AS margin"))
    )
    cutoff_rank_sql = (
        f"int(least(ceil(count(*) * {target.needed_in_sample()}D), count(*)))"
    )
    margin_threshold = F.expr(
        f"element_at(sort_array(collect_list(margin), false), {cutoff_rank_sql}) AS needed"
    )
    return margins.groupBy("project_id").agg(margin_threshold)


def _pay_visits(papers: DataFrame, visits: DataFrame, count: int) -> DataFrame:
    """Probe each paper's posting lists in ``visits``, or scan its project if that is cheaper.

    List 0 represents the whole project. Candidates are only sent to lists that at least one paper probes.
    """
    route_sql = f"IF(sum(holders + {PROBE_COST}) > max(project_size), array(0L), collect_list(list)) AS route"
    routes = materialize(visits.groupBy(PAPER_KEY).agg(F.expr(route_sql)))
    probed_lists = routes.selectExpr("project_id", "explode(route) AS list").distinct()
    candidates = papers.selectExpr(
        *_VECTOR_COLUMNS, "explode(array_append(lists.list, 0L)) AS list"
    )
    queries = papers.join(routes, PAPER_KEY).selectExpr(
        *_VECTOR_COLUMNS, "explode(route) AS list"
    )
    return _match_in_tiles(queries, lookup_join(candidates, probed_lists, _LIST), count)


def _scan(queries: DataFrame, papers: DataFrame, count: int) -> DataFrame:
    return _match_in_tiles(
        *(side.withColumn("list", F.expr("0L")) for side in (queries, papers)), count
    )


def _match_in_tiles(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    columns = [*_VECTOR_COLUMNS, "list"]
    rows = queries.selectExpr(*columns, "false AS is_member").union(
        candidates.selectExpr(*columns, "true")
    )
    return _top_matches_in_blocks(
        with_tile_grid(rows, _LIST, "doc_id", TILE_ROWS),
        [*_LIST, "query_tile", "member_tile"],
        count,
    )


def _top_matches_in_blocks(
    rows: DataFrame, block: Sequence[str], count: int
) -> DataFrame:
    """Return each query paper's top matches per block that score above its ``floor``.

    Without an ``is_member`` column, every paper is both a query and a candidate.
    """
    side_cols = ["is_member"] if "is_member" in rows.columns else []

    def search_blocks(
        batch: pa.RecordBatch, spans: list[tuple[int, int]]
    ) -> Iterator[pa.RecordBatch]:
        vectors = SparseRows(
            list_offsets(batch["terms"]),
            list_values(batch["terms"]),
            list_values(batch["weights"]),
        )
        ids = batch["doc_id"].dictionary_encode().indices.to_numpy()
        results = []
        for start, stop in spans:
            queries = candidates = slice(start, stop)
            if side_cols:
                boundary = start + batch["is_member"][start:stop].false_count
                queries = slice(start, boundary)
                candidates = slice(boundary, stop)
            cosines = dot_products(vectors[queries], vectors[candidates]) * (
                ids[queries, None] != ids[candidates]
            )
            top_k = top_k_columns(
                np.where(cosines > 0, np.rint(cosines * 10.0**SCORE_DECIMALS), -1),
                count,
            )
            query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
            results.append(
                (
                    query_idx + queries.start,
                    top_k.ravel() + candidates.start,
                    cosines[query_idx, top_k.ravel()],
                )
            )
        query_idx, related_idx, cosine = map(np.concatenate, zip(*results))
        matches = (
            batch.select(PAPER_KEY)
            .take(query_idx)
            .append_column("related_id", batch["doc_id"].take(related_idx))
        )
        yield matches.append_column("cosine", pa.array(cosine)).filter(
            cosine > batch["floor"].to_numpy()[query_idx]
        )

    schema = "project_id string, doc_id string, related_id string, cosine double"
    return map_blocks(rows, block, [*side_cols, "doc_id"], search_blocks, schema)


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    deduplicated = (
        matches.repartition(*PAPER_KEY)
        .groupBy(_PAIR)
        .agg(F.expr("max(cosine) AS cosine"))
    )
    return top_n_per_group(
        deduplicated, PAPER_KEY, [score_desc("cosine"), "related_id"], count
    )


def _with_duplicate_matches(
    top_matches: DataFrame, papers: DataFrame, vectors: DataFrame, count: int
) -> DataFrame:
    representatives = papers.filter(f"copy_no > {count}").select(
        *_DUPLICATE_KEY, "doc_id"
    )
    representative_matches = representatives.join(
        top_matches, PAPER_KEY
    ).withColumnRenamed("doc_id", "last_id")
    duplicate_matches = lookup_join(
        vectors.select(*_DUPLICATE_KEY, "doc_id"),
        representative_matches,
        _DUPLICATE_KEY,
    ).filter("doc_id > last_id")
    return top_matches.union(duplicate_matches.select(top_matches.columns))
