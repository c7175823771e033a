"""Build a k-nearest-neighbor graph by cosine similarity using NN-Descent (Dong, Charikar and Li 2011).

1. Initialize each vector with its links from a previous graph or, for a *fresh* vector without enough of those, with
   the best matches in its nearest cells.
2. A vector's forward and reverse neighbors form its neighborhood (the ``circle`` column). Each iteration compares the
   members of each neighborhood and keeps every vector's best links, skipping neighborhoods with no new link.
   Neighborhoods in one cell overlap heavily, so they are grouped into a block (the ``district`` column) that receives
   each vector once.
3. Iterate until recall, measured against exact results for a sample, meets the target. Fresh vectors are sampled as a
   separate stratum, so high recall on the existing graph cannot mask low recall on a few new vectors.

If the iterations stall below the target, the remaining vectors fall back to an index search, exact if necessary. The
per-vector cost of an iteration is independent of dataset size, whereas a search probes more cells as the dataset grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import list_rows, list_values, split_row_ranges
from topicmill.functions.numbers import (
    ZERO_TOLERANCE,
    SCORE_DECIMALS,
    hash_to_unit_interval,
)
from topicmill.operators.blocks import BlockKernel, map_blocks
from topicmill.operators.recall import DEFAULT_RECALL, RecallTarget
from topicmill.operators.skew import Lookup, lookup_join, salted_join, top_n_per_group
from topicmill.operators.vector_index import DIRECTION, VectorIndex
from topicmill.operators.vector_search import ranked, search_tiles, unit_vectors
from topicmill.sources.workspace import materialize, materialize_with_metrics, release

# Links kept per vector beyond the requested neighbor count. They provide paths to closer neighbors.
EXTRA_LINKS = 15

# Number of cells probed to initialize a fresh vector.
INITIAL_CELLS = 3

# Target rows per tile. Larger neighborhoods are hash-partitioned into tiles, with a new salt in each iteration.
TILE_ROWS = 96

# Target neighborhoods per block. Larger cells are hash-partitioned into several blocks.
NEIGHBORHOODS_PER_BLOCK = 8192

# Iteration has stalled when the number of new links drops to this fraction of the initial number.
STALL_THRESHOLD = 0.005

# Tiles are padded to a multiple of this, so that tiles of similar size share one batched matrix multiplication.
_PADDING = 8

_SEATS_AT_ONCE, _OFFERS_AT_ONCE = 10_000, 1 << 19

_LINK_COLUMNS = ["id", "neighbor", "cosine"]


@dataclass(frozen=True)
class NeighborGraph:
    """A k-NN graph: ``rows`` of ``id``, ``rank``, ``neighbor`` and exact ``cosine``, plus ``links`` for a warm start.

    ``recalls`` holds the sample recall after initialization and after each step, as the minimum over the strata.
    """

    rows: DataFrame
    links: DataFrame
    fresh_vectors: int
    recalls: list[float]
    needed_search: bool


def build_neighbor_graph(
    index: VectorIndex,
    count: int,
    recall: float = DEFAULT_RECALL,
    previous_links: DataFrame | None = None,
) -> NeighborGraph:
    """Find the ``count`` nearest neighbors of each member of an index with integer ids, or all if there are fewer.

    ``recall`` is the minimum fraction of rows that are as close as the exact neighbors; 1 gives exact results.
    ``previous_links`` are reused where both endpoints are still in the index and unchanged.
    """
    target = RecallTarget(recall)
    width = count + EXTRA_LINKS
    representatives = top_n_per_group(
        index.members, DIRECTION, ["id"], count + 1
    ).withColumnRenamed("rank", "copy_no")
    flagged_members, reused_links = _reuse_valid_links(
        representatives.withColumn("digest", F.xxhash64("vector")),
        previous_links,
        count,
    )
    members, metrics = materialize_with_metrics(
        flagged_members,
        all=F.count("*"),
        fresh=F.count_if("is_fresh"),
        crowds=F.expr(f"count_if(copy_no > {count})"),
    )
    if needed_search := target.is_exact or metrics["all"] <= width:
        exact_neighbors = index.search(members, width, 1, skip_own_id=True).rows
        links = materialize(
            exact_neighbors.selectExpr(*_LINK_COLUMNS, "false AS is_new", "rank")
        )
        recalls = [1.0]
    else:
        strata = {
            "is_fresh": metrics["fresh"],
            "NOT is_fresh": metrics["all"] - metrics["fresh"],
        }
        descent = _NNDescent(
            index,
            members,
            {stratum: size for stratum, size in strata.items() if size},
            count,
            target,
        )
        descent.start(reused_links)
        stall_limit = STALL_THRESHOLD * descent.new_links
        while descent.unserved() and descent.new_links > stall_limit:
            descent.refine()
        if needed_search := bool(descent.unserved()):
            descent.search_for_the_rest()
        links, recalls = descent.links, descent.recalls
    neighbors = links.filter(f"rank <= {count}").select(
        "id", "rank", "neighbor", "cosine"
    )
    if metrics["crowds"]:
        neighbors = neighbors.union(
            _link_remaining_duplicates(index.members, members, count)
        )
    links = links.select(*_LINK_COLUMNS, "rank", "is_new").join(
        members.select("id", "digest"), "id"
    )
    return NeighborGraph(neighbors, links, metrics["fresh"], recalls, needed_search)


class _NNDescent:
    """State of an NN-Descent run. ``parts`` maps each sampling stratum's SQL predicate to its member count."""

    def __init__(
        self,
        index: VectorIndex,
        members: DataFrame,
        parts: dict[str, int],
        count: int,
        target: RecallTarget,
    ):
        self.index = index
        self.members = members
        self.parts = parts
        self.count = count
        self.target = target
        self.width, self.recalls = count + EXTRA_LINKS, []
        sample_order = hash_to_unit_interval("'sample'", "id"), "id"
        stratum_samples = (
            members.filter(stratum).orderBy(*sample_order).limit(target.sample_size)
            for stratum in parts
        )
        sample = materialize(reduce(DataFrame.union, stratum_samples))
        ground_truth = index.search(sample, count, 1, skip_own_id=True).rows
        thresholds = ground_truth.groupBy("id").agg(
            F.expr(f"min(cosine) - {ZERO_TOLERANCE} AS bar")
        )
        self._bars = Lookup(
            thresholds.join(sample.select("id", "is_fresh"), "id"), ["id"]
        )

    def start(self, reused_links: DataFrame | None) -> None:
        """Initialize the links by probing each fresh vector's nearest cells. Matches are candidates in both directions."""
        nearest_cells = self.index.centres.nearest(
            self.members.filter("is_fresh").select("id", "vector"), INITIAL_CELLS
        )
        probes = materialize(
            nearest_cells.selectExpr("explode(cells) AS cell", "id", "vector")
        )
        matches = search_tiles(probes, self.members, self.width + 1).filter(
            "id != neighbor"
        )
        candidates = matches.selectExpr(
            "stack(2, id, neighbor, neighbor, id) AS (id, neighbor)", "cosine"
        )
        self._keep_best(
            candidates.mapInArrow(
                partial(_prune_candidates, width=self.width), candidates.schema
            ),
            reused_links,
        )
        release(probes)

    def refine(self) -> None:
        """Run one NN-Descent iteration.

        A vector belongs to as many neighborhoods as its own has members, so the joins use that size to detect hot keys.
        """
        previous_links = self.links
        symmetric_links = previous_links.selectExpr(
            "stack(2, id, neighbor, neighbor, id) AS (circle, id)", "is_new"
        )
        memberships = materialize(
            symmetric_links.groupBy("circle", "id").agg(F.expr("max(is_new) AS is_new"))
        )
        sizes = memberships.groupBy("circle").agg(
            F.expr("count(*) AS size"), F.expr("max(is_new) AS has_news")
        )
        neighborhoods = Lookup(
            sizes.join(self._districts, "circle"), ["circle"], "size"
        )
        tile_sql = f"pmod(xxhash64(id, circle, {len(self.recalls)}), ceil(size / {TILE_ROWS})) AS tile"
        tile_assignments = (
            neighborhoods.join(memberships)
            .filter("has_news")
            .selectExpr("district", "circle", tile_sql, "id", "is_new")
        )
        block_members = tile_assignments.groupBy("district", "tile", "id").agg(
            F.expr("collect_list(IF(is_new, circle, NULL)) AS new_in"),
            F.expr("collect_list(IF(is_new, NULL, circle)) AS old_in"),
        )

        adjacency_lists = previous_links.groupBy("id").agg(
            F.expr(
                f"concat(collect_list(neighbor), array_repeat(id, {self.width + 1} - int(count(*)))) AS known"
            ),
            F.expr(
                f"IF(count(*) < {self.width}, -2D, min(cosine) + {ZERO_TOLERANCE}) AS floor"
            ),
        )
        vector_state = self.members.select("id", "vector").join(adjacency_lists, "id")
        vector_lookup = Lookup(
            vector_state.join(
                neighborhoods.table.selectExpr("circle AS id", "size"), "id"
            ),
            ["id"],
            "size",
        )
        schema = "id bigint, neighbor bigint, cosine double"
        kernel = partial(
            _generate_block_candidates, compare=_find_improved_links, width=self.width
        )
        self._keep_best(
            map_blocks(
                vector_lookup.join(block_members),
                ["district", "tile"],
                ["id"],
                kernel,
                schema,
            ),
            previous_links,
        )
        release(previous_links, memberships, neighborhoods.table, vector_lookup.table)

    @cached_property
    def _districts(self) -> DataFrame:
        cells = self.index.centres.table.selectExpr(
            "id AS cell", f"ceil(size / {NEIGHBORHOODS_PER_BLOCK}) AS districts"
        )
        member_cells = lookup_join(self.members.select("id", "cell"), cells, ["cell"])
        return member_cells.selectExpr(
            "id AS circle", "hash(cell, pmod(hash(id), districts)) AS district"
        )

    def search_for_the_rest(self) -> None:
        previous_links = self.links
        query_sets = self.unserved()
        results = (
            self.index.search(queries, self.count, self.target.share, skip_own_id=True)
            for queries in query_sets
        )
        self._keep_best(
            reduce(
                DataFrame.union,
                (result.rows.select(_LINK_COLUMNS) for result in results),
            ),
            previous_links,
        )
        release(previous_links)

    def unserved(self) -> list[DataFrame]:
        """Return the strata below the recall target, and the members with too few links."""
        required_recall = self.target.needed_in_sample
        below_target = [
            self.members.filter(stratum)
            for stratum, size in self.parts.items()
            if self._recall_of[stratum] < required_recall(size)
        ]
        if self._answered < sum(self.parts.values()):
            below_target.append(
                self.members.join(
                    self.links.filter(f"rank = {self.count}"), "id", "left_anti"
                )
            )
        return below_target

    def _keep_best(self, offers: DataFrame, existing_links: DataFrame | None) -> None:
        """Materialize each vector's best links and collect recall metrics. A link is new until an iteration uses it.

        The candidates in ``offers`` are already pruned, so even those for a hot key fit in one task.
        """
        candidates = offers.selectExpr(*_LINK_COLUMNS, "true AS is_new")
        if existing_links is not None:
            candidates = candidates.union(
                existing_links.selectExpr(
                    *_LINK_COLUMNS, "false" if self.recalls else "is_new"
                )
            )
        dedup_aggs = F.expr("max(cosine) AS cosine"), F.expr("min(is_new) AS is_new")
        top_links = ranked(
            candidates.repartition("id").groupBy("id", "neighbor").agg(*dedup_aggs),
            ["id"],
            self.width,
        )
        hits = {
            stratum: F.expr(
                f"count_if({stratum} AND rank <= {self.count} AND cosine >= bar)"
            )
            for stratum in self.parts
        }
        totals = {
            "new": F.count_if("is_new"),
            "answered": F.expr(f"count_if(rank = {self.count})"),
        }
        self.links, metrics = materialize_with_metrics(
            self._bars.join(top_links, "left"), **hits, **totals
        )
        self.new_links, self._answered = metrics["new"], metrics["answered"]
        sample_sizes = {
            stratum: min(size, self.target.sample_size)
            for stratum, size in self.parts.items()
        }
        self._recall_of = {
            stratum: metrics[stratum] / (size * self.count)
            for stratum, size in sample_sizes.items()
        }
        self.recalls.append(min(self._recall_of.values()))


def _prune_candidates(
    offers: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's top ``width`` distinct candidates per buffered chunk, since no others can be retained."""
    buffer, buffered_rows = [], 0
    for batch in offers:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _OFFERS_AT_ONCE:
            yield _top_candidates(pa.Table.from_batches(buffer), width)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _top_candidates(pa.Table.from_batches(buffer), width)


def _top_candidates(offers: pa.Table, width: int) -> pa.RecordBatch:
    deduplicated = offers.group_by(["id", "neighbor"], use_threads=False).aggregate(
        [("cosine", "max")]
    )
    ids, neighbors, cosines = (
        deduplicated[name].to_numpy() for name in ("id", "neighbor", "cosine_max")
    )
    order = np.lexsort((neighbors, -np.rint(cosines * 10.0**SCORE_DECIMALS), ids))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(ids[order], ids[order]) < width
    ]
    return pa.record_batch(
        {
            "id": ids[top_indices],
            "neighbor": neighbors[top_indices],
            "cosine": cosines[top_indices],
        }
    )


def _generate_block_candidates(
    guests: pa.RecordBatch, _: list, compare: BlockKernel, width: int
) -> Iterator[pa.RecordBatch]:
    return _prune_candidates(
        (
            candidates
            for tiles in _iter_neighborhood_tiles(guests)
            for candidates in compare(*tiles)
        ),
        width,
    )


def _iter_neighborhood_tiles(
    guests: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int]]]]:
    """Yield batches of tiles with their spans. Each vector gets one row per neighborhood in ``new_in`` or ``old_in``."""
    new_in = guests["new_in"]
    old_in = guests["old_in"]
    row_indices, neighborhood_ids = (
        np.concatenate([extract(new_in), extract(old_in)])
        for extract in (list_rows, list_values)
    )
    tile_ids = guests["tile"].to_numpy()[row_indices]
    vector_state = guests.select(["id", "vector", "known", "floor"])
    order = np.lexsort((row_indices, tile_ids, neighborhood_ids))
    boundaries = (
        np.flatnonzero(np.diff(neighborhood_ids[order]) | np.diff(tile_ids[order])) + 1
    )
    offsets = np.concatenate([[0], boundaries, [len(order)]])
    is_new = order < len(new_in.flatten())
    for start, stop in split_row_ranges(offsets, _SEATS_AT_ONCE):
        batch_slice = slice(offsets[start], offsets[stop])
        spans = list(pairwise((offsets[start : stop + 1] - offsets[start]).tolist()))
        yield vector_state.take(row_indices[order[batch_slice]]).append_column(
            "is_new", pa.array(is_new[batch_slice])
        ), spans


def _find_improved_links(
    batch: pa.RecordBatch, spans: list[tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each tile and yield candidate links.

    A pair qualifies if at least one member is new to the neighborhood, its cosine exceeds the source vector's
    ``floor``, and the neighbor is not already in the source's ``known`` list.
    """
    ids, thresholds, is_new = (
        batch[name].to_numpy(False) for name in ("id", "floor", "is_new")
    )
    vectors = unit_vectors(batch["vector"])
    known_neighbors = list_values(batch["known"]).reshape(len(batch), -1)
    starts, stops = np.array(spans).T
    padded_sizes = -((starts - stops) // _PADDING) * _PADDING
    for size in np.unique(padded_sizes):
        row_indices = starts[padded_sizes == size, None] + np.arange(size)
        valid_mask = row_indices < stops[padded_sizes == size, None]
        row_indices[~valid_mask] = 0
        tile_vectors = vectors[row_indices]
        new_mask = is_new[row_indices]
        cosines = tile_vectors @ tile_vectors.transpose(0, 2, 1)
        pair_mask = (valid_mask[:, :, None] & valid_mask[:, None]) & (
            new_mask[:, :, None] | new_mask[:, None]
        )
        tile, row, column = np.nonzero(
            pair_mask & (cosines > thresholds[row_indices][:, :, None])
        )
        source_rows = row_indices[tile, row]
        neighbor_ids = ids[row_indices[tile, column]]
        is_unknown = np.ones(len(tile), bool)
        for known_ids in known_neighbors.T:
            is_unknown &= known_ids[source_rows] != neighbor_ids
        candidates = {
            "id": ids[source_rows],
            "neighbor": neighbor_ids,
            "cosine": cosines[tile, row, column].clip(-1, 1),
        }
        yield pa.record_batch(candidates).filter(is_unknown)


def _reuse_valid_links(
    members: DataFrame, previous_links: DataFrame | None, count: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members and the still-valid previous links. Members with fewer than ``count`` are marked ``is_fresh``."""
    if previous_links is None:
        return members.withColumn("is_fresh", F.lit(True)), None
    unchanged_ids = materialize(
        members.join(
            previous_links.filter("rank = 1"), ["id", "digest"], "left_semi"
        ).select("id")
    )
    unchanged_neighbors = unchanged_ids.withColumnRenamed("id", "neighbor")
    valid_links = materialize(
        salted_join(
            previous_links.select(*_LINK_COLUMNS, "is_new"),
            unchanged_neighbors,
            ["neighbor"],
        ).join(unchanged_ids, "id")
    )
    release(unchanged_ids)
    fresh_flags = valid_links.groupBy("id").agg(
        F.expr(f"count(*) < {count} AS is_fresh")
    )
    return members.join(fresh_flags, "id", "left").fillna(True, "is_fresh"), valid_links


def _link_remaining_duplicates(
    all_members: DataFrame, members: DataFrame, count: int
) -> DataFrame:
    """Link each duplicate excluded from the graph build to the first ``count`` vectors with the same direction."""
    duplicate_groups = members.filter(f"copy_no > {count}").selectExpr(
        *DIRECTION, "id AS last_id"
    )
    representatives = members.filter(f"copy_no <= {count}").selectExpr(
        *DIRECTION, "copy_no AS rank", "id AS neighbor"
    )
    duplicate_links = lookup_join(
        all_members.select("id", *DIRECTION),
        representatives.join(duplicate_groups, DIRECTION),
        DIRECTION,
    )
    return duplicate_links.filter("id > last_id").selectExpr(
        "id", "rank", "neighbor", "1D AS cosine"
    )
