"""Models over an arbitrarily large vocabulary, stored as tables with one row per term.

In each pass, a block of documents is joined with only the model rows for the terms it contains. The block emits
one vector per term, and Spark sums these vectors by term to produce the next model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.functions.arrays import (
    from_matrix,
    list_offsets,
    list_values,
    split_row_ranges,
    to_matrix,
)
from topicmill.models import exact_sums
from topicmill.models.exact_sums import Arrays
from topicmill.models.points import SparsePoints
from topicmill.models.training import BlockedDataset
from topicmill.operators import skew
from topicmill.operators.blocks import map_blocks
from topicmill.sources.workspace import materialize, release

# Maximum number of per-block rows that a task sums for a single term.
FAN_IN = 1024

# Approximate number of array elements that a task unpacks from its block at a time.
SLICE_ELEMENTS = 1 << 18

# In a mini-batch, pool up to POOL_BLOCKS blocks per task, provided at least MIN_POOLS tasks remain.
POOL_BLOCKS, MIN_POOLS = 16, 8

# Maximum number of rows per Arrow batch returned by a task.
_RESULT_BATCH_ROWS = 10_000

UpdateRule = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Takes a block's rows and the model parts, and returns a result table.
BlockTask = Callable[[pa.Table, list[pa.Table]], pa.Table]


class TermTable:
    """A table mapping each ``term`` to a ``weights`` array of length ``width``.

    A table known to fit the broadcast limit is stored in ``memory`` and sent to every task in full. This
    avoids a join and a write per pass without affecting the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        rows: DataFrame | pa.Table,
        width: int,
        stored: DataFrame | None = None,
    ):
        self._spark = spark
        self._rows = rows
        self._stored = stored
        self.width = width
        self.memory = rows if isinstance(rows, pa.Table) else None

    @classmethod
    def of(cls, rows: DataFrame, shape: tuple[int, int] | None = None) -> TermTable:
        """Build a table from (term, weights) rows. Scans them to compute ``shape`` if it is not given."""
        rows = rows.toDF("term", "weights")
        num_terms, width = (
            shape
            or rows.selectExpr("count(*)", "coalesce(max(size(weights)), 1)").first()
        )
        can_broadcast = _fits_broadcast(num_terms, width, _bytes_per_weight(rows))
        return cls(
            rows.sparkSession,
            rows.toArrow().sort_by("term") if can_broadcast else rows,
            width,
        )

    @cached_property
    def frame(self) -> DataFrame:
        return (
            self._rows
            if self.memory is None
            else self._spark.createDataFrame(self.memory)
        )

    @property
    def row_bytes(self) -> int:
        return _estimate_row_bytes(self.width, _bytes_per_weight(self.frame))

    def totals(self, stats_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``stats_fn`` to each batch's weight matrix and sum the results."""
        width = self.width
        if self.memory is not None:
            return stats_fn(to_matrix(self.memory["weights"], width))
        shapes = [stats_fn(np.empty((0, width))).shape]
        return exact_sums.total(
            self.frame,
            lambda batch: [stats_fn(to_matrix(batch["weights"], width))],
            shapes,
        )[0]

    def beside(self, other: TermTable) -> TermTable:
        """Concatenate both tables' weights per term. The terms must match, as must their order if in memory."""
        if self.memory is None or other.memory is None:
            joined_df = self.frame.join(other.frame.toDF("term", "more"), "term")
            rows = joined_df.selectExpr("term", "concat(weights, more) AS weights")
        else:
            matrix = np.hstack(
                [
                    to_matrix(table.memory["weights"], table.width)
                    for table in (self, other)
                ]
            )
            rows = pa.table(
                {"term": self.memory["term"], "weights": from_matrix(matrix)}
            )
        return TermTable(self._spark, rows, self.width + other.width)

    def mapped(self, transform_fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Return the table as a DataFrame with ``transform_fn`` applied to each batch's weight matrix."""
        width = self.width

        def transform_batch(rows: pa.RecordBatch | pa.Table) -> dict[str, pa.Array]:
            return {
                "term": rows["term"],
                "weights": from_matrix(transform_fn(to_matrix(rows["weights"], width))),
            }

        if self.memory is not None:
            return self._spark.createDataFrame(pa.table(transform_batch(self.memory)))
        return self._rewritten(self.frame, transform_batch)

    def updated(self, updates: TermTable, rule: UpdateRule) -> TermTable:
        """Return a table with ``rule(weights, updates)`` applied to every term. Missing updates default to zeros."""
        width, update_width = self.width, updates.width

        def apply_updates(rows: pa.RecordBatch | pa.Table) -> dict[str, pa.Array]:
            weights = to_matrix(rows["weights"], width)
            has_update = rows["change"].is_valid().to_numpy(False)
            update_matrix = np.zeros((len(weights), update_width), weights.dtype)
            update_matrix[has_update] = to_matrix(rows["change"], update_width)
            return {
                "term": rows["term"],
                "weights": from_matrix(
                    rule(weights, update_matrix).astype(weights.dtype)
                ),
            }

        if self.memory is not None:
            update_table = (
                updates.frame.toArrow() if updates.memory is None else updates.memory
            )
            aligned = update_table["weights"].take(
                pc.index_in(self.memory["term"], update_table["term"])
            )
            return TermTable(
                self._spark,
                pa.table(apply_updates(self.memory.append_column("change", aligned))),
                width,
            )
        if isinstance(updates, _PartialSums):
            materialized_df = materialize(updates.applied_to(self, rule))
        else:
            joined_df = self.frame.join(
                updates.frame.toDF("term", "change"), "term", "left"
            )
            materialized_df = materialize(self._rewritten(joined_df, apply_updates))
        return TermTable(self._spark, materialized_df, width, materialized_df)

    def _rewritten(
        self, rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict[str, pa.Array]]
    ) -> DataFrame:
        schema = ", ".join(map(" ".join, self.frame.dtypes))
        return rows.mapInArrow(
            lambda batches: (pa.record_batch(batch_fn(batch)) for batch in batches),
            schema,
        )

    def heaviest(self, count: int) -> DataFrame:
        """Return ``rank``, ``term`` and ``weight`` for the top ``count`` weights at each array ``position``."""
        exploded_df = self.frame.selectExpr(
            "term", "posexplode(weights) AS (position, weight)"
        )
        return skew.top_n_per_group(
            exploded_df, ["position"], [F.desc("weight"), "term"], count
        )

    def release(self) -> None:
        """Free the table's storage if it was materialized by a pass."""
        if self._stored is not None:
            release(self._stored)


class _PartialSums(TermTable):
    """Per-``term`` sums over ``parts`` partial results, computed by tree aggregation in ``part`` order."""

    def __init__(self, rows: DataFrame, parts: int, width: int):
        schema = ", ".join(map(" ".join, rows.dtypes))

        def sum_groups(
            batch: pa.RecordBatch, spans: list[tuple[int, int]]
        ) -> Iterator[pa.RecordBatch]:
            keys = batch.drop_columns("weights").take([start for start, _ in spans])
            sums = _sum_by_span(to_matrix(batch["weights"], width), spans)
            yield pa.record_batch(
                {
                    "term": keys["term"],
                    "part": keys["group"],
                    "weights": from_matrix(sums),
                }
            )

        self._last_parts = rows
        while parts > 1:
            self._last_parts = rows
            grouped_df = rows.withColumn("group", F.expr(f"part div {FAN_IN}"))
            rows = map_blocks(
                grouped_df, ["term", "group"], ["part"], sum_groups, schema
            )
            parts = math.ceil(parts / FAN_IN)
        super().__init__(rows.sparkSession, rows.drop("part"), width)

    def applied_to(self, model: TermTable, rule: UpdateRule) -> DataFrame:
        """Compute ``model.updated`` rows. Unions the model into the final aggregation to avoid reshuffling the sums."""
        width, model_width = self.width, model.width

        def apply_updates(
            batch: pa.RecordBatch, spans: list[tuple[int, int]]
        ) -> Iterator[pa.RecordBatch]:
            is_step = batch["part"].to_numpy() >= 0
            model_rows = batch.filter(~is_step)
            steps = to_matrix(batch["weights"].filter(is_step), width)
            span_starts = np.array(spans)[:, 0]
            step_offsets = np.concatenate([[0], np.cumsum(is_step)])
            sums = _sum_by_span(steps, step_offsets[np.array(spans)].tolist())[
                ~is_step[span_starts]
            ]
            weights = to_matrix(model_rows["weights"], model_width)
            new_weights = rule(weights, sums).astype(weights.dtype)
            yield pa.record_batch(
                {"term": model_rows["term"], "weights": from_matrix(new_weights)}
            )

        combined_df = self._last_parts.union(
            model.frame.selectExpr("term", "-1L AS part", "weights")
        )
        return map_blocks(
            combined_df,
            ["term"],
            ["part"],
            apply_updates,
            ", ".join(map(" ".join, model.frame.dtypes)),
        )


@dataclass(frozen=True)
class Block:
    """A task's unpacked input: document ``rows``, their distinct ``terms``, and one ``model`` row per term.

    ``points`` holds the rows as sparse vectors over these terms. Terms not ``known`` to the model have zero weights.
    ``number`` is the block ID. If the rows are a slice of that block, ``first_row`` is their offset within it.
    """

    number: int
    rows: pa.Table
    terms: pa.Array
    points: SparsePoints
    model: np.ndarray
    known: np.ndarray
    first_row: int = 0


@dataclass(frozen=True)
class _PackedBlock:
    """A block in the Arrow form a task receives. Unpacking and processing it in NumPy takes many times the memory."""

    rows: pa.Table
    terms: str
    values: str | None
    model: Sequence[tuple[pa.Array, np.ndarray]]
    slice_elements: int

    def unpack(self, start: int = 0, stop: int | None = None) -> Block:
        rows = self.rows[start:stop]
        encoded_terms = (
            pc.list_flatten(rows[self.terms]).combine_chunks().dictionary_encode()
        )
        values = (
            list_values(rows[self.values]).astype(float)
            if self.values
            else np.ones(len(encoded_terms))
        )
        terms = encoded_terms.dictionary
        col_indices = encoded_terms.indices.to_numpy().astype(np.int64)
        points = SparsePoints(
            list_offsets(rows[self.terms]), col_indices, values, len(terms)
        )
        return Block(
            rows["block"][0].as_py(),
            rows,
            terms,
            points,
            *_lookup_model_rows(terms, self.model),
            start,
        )

    def slices(self) -> Iterator[Block]:
        return (
            self.unpack(*span)
            for span in split_row_ranges(
                list_offsets(self.rows[self.terms]), self.slice_elements
            )
        )

    def members(self) -> Iterator[Block]:
        """Yield the pooled member blocks in order with their original IDs, or just this block if it is not a pool."""
        block_ids = self.rows[
            "member" if "member" in self.rows.column_names else "block"
        ].to_numpy()
        for block_id in np.unique(block_ids).tolist():
            yield replace(
                replace(self, rows=self.rows.filter(block_ids == block_id)).unpack(),
                number=block_id,
            )

    def known_terms(self) -> pa.Array:
        terms = pc.list_flatten(self.rows[self.terms]).unique()
        return terms.filter(
            np.any(
                [
                    pc.is_in(terms, model_terms).to_numpy(False)
                    for model_terms, _ in self.model
                ],
                axis=0,
            )
        )


class Corpus(BlockedDataset):
    """Documents stored as an array column of ``terms``, optionally with a parallel array of ``values``."""

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        terms: str,
        values: str | None = None,
        small_block: int | None = None,
    ):
        super().__init__(rows, key, terms, small_block)
        self.terms, self.values = terms, values
        self._routes, self._split_routes, self.parts = None, {}, self.blocks

    def __exit__(self, *error: object) -> None:
        super().__exit__(*error)
        self._release_routes()

    def with_values(self, values: str) -> Corpus:
        """Return a copy with the same documents and blocks that uses a different ``values`` column."""
        corpus = self._with_rows(self.rows)
        corpus.values = values
        vars(corpus).pop("tokens", None)
        return corpus

    @property
    def routes(self) -> DataFrame:
        """The distinct (``block``, ``term``) pairs, used to route model rows to blocks."""
        if self._routes is None:
            self._routes = materialize(
                self.rows.selectExpr(
                    "block", f"explode({self.terms}) AS term"
                ).distinct()
            )
        return self._routes

    @contextmanager
    def mini_batches(self, count: int) -> Iterator[list[Corpus]]:
        """Split the corpus into disjoint random mini-batches. Each draws from every block, avoiding a repartition."""
        with self._subsets(
            [f"pmod(turn, {count}) = {batch_id}" for batch_id in range(count)]
        ) as batches:
            yield batches

    @contextmanager
    def pooled_mini_batches(self, count: int) -> Iterator[list[Corpus]]:
        """Like :meth:`mini_batches`, but repartitioned for :meth:`sum_steps` and cached in place of the corpus.

        Each block contributes few documents to a mini-batch, so its model rows are far larger than its text.
        Consecutive blocks are therefore pooled into one task, which receives and returns each term's row only once.
        """
        pool_size = min(max(self.blocks // MIN_POOLS, 1), POOL_BLOCKS)
        num_pools = math.ceil(self.blocks / pool_size)
        pool_id = F.expr(
            f"int(pmod(turn, {count}) * {num_pools} + block div {pool_size})"
        )
        pooled_df = self._numbered.withColumn("member", F.col("block")).withColumn(
            "block", pool_id
        )
        pooled = self._with_rows(self._dealt(pooled_df, count * num_pools))
        pooled.blocks, pooled.parts = count * num_pools, num_pools
        conditions = [
            f"block >= {start} AND block < {start + num_pools}"
            for start in range(0, pooled.blocks, num_pools)
        ]
        with pooled, pooled._subsets(conditions) as batches:
            yield batches

    @cached_property
    def vocabulary_size(self) -> int:
        return self.rows.selectExpr(f"explode({self.terms})").distinct().count()

    @cached_property
    def tokens(self) -> int:
        """The total token count, assuming ``values`` holds term counts."""
        return self.rows.selectExpr(
            f"sum(aggregate({self.values}, 0L, (a, b) -> a + b))"
        ).first()[0]

    def scores(
        self,
        model: TermTable,
        scorer: Callable[[Block], dict[str, np.ndarray]],
        schema: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return the key, the ``keep`` columns and the ``scorer`` outputs. Matrices become array columns."""
        passthrough_cols = [self.key, *keep]
        dtypes = dict(self.rows.dtypes)

        def score_block(block: Block) -> pa.Table:
            score_cols = {
                name: from_matrix(arr) if arr.ndim == 2 else arr
                for name, arr in scorer(block).items()
            }
            return pa.table(
                {name: block.rows[name] for name in passthrough_cols} | score_cols
            )

        def score_slices(packed: _PackedBlock) -> pa.Table:
            return pa.concat_tables(
                map(score_block, packed.slices()), promote_options="permissive"
            )

        return self._map(
            model,
            score_slices,
            ", ".join(
                [*(f"{name} {dtypes[name]}" for name in passthrough_cols), schema]
            ),
            keep,
        )

    def sum_by_term(
        self,
        model: TermTable | None,
        stats_fn: Callable[[Block], Arrays],
        width: int,
        bound: float,
        shapes: Sequence[tuple] = (),
        start: DataFrame | None = None,
        only_known: bool = False,
        reads: Sequence[str] = (),
    ) -> tuple[TermTable, Arrays]:
        """Aggregate in one pass. For each slice, ``stats_fn`` returns ``width`` values per term and small extra arrays.

        Returns the sums of both, with the per-term sums added to the matching ``weights`` in ``start``. Per-term
        sums must not exceed ``bound``: partial sums are rounded to the precision of a double at that magnitude,
        so addition is exact in any order. With ``only_known``, terms missing from ``model`` are dropped.
        List any additional columns that ``stats_fn`` needs in ``reads``; the rest are pruned in the JVM.
        """
        spark = self.rows.sparkSession
        resolution = 2.0 ** (math.ceil(math.log2(max(bound, 1))) - 52)

        def compute_partial_sums(packed: _PackedBlock) -> pa.Table:
            terms = pc.list_flatten(packed.rows[packed.terms]).unique()
            term_sums = np.zeros((len(terms), width))
            is_known = np.zeros(len(terms), bool)
            extra_sums = [np.zeros(shape) for shape in shapes]
            for block in packed.slices():
                indices, (term_stats, *extra_stats) = pc.index_in(
                    block.terms, terms
                ).to_numpy(), stats_fn(block)
                term_sums[indices] += term_stats
                is_known[indices], extra_sums = block.known, [
                    acc + x for acc, x in zip(extra_sums, extra_stats, strict=True)
                ]
            term_sums /= resolution
            np.rint(term_sums, out=term_sums)
            term_sums *= resolution
            rows = pa.table({"term": terms, "weights": from_matrix(term_sums)})
            rows = rows.filter(is_known) if only_known else rows
            return pa.concat_tables(
                [rows, pa.table(exact_sums.to_digits(extra_sums))],
                promote_options="default",
            )

        weights_agg = F.expr(
            f"array({', '.join(f'sum(weights[{i}])' for i in range(width))}) AS weights"
        )
        sums_df = (
            self._map(
                model,
                compute_partial_sums,
                f"term {self._term_type}, weights array<double>, {exact_sums.DIGITS_SCHEMA}",
                reads,
            )
            .groupBy("term", "place")
            .agg(weights_agg, F.expr("sum(digit) AS digit"))
        )
        if start is not None:
            total_weights = F.expr(
                "coalesce(zip_with(weights, start, (a, b) -> a + b), weights)"
            )
            sums_df = sums_df.join(
                start.toDF("term", "start"), "term", "left"
            ).withColumn("weights", total_weights)
        fits_in_memory = (
            only_known and model.memory is not None and width <= model.width
        )
        if fits_in_memory or _fits_broadcast(self.vocabulary_size, width):
            collected = sums_df.toArrow()
            is_term = pc.field("place").is_null()
            table = TermTable(
                spark,
                collected.filter(is_term).select(["term", "weights"]).sort_by("term"),
                width,
            )
            return table, exact_sums.from_digits(collected.filter(~is_term), shapes)
        materialized_df = materialize(sums_df)
        table = TermTable(
            spark,
            materialized_df.where("place IS NULL").select("term", "weights"),
            width,
            materialized_df,
        )
        return table, exact_sums.from_digits(
            materialized_df.where("place IS NOT NULL").toArrow(), shapes
        )

    def sum_steps(
        self, model: TermTable, step_fn: Callable[[Block], np.ndarray], width: int
    ) -> TermTable:
        """Like :meth:`sum_by_term` restricted to the model's terms, but in single precision to halve the shuffle size.

        The sums are still deterministic because each term's rows are added in block order, first within each pool.
        Mini-batches are small and share most of their terms, so a large model's rows for the most common terms
        are broadcast.
        """
        schema = f"term {self._term_type}, part bigint, weights array<float>"
        kernel = self._step_kernel(step_fn, width)
        return _PartialSums(
            self._map(model, kernel, schema, self.rows.columns, broadcast_common=True),
            self.parts,
            width,
        )

    def step_task(
        self, step_fn: Callable[[Block], np.ndarray], model_width: int, width: int
    ) -> BlockTask:
        """Build the task that computes one partial result of :meth:`sum_steps`: ``term``, ``part`` and ``weights``."""
        return self._task(self._step_kernel(step_fn, width), model_width)

    def _step_kernel(
        self, step_fn: Callable[[Block], np.ndarray], width: int
    ) -> Callable[[_PackedBlock], pa.Table]:
        num_parts = self.parts

        def sum_member_steps(packed: _PackedBlock) -> pa.Table:
            terms = packed.known_terms()
            part_id = packed.rows["block"][0].as_py() % num_parts
            sums = np.zeros((len(terms), width), np.float32)
            for block in packed.members():
                block_steps = step_fn(block)[block.known]
                sums[
                    pc.index_in(block.terms.filter(block.known), terms).to_numpy()
                ] += block_steps
                del block_steps
            return pa.table(
                {
                    "term": terms,
                    "part": np.full(len(terms), part_id),
                    "weights": from_matrix(sums),
                }
            )

        return sum_member_steps

    def _task(
        self, kernel: Callable[[_PackedBlock], pa.Table], width: int
    ) -> BlockTask:
        key_col = self.key
        terms_col = self.terms
        values_col = self.values
        slice_elements = SLICE_ELEMENTS

        def run_kernel(rows: pa.Table, model_parts: list[pa.Table]) -> pa.Table:
            order = pc.sort_indices(
                rows, [("turn", "ascending"), (key_col, "ascending")]
            ).to_numpy()
            rows = rows if (order[:-1] < order[1:]).all() else rows.take(order)
            # Convert the model batch by batch so NumPy gets zero-copy views of the Arrow buffers.
            model_batches = [
                batch for part in model_parts for batch in part.to_batches() or [part]
            ]
            model_arrays = [
                (batch["term"], to_matrix(batch["weights"], width))
                for batch in model_batches
            ]
            return kernel(
                _PackedBlock(rows, terms_col, values_col, model_arrays, slice_elements)
            )

        return run_kernel

    def _with_rows(self, rows: DataFrame) -> Corpus:
        corpus = copy(self)
        corpus.rows, corpus._routes, corpus._split_routes = rows, None, {}
        return corpus

    @contextmanager
    def _subsets(self, conditions: Sequence[str]) -> Iterator[list[Corpus]]:
        subsets = [
            self._with_rows(self.rows.where(condition)) for condition in conditions
        ]
        try:
            yield subsets
        finally:
            for subset in subsets:
                subset._release_routes()

    def _release_routes(self) -> None:
        for common_terms_df, other_routes in self._split_routes.values():
            release(common_terms_df, other_routes.table)
        if self._routes is not None:
            release(self._routes)
        self._routes, self._split_routes = None, {}

    @property
    def _term_type(self) -> str:
        return self.rows.schema[self.terms].dataType.elementType.simpleString()

    def _common_and_others(self, model: TermTable) -> tuple[DataFrame, skew.Lookup]:
        """Return the top terms by block count, up to the broadcast limit, and a ``blocks`` lookup for the rest."""
        max_terms = skew.BROADCAST_BYTES // model.row_bytes
        if max_terms not in self._split_routes:
            ranked_terms_df = (
                self.routes.groupBy("term").count().orderBy(F.desc("count"), "term")
            )
            common_terms_df = materialize(
                ranked_terms_df.limit(max_terms).select("term")
            )
            other_routes_df = self.routes.join(
                F.broadcast(common_terms_df), "term", "left_anti"
            )
            blocks_by_term_df = other_routes_df.groupBy("term").agg(
                F.expr("collect_list(block) AS blocks")
            )
            self._split_routes[max_terms] = common_terms_df, skew.Lookup(
                blocks_by_term_df, ["term"]
            )
        return self._split_routes[max_terms]

    def _map(
        self,
        model: TermTable | None,
        kernel: Callable[[_PackedBlock], pa.Table],
        schema: str,
        reads: Sequence[str],
        broadcast_common: bool = False,
    ) -> DataFrame:
        task = self._task(kernel, model.width if model else 0)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        required_cols = {"block", "turn", self.key, self.terms, self.values, *reads}
        documents_df = self.rows.select(
            [name for name in self.rows.columns if name in required_cols]
        )

        def run_task(rows: pa.Table, model_parts: list[pa.Table]) -> pa.Table:
            result = task(rows, model_parts).cast(arrow_schema)
            return pa.Table.from_batches(
                result.to_batches(_RESULT_BATCH_ROWS), result.schema
            )

        if model is not None and model.memory is None:
            if broadcast_common:
                common_terms_df, other_routes = self._common_and_others(model)
                broadcast_parts = [
                    model.frame.join(F.broadcast(common_terms_df), "term").toArrow()
                ]
                routed_df = other_routes.join(model.frame).selectExpr(
                    "term", "explode(blocks) AS model_block", "weights"
                )
            else:
                broadcast_parts, routed_df = [], self.routes.join(
                    model.frame, "term"
                ).toDF("term", "model_block", "weights")
            model_by_block = routed_df.repartitionById(
                self.blocks, "model_block"
            ).groupBy("model_block")
            cogrouped = documents_df.groupBy("block").cogroup(model_by_block)
            return cogrouped.applyInArrow(
                lambda rows, model_rows: run_task(rows, [model_rows, *broadcast_parts]),
                schema,
            )
        in_memory_parts = [model.memory] if model else []

        def run_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                yield from run_task(
                    pa.Table.from_batches(batches), in_memory_parts
                ).to_batches()

        return documents_df.mapInArrow(run_partition, schema)


def _lookup_model_rows(
    terms: pa.Array, parts: Sequence[tuple[pa.Array, np.ndarray]]
) -> Arrays:
    """Return each term's weights from the model ``parts`` (zeros if missing) and a mask of the terms found."""
    template = parts[0][1] if parts else np.empty((0, 0))
    matrix = np.zeros((len(terms), template.shape[1]), template.dtype)
    is_known = np.zeros(len(terms), bool)
    for model_terms, weights in parts:
        indices = pc.index_in(terms, model_terms).fill_null(-1).to_numpy()
        found = indices >= 0
        matrix[found], is_known[found] = weights[indices[found]], True
    return [matrix, is_known]


def _sum_by_span(rows: np.ndarray, spans: Sequence[Sequence[int]]) -> np.ndarray:
    return np.stack([rows[start:stop].sum(axis=0) for start, stop in spans])


def _bytes_per_weight(rows: DataFrame) -> int:
    return 4 if dict(rows.dtypes)["weights"] == "array<float>" else 8


def _estimate_row_bytes(width: int, bytes_per_weight: int) -> int:
    return bytes_per_weight * width + 32


def _fits_broadcast(num_terms: int, width: int, bytes_per_weight: int = 8) -> bool:
    return (
        num_terms * _estimate_row_bytes(width, bytes_per_weight) <= skew.BROADCAST_BYTES
    )
