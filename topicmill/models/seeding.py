"""Model initialisation from a micro-cluster summary of all rows.

Each block samples candidates from its rows in proportion to squared distance, so even a tiny, distant cluster is
represented, and aggregates the rows into a mean and count per candidate. Block summaries are tree-reduced in the same
way until only a few remain. Clustering these weighted points has the same cost as on all rows, up to a constant.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from topicmill.functions.arrays import from_matrix, to_matrix, normalize_rows
from topicmill.models.corpus import Block, Corpus
from topicmill.models.exact_sums import Arrays
from topicmill.models.points import DenseLayout, DensePoints
from topicmill.models.training import BlockedDataset
from topicmill.sources.workspace import materialize

SEED = 7

# Each summary samples candidates for ROUNDS rounds. Up to FAN_IN summaries are reduced or collected together.
ROUNDS, DRAWS_PER_ROUND = 8, 64
FAN_IN = 8

STARTS = 8
POWER_PASSES = 5

_BATCH_ROWS = 8192


@dataclass(frozen=True)
class MicroClusters:
    """Small clusters that together cover all rows: their means, sizes and within-cluster sums of squares."""

    means: np.ndarray
    sizes: np.ndarray
    scatter: np.ndarray

    def reduced(self, rng: np.random.Generator) -> MicroClusters:
        points = self.means - np.median(self.means, axis=0)
        min_sq_distances = DensePoints(points - points[0]).squared_norms()
        labels = np.zeros(len(points), np.int64)
        for _ in range(ROUNDS):
            priority = self.sizes * min_sq_distances / rng.exponential(size=len(points))
            sampled_indices = np.argsort(-priority, kind="stable")[:DRAWS_PER_ROUND]
            candidates = points[sampled_indices]
            for rows in np.array_split(
                np.arange(len(points)), len(points) // _BATCH_ROWS + 1
            ):
                nearest = (
                    (candidates**2).sum(axis=1) - 2 * points[rows] @ candidates.T
                ).argmin(axis=1)
                sq_distances = DensePoints(
                    points[rows] - candidates[nearest]
                ).squared_norms()
                is_closer = sq_distances < min_sq_distances[rows]
                labels[rows[is_closer]], min_sq_distances[rows[is_closer]] = (
                    sampled_indices[nearest[is_closer]],
                    sq_distances[is_closer],
                )
        return self.merged(labels)

    def merged(self, labels: np.ndarray) -> MicroClusters:
        """Merge micro-clusters that share a label. The mean of identical points is preserved exactly."""
        _, first_indices, labels = np.unique(
            labels, return_index=True, return_inverse=True
        )
        sizes = np.bincount(labels, self.sizes)
        offsets = self.means - self.means[first_indices][labels]
        shifts = (
            DensePoints(offsets * self.sizes[:, None]).sums(labels, len(sizes))
            / sizes[:, None]
        )
        scatter = (
            self.scatter
            + self.sizes * DensePoints(offsets - shifts[labels]).squared_norms()
        )
        return MicroClusters(
            self.means[first_indices] + shifts, sizes, np.bincount(labels, scatter)
        )

    def partition(self, clusters: int) -> np.ndarray:
        """Return consecutive zero-based labels from the lowest-cost of several k-means++ runs.

        Produces fewer than ``clusters`` clusters if there are not enough distinct points.
        """
        rng = np.random.default_rng(SEED)
        points = self.means - np.median(self.means, axis=0)
        runs = (
            _run_weighted_kmeans(
                points, self.sizes, _kmeans_plus_plus(points, self.sizes, clusters, rng)
            )
            for _ in range(STARTS)
        )
        return np.unique(
            min(runs, key=lambda labels: self.merged(labels).scatter.sum()),
            return_inverse=True,
        )[1]


def summarise(rows: BlockedDataset, layout: DenseLayout) -> MicroClusters:
    def reduce_block(table: pa.Table) -> pa.Table:
        summary = _micro_clusters_from_table(table, layout.width).reduced(
            np.random.default_rng(SEED)
        )
        key_columns = {
            "block": pa.repeat(table["block"][0], len(summary.sizes)),
            "turn": np.arange(len(summary.sizes)),
        }
        return pa.table(
            key_columns
            | {
                "mean": from_matrix(summary.means),
                "size": summary.sizes,
                "scatter": summary.scatter,
            }
        )

    schema = "block int, turn bigint, mean array<double>, size double, scatter double"
    summary_df = rows.rows.selectExpr(
        "block", "turn", f"{layout.column} AS mean", "1D AS size", "0D AS scatter"
    )
    summary_df = summary_df.groupBy("block").applyInArrow(reduce_block, schema)
    num_blocks = rows.blocks
    while num_blocks > FAN_IN:
        parent_keys = {
            "block": F.expr(f"int(block div {FAN_IN})"),
            "turn": F.expr(f"turn * {num_blocks} + block"),
        }
        summary_df = (
            summary_df.withColumns(parent_keys)
            .groupBy("block")
            .applyInArrow(reduce_block, schema)
        )
        num_blocks = math.ceil(num_blocks / FAN_IN)
    return _micro_clusters_from_table(summary_df.toArrow(), layout.width)


def _micro_clusters_from_table(table: pa.Table, width: int) -> MicroClusters:
    table = table.sort_by([("block", "ascending"), ("turn", "ascending")])
    means = to_matrix(table["mean"], width).astype(float)
    return MicroClusters(means, table["size"].to_numpy(), table["scatter"].to_numpy())


def _kmeans_plus_plus(
    matrix: np.ndarray, sizes: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: sample a few candidates by squared distance and keep the one that most reduces the cost."""
    points = DensePoints(matrix)
    centre_indices = [rng.choice(len(matrix), p=sizes / sizes.sum())]
    costs = sizes * points.squared_distances(matrix[centre_indices])[:, 0]
    while len(centre_indices) < clusters and costs.sum() > 0:
        candidates = rng.choice(len(matrix), 4, p=costs / costs.sum())
        candidate_costs = np.minimum(
            sizes[:, None] * points.squared_distances(matrix[candidates]),
            costs[:, None],
        )
        best = candidate_costs.sum(axis=0).argmin()
        centre_indices.append(candidates[best])
        costs = candidate_costs[:, best]
    return matrix[centre_indices]


def _run_weighted_kmeans(
    matrix: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    labels = DensePoints(matrix).squared_distances(centres).argmin(axis=1)
    for _ in range(30):
        membership = (labels == np.arange(len(centres))[:, None]) * sizes
        centres = membership @ matrix / membership.sum(axis=1, keepdims=True)
        next_labels = ((centres**2).sum(axis=1) - 2 * matrix @ centres.T).argmin(axis=1)
        if (next_labels == labels).all() or len(np.unique(next_labels)) < len(centres):
            break
        labels = next_labels
    return labels


@dataclass(frozen=True)
class Sketch:
    """Dense embeddings of all documents in a corpus, stored in the ``layout`` column, and their micro-cluster summary.

    Sparse document vectors are nearly equidistant, so sampling by distance would pick isolated outliers. Projecting
    onto the leading singular vectors keeps the structure that documents share and discards the rest.
    """

    layout: DenseLayout
    summary: MicroClusters

    @property
    def columns(self) -> list[str]:
        """The columns that :meth:`groups` reads from a block's rows."""
        return [self.layout.column]

    def groups(self, block: Block) -> np.ndarray:
        """Return the index of the nearest micro-cluster for each document in a block."""
        points = self.layout.points(block.rows).matrix
        means = self.summary.means
        chunks = np.array_split(points, len(points) * len(means) // (1 << 22) + 1)
        return np.concatenate(
            [
                ((means**2).sum(axis=1) - 2 * chunk @ means.T).argmin(axis=1)
                for chunk in chunks
            ]
        )


# Lazily provides a sketch_texts result, so that several fits on the same corpus can share it.
SketchProvider = Callable[[], tuple[Sketch, Corpus]]


def sketch_texts(
    corpus: Corpus, clusters: int, values: str | None = None, keep: Sequence[str] = ()
) -> tuple[Sketch, Corpus]:
    """Embed non-empty unit vectors using power iteration.

    Return the sketch and a corpus with the embeddings, the alternative ``values`` column if given, and the
    additional columns in ``keep``.
    """
    width = clusters + clusters // 4 + 1
    values = values or corpus.values
    basis, whitening = None, np.eye(width)

    def embed_block(block: Block) -> np.ndarray:
        if block.model.size == 0:
            bit_generator = np.random.PCG64([SEED, block.number]).advance(
                block.first_row * width
            )
            return np.random.Generator(bit_generator).uniform(
                -1, 1, (len(block.points), width)
            )
        return block.points.dot((block.model @ whitening).T.copy())

    def compute_block_products(block: Block) -> Arrays:
        embeddings = embed_block(block)
        return [block.points.weighted_sums(embeddings).T, embeddings.T @ embeddings]

    with corpus:
        for _ in range(POWER_PASSES):
            next_basis, (gram,) = corpus.sum_by_term(
                basis, compute_block_products, width, corpus.count, [(width, width)]
            )
            if basis:
                basis.release()
            eigenvalues, eigenvectors = np.linalg.eigh(gram)
            basis, whitening = next_basis, eigenvectors / np.sqrt(
                np.maximum(eigenvalues, 1e-9 * eigenvalues.max())
            )
        passthrough_columns = [corpus.terms, values, *keep]
        scored_df = corpus.scores(
            basis,
            lambda block: {"at": normalize_rows(embed_block(block))},
            "at array<double>",
            passthrough_columns,
        )
        embedded_corpus = Corpus(
            materialize(scored_df), corpus.key, corpus.terms, values
        )
    basis.release()
    embedded_corpus.vocabulary_size = corpus.vocabulary_size
    return (
        Sketch(
            DenseLayout("at", width),
            summarise(embedded_corpus, DenseLayout("at", width)),
        ),
        embedded_corpus,
    )
