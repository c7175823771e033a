"""K-means and bisecting k-means for sparse unit vectors, over a vocabulary of any size.

Cluster sum vectors are stored in a table keyed by term. Everything else a task needs is derived from the cluster
sizes and the pairwise dot products of the sums (their Gram matrix), both of which are small.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.functions.numbers import SCORE_DECIMALS, snap_to_zero
from topicmill.models import kmeans
from topicmill.models.corpus import Block, Corpus, TermTable
from topicmill.models.exact_sums import Arrays
from topicmill.models.seeding import Sketch, SketchProvider, MicroClusters, sketch_texts
from topicmill.models.training import warn_not_converged


@dataclass(frozen=True)
class EuclideanRule:
    """Assigns each text to the nearest centroid, breaking ties by lowest label.

    ``products`` is the Gram matrix of the cluster sums.
    """

    sizes: np.ndarray
    products: np.ndarray | None = None

    def assign(self, dots: np.ndarray) -> np.ndarray:
        """Return cluster labels, given each text's dot products with the cluster sums."""
        return np.where(
            self.sizes > 0, self._distances(dots).round(SCORE_DECIMALS), np.inf
        ).argmin(axis=1)

    def describe(self, dots: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        assigned_idx = np.arange(len(labels)), labels
        cosines = dots[assigned_idx] / np.sqrt(self.products[labels, labels])
        return {
            "label": labels,
            "sq_distance": self._distances(dots)[assigned_idx],
            "cosine": cosines,
        }

    def _distances(
        self, dots: np.ndarray, unions: np.ndarray | None = None
    ) -> np.ndarray:
        """Return squared distances to the centroids. If given, each row of ``unions`` marks clusters to merge first."""
        unions = np.eye(len(self.sizes)) if unions is None else unions
        weights = unions / np.maximum(unions @ self.sizes, 1)[:, None]
        return (
            1 - 2 * dots @ weights.T + (weights @ self.products * weights).sum(axis=1)
        )


@dataclass(frozen=True)
class CosineRule(EuclideanRule):
    """Assigns each text to the centroid with the highest cosine similarity."""

    def assign(self, dots: np.ndarray) -> np.ndarray:
        norms = np.sqrt(np.diag(self.products))
        return np.where(
            self.sizes > 0, (dots / np.maximum(norms, 1e-300)).round(SCORE_DECIMALS), -1
        ).argmax(axis=1)


@dataclass(frozen=True)
class TreeRule(EuclideanRule):
    """Routes each text from the root of a binary tree to a leaf cluster, following the nearer centroid at each split."""

    paths: tuple[str, ...] = ("",)

    def nodes(self) -> tuple[list[str], np.ndarray]:
        """Return the paths of all nodes, including leaves, and an indicator matrix of the leaves under each node."""
        nodes = sorted(
            {path[:depth] for path in self.paths for depth in range(len(path) + 1)}
        )
        leaf_mask = [[path.startswith(node) for path in self.paths] for node in nodes]
        return nodes, np.array(leaf_mask, float).reshape(len(nodes), len(self.paths))

    def assign(self, dots: np.ndarray) -> np.ndarray:
        nodes, leaf_mask = self.nodes()
        distances = np.where(
            leaf_mask @ self.sizes > 0,
            self._distances(dots, leaf_mask).round(SCORE_DECIMALS),
            np.inf,
        )
        node_distances = dict(zip(nodes, distances.T))

        def find_leaf(node: str) -> np.ndarray:
            if node in self.paths:
                return np.full(len(dots), self.paths.index(node))
            left, right = node + "0", node + "1"
            return np.where(
                node_distances[left] <= node_distances[right],
                find_leaf(left),
                find_leaf(right),
            )

        return find_leaf("")

    def paths_of(self, labels: Sequence[int]) -> tuple[str, ...]:
        """Return the leaf paths after pruning the tree to ``labels``.

        At each split, branch 0 contains the leaf that comes first in ``labels``.
        """
        old_paths = [self.paths[label] for label in labels]

        def remap_branch(path: str, depth: int) -> str:
            branches = [
                other[depth] for other in old_paths if other.startswith(path[:depth])
            ]
            return (
                str(int(path[depth] != branches[0])) if len(set(branches)) == 2 else ""
            )

        return tuple(
            "".join(remap_branch(path, depth) for depth in range(len(path)))
            for path in old_paths
        )


@dataclass(frozen=True)
class Clusters:
    """A clustering model. The sum vector of cluster c is ``table`` multiplied by column c of ``mixing``."""

    table: TermTable
    mixing: np.ndarray
    rule: EuclideanRule

    @classmethod
    def of(cls, table: TermTable, mixing: np.ndarray, rule: EuclideanRule) -> Self:
        """Build a model, computing the Gram matrix of the cluster sums for ``rule``."""
        products = mixing.T @ table.totals(lambda rows: rows.T @ rows) @ mixing
        return cls(table, mixing, replace(rule, products=products))

    @property
    def labeller(self) -> Callable[[Block], np.ndarray]:
        mixing, rule = self.mixing, self.rule
        return lambda block: rule.assign(_cluster_dot_products(block, mixing))

    def assign(self, corpus: Corpus) -> DataFrame:
        """Return each text's cluster ``label`` and its ``sq_distance`` to that cluster's centroid."""
        mixing, rule = self.mixing, self.rule

        def score_block(block: Block) -> dict[str, np.ndarray]:
            dots = _cluster_dot_products(block, mixing)
            return rule.describe(dots, rule.assign(dots))

        return corpus.scores(self.table, score_block, kmeans.SCORE_SCHEMA).withColumn(
            "sq_distance", snap_to_zero("sq_distance")
        )

    def means(self, unions: np.ndarray | None = None) -> DataFrame:
        """Return each ``term`` with its centroid ``weights``, after merging the clusters in ``unions`` if given."""
        unions = np.eye(len(self.rule.sizes)) if unions is None else unions
        coefficients = unions @ self.mixing.T / (unions @ self.rule.sizes)[:, None]
        mean_exprs = (
            " + ".join(f"weights[{i}] * {row[i]:.17e}" for i in np.flatnonzero(row))
            for row in coefficients
        )
        return self.table.frame.selectExpr(
            "term", f"CAST(array({', '.join(mean_exprs)}) AS array<double>) AS weights"
        )


def cluster(
    corpus: Corpus,
    k: int,
    rule_cls: type[EuclideanRule] = EuclideanRule,
    sketched: SketchProvider | None = None,
) -> tuple[DataFrame, Clusters]:
    """Fit k-means with at most ``k`` clusters.

    Returns the assignments, as in :class:`kmeans.Clustering`, and the clusters in matching order.
    """
    if corpus.count == 0:
        return _empty_clustering(corpus, rule_cls(np.zeros(0)))
    sketch, sketched_corpus = sketched() if sketched else sketch_texts(corpus, k)
    seed_labels = sketch.summary.partition(k)
    rule = rule_cls(np.zeros(k))
    with sketched_corpus:
        initial, _ = _recompute_clusters(
            sketched_corpus,
            None,
            lambda block: [seed_labels[sketch.groups(block)]],
            rule,
            reads=sketch.columns,
        )
        return _run_lloyd_iterations(sketched_corpus, initial)


def fit_bisecting_kmeans(
    corpus: Corpus, max_leaves: int, sketched: SketchProvider | None = None
) -> tuple[DataFrame, Clusters]:
    """Like :func:`cluster`, but the clusters are the leaves of a tree grown level by level on the full corpus.

    Each pass routes every text through the current tree and evaluates a candidate split of every leaf. The top
    half of the candidates, ranked by reduction in total cost, are applied.
    """
    if corpus.count == 0:
        return _empty_clustering(corpus, TreeRule(np.zeros(0), paths=()))
    sketch, sketched_corpus = (
        sketched() if sketched else sketch_texts(corpus, max_leaves)
    )
    tree = None
    paths = ("",)
    leaf_counts = sketch.summary.sizes[None]
    with sketched_corpus:
        while True:
            children, child_counts = _propose_splits(
                sketched_corpus, sketch, tree, leaf_counts
            )
            gains = _compute_split_gains(children.rule)
            num_splits = min(
                math.ceil(len(paths) / 2),
                max_leaves - len(paths),
                np.count_nonzero(gains > 0),
            )
            leaves_to_split, new_leaves = (
                np.argsort(-gains, kind="stable")[:num_splits],
                {},
            )
            for leaf, path in enumerate(paths):
                left, right = np.eye(2 * len(paths))[2 * leaf : 2 * leaf + 2]
                new_leaves |= (
                    {path + "0": left, path + "1": right}
                    if leaf in leaves_to_split
                    else {path: left + right}
                )
            paths, unions = tuple(new_leaves), np.array(list(new_leaves.values()))
            rule = TreeRule(
                unions @ children.rule.sizes,
                unions @ children.rule.products @ unions.T,
                paths,
            )
            if tree:
                tree.table.release()
            tree, leaf_counts = (
                Clusters(children.table, unions.T, rule),
                unions @ child_counts,
            )
            if num_splits == 0 or len(paths) == max_leaves:
                return _run_lloyd_iterations(sketched_corpus, tree)


def _propose_splits(
    corpus: Corpus, sketch: Sketch, tree: Clusters | None, leaf_counts: np.ndarray
) -> tuple[Clusters, np.ndarray]:
    """Split every leaf into two candidate children.

    ``leaf_counts`` holds the number of texts per leaf and sketch micro-cluster. Returns the children and the
    equivalent counts per child.
    """
    summary = sketch.summary
    branches = np.zeros(leaf_counts.shape, np.int64)
    for leaf in np.flatnonzero(leaf_counts.any(axis=1)):
        in_leaf = leaf_counts[leaf] > 0
        leaf_summary = MicroClusters(
            summary.means[in_leaf], leaf_counts[leaf, in_leaf], summary.scatter[in_leaf]
        )
        centroids = leaf_summary.merged(leaf_summary.partition(2)).means
        branches[leaf] = (
            ((summary.means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
    assign_leaf = tree and tree.labeller
    shape = (2 * len(leaf_counts), leaf_counts.shape[1])

    def assign_children(block: Block) -> Arrays:
        leaf = assign_leaf(block) if assign_leaf else 0
        group = sketch.groups(block)
        counts = np.zeros(shape)
        child = 2 * leaf + branches[leaf, group]
        np.add.at(counts, (child, group), 1)
        return [child, counts]

    rule = EuclideanRule(np.zeros(shape[0]))
    children, (counts,) = _recompute_clusters(
        corpus, tree and tree.table, assign_children, rule, [shape], sketch.columns
    )
    return children, counts


def _compute_split_gains(child_rule: EuclideanRule) -> np.ndarray:
    """Return the reduction in total squared distance from splitting each leaf."""
    sq_norms = np.diag(child_rule.products).reshape(-1, 2)
    sizes = child_rule.sizes.reshape(-1, 2)
    parent_scores = (
        sq_norms.sum(axis=1) + 2 * np.diag(child_rule.products, 1)[::2]
    ) / np.maximum(sizes.sum(axis=1), 1)
    return ((sq_norms / np.maximum(sizes, 1)).sum(axis=1) - parent_scores).round(
        6
    ) * sizes.all(axis=1)


def _recompute_clusters(
    corpus: Corpus,
    model: TermTable | None,
    label_fn: Callable[[Block], Arrays],
    rule_template: EuclideanRule,
    extra_shapes: Sequence[tuple] = (),
    reads: Sequence[str] = (),
) -> tuple[Clusters, Arrays]:
    """Recompute the clusters in one pass from the labels that ``label_fn`` assigns.

    Returns the clusters, with a rule based on ``rule_template``, and the sums of any extra arrays from ``label_fn``.
    """
    k = len(rule_template.sizes)

    def compute_stats(block: Block) -> Arrays:
        labels, *extras = label_fn(block)
        return [
            block.points.sums(labels, k).T,
            np.bincount(labels, minlength=k),
            *extras,
        ]

    table, (sizes, *extras) = corpus.sum_by_term(
        model, compute_stats, k, corpus.count, [(k,), *extra_shapes], reads=reads
    )
    return Clusters.of(table, np.eye(k), replace(rule_template, sizes=sizes)), extras


def _run_lloyd_iterations(
    corpus: Corpus, previous: Clusters
) -> tuple[DataFrame, Clusters]:
    """Run Lloyd's algorithm. ``current`` always holds the exact cluster sums for the labels ``previous`` assigns."""
    assign = previous.labeller
    current, _ = _recompute_clusters(
        corpus, previous.table, lambda block: [assign(block)], previous.rule
    )

    def reassign(block: Block) -> Arrays:
        old_labels = old_rule.assign(_cluster_dot_products(block, old_mixing))
        labels = rule.assign(_cluster_dot_products(block, mixing))
        return [
            labels,
            np.bincount(old_labels[old_labels != labels], minlength=len(rule.sizes)),
        ]

    def score_block(block: Block) -> dict[str, np.ndarray]:
        return rule.describe(
            _cluster_dot_products(block, mixing),
            old_rule.assign(_cluster_dot_products(block, old_mixing)),
        )

    for passes_left in reversed(range(kmeans.MAX_PASSES)):
        combined_table, rule, old_rule = (
            current.table.beside(previous.table),
            current.rule,
            previous.rule,
        )
        mixing = np.pad(current.mixing, ((0, previous.table.width), (0, 0)))
        old_mixing = np.pad(previous.mixing, ((current.table.width, 0), (0, 0)))
        updated, (reassigned_counts,) = _recompute_clusters(
            corpus, combined_table, reassign, rule, [rule.sizes.shape]
        )
        if (
            converged := kmeans.has_converged(reassigned_counts, rule.sizes)
        ) or not passes_left:
            break
        previous.table.release()
        previous, current = current, updated
    if not converged:
        warn_not_converged("the clustering of texts", kmeans.MAX_PASSES)

    assignments, order = kmeans.number_clusters(
        corpus.scores(combined_table, score_block, kmeans.SCORE_SCHEMA),
        corpus.key,
        rule.sizes,
    )
    for unused in previous, updated:
        unused.table.release()
    tree_kwargs = {"paths": rule.paths_of(order)} if isinstance(rule, TreeRule) else {}
    final_rule = replace(
        rule,
        sizes=rule.sizes[order],
        products=rule.products[np.ix_(order, order)],
        **tree_kwargs,
    )
    return assignments, Clusters(current.table, current.mixing[:, order], final_rule)


def _empty_clustering(
    corpus: Corpus, rule: EuclideanRule
) -> tuple[DataFrame, Clusters]:
    empty_df = corpus.rows.select(F.explode(corpus.terms), F.array(F.lit(0.0)))
    return kmeans.empty_assignments(corpus.rows, corpus.key), Clusters(
        TermTable.of(empty_df), np.zeros((1, 0)), rule
    )


def _cluster_dot_products(block: Block, mixing: np.ndarray) -> np.ndarray:
    return block.points.dot(mixing.T @ block.model.T)
