"""Per-project k-means clustering, with all projects fitted in one job.

Initial clusters come from a hash of each paper's id. In the exploration passes, alternating halves of the papers may
move to the cluster that most reduces the total cost (Hartigan's criterion), which removes the bias from a paper's own
contribution to its centroid. Later passes use Lloyd's algorithm. Each project stops once it converges. Small projects
are fitted within a single task and large ones with distributed joins; both give the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.functions.arrays import to_matrix
from topicmill.functions.numbers import SCORE_DECIMALS, snap_to_zero
from topicmill.models.kmeans import MAX_PASSES, MAX_REASSIGNED_FRACTION
from topicmill.models.points import SparsePoints
from topicmill.models.training import warn_not_converged
from topicmill.operators.blocks import map_blocks
from topicmill.operators.frames import with_numpy_columns
from topicmill.operators.papers import PAPER_KEY
from topicmill.operators.skew import Lookup, lookup_join
from topicmill.sources.workspace import (
    cached,
    materialize,
    materialize_with_metrics,
    release,
)

# Approximate limit on the number of (paper, stem) weights a single task holds for one project.
TASK_ENTRIES = 2_000_000

EXPLORATION_PASSES = 6

_RESULT_COLUMNS = [*PAPER_KEY, "label", "sq_distance", "settled"]


def cluster_projects(weights: DataFrame, clusters: int) -> DataFrame:
    """Return ``cluster_no`` and ``sq_distance`` per paper in ``weights``, numbering clusters by minimum ``doc_id``."""
    weights = materialize(
        weights.selectExpr(
            *PAPER_KEY,
            "term",
            "unit_weight",
            f"pmod(hash(doc_id), {2 * clusters}) AS lot",
        )
    )
    sizes_df = weights.groupBy("project_id").agg(
        F.expr(f"count(*) > {TASK_ENTRIES} AS is_large")
    )
    large_projects = Lookup(sizes_df.filter("is_large"), ["project_id"])
    flagged_df = large_projects.join(weights, "left")
    result_dfs = [_cluster_in_tasks(flagged_df.filter("is_large IS NULL"), clusters)]
    if not large_projects.is_empty:
        with cached(
            flagged_df.filter("is_large").repartition(*PAPER_KEY)
        ) as large_weights_df:
            result_dfs += _cluster_by_joins(large_weights_df, clusters)
    labelled_df, metrics = materialize_with_metrics(
        reduce(DataFrame.union, result_dfs), unsettled=F.expr("count_if(NOT settled)")
    )
    if metrics["unsettled"]:
        warn_not_converged("the clustering of some projects", MAX_PASSES)
    release(weights, *result_dfs)
    cluster_numbers_df = (
        labelled_df.groupBy("project_id", "label")
        .agg(F.expr("min(doc_id) AS first_id"))
        .withColumn(
            "cluster_no",
            F.expr("row_number() OVER (PARTITION BY project_id ORDER BY first_id) - 1"),
        )
    )
    assignments_df = lookup_join(
        labelled_df, cluster_numbers_df, ["project_id", "label"]
    )
    return assignments_df.select(
        *PAPER_KEY, "cluster_no", snap_to_zero("sq_distance").alias("sq_distance")
    )


def _reassign_papers(
    dots: np.ndarray,
    sizes: np.ndarray,
    sq_norms: np.ndarray,
    labels: np.ndarray,
    hash_buckets: np.ndarray,
    pass_no: int,
) -> dict[str, np.ndarray]:
    """Reassign papers from their dot products with the cluster sums, the sums' squared norms and the cluster sizes."""
    paper_indices = np.arange(len(labels))
    counts = np.broadcast_to(np.maximum(sizes, 1), dots.shape)
    assigned = (paper_indices, labels)
    sq_distances = 1 - (2 * dots - sq_norms / counts) / counts
    if pass_no < EXPLORATION_PASSES:
        costs = sq_distances * sizes / (sizes + 1)
        can_move = hash_buckets % 2 == pass_no % 2
        costs[assigned] = (
            sq_distances[assigned]
            * counts[assigned]
            / np.maximum(counts[assigned] - 1, 1)
        )
    else:
        costs = np.where(sizes > 0, sq_distances, np.inf)
        can_move = True
    rounded_costs = costs.round(SCORE_DECIMALS)
    has_better_cluster = rounded_costs.min(axis=1) < rounded_costs[assigned]
    next_labels = np.where(
        has_better_cluster & can_move, rounded_costs.argmin(axis=1), labels
    ).astype(np.int32)
    return {
        "sq_distance": sq_distances[assigned],
        "restless": has_better_cluster,
        "following": next_labels,
    }


def _cluster_in_tasks(weights: DataFrame, clusters: int) -> DataFrame:
    def cluster_batch(
        batch: pa.RecordBatch, spans: list[tuple[int, int]]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.concat_batches(
            [_cluster_project(batch[start:stop], clusters) for start, stop in spans]
        )

    schema = "project_id string, doc_id string, label int, sq_distance double, settled boolean"
    return map_blocks(
        weights, ["project_id"], ["doc_id", "term"], cluster_batch, schema
    )


def _cluster_project(weights: pa.RecordBatch, clusters: int) -> pa.RecordBatch:
    terms = weights["term"].dictionary_encode()
    paper_offsets = np.unique(
        weights["doc_id"].dictionary_encode().indices, return_index=True
    )[1]
    columns = terms.indices.to_numpy().astype(np.int64)
    values = weights["unit_weight"].to_numpy()
    points = SparsePoints(
        np.append(paper_offsets, len(weights)), columns, values, len(terms.dictionary)
    )
    hash_buckets = weights["lot"].to_numpy()[paper_offsets]
    step = {"following": hash_buckets // 2}
    for pass_no in range(MAX_PASSES):
        labels = step["following"]
        sums = points.sums(labels.astype(np.int64), clusters)
        sizes = np.bincount(labels, minlength=clusters)
        step = _reassign_papers(
            points.dot(sums),
            sizes,
            (sums**2).sum(axis=1),
            labels,
            hash_buckets,
            pass_no,
        )
        if converged := step["restless"].mean() <= MAX_REASSIGNED_FRACTION:
            break
    results = labels, step["sq_distance"], np.full(len(labels), converged)
    return pa.record_batch(
        [*weights.select(PAPER_KEY).take(paper_offsets).columns, *results],
        names=_RESULT_COLUMNS,
    )


def _cluster_by_joins(weights: DataFrame, clusters: int) -> Iterator[DataFrame]:
    """Cluster with distributed joins, yielding projects as they converge and excluding them from later passes."""

    def reassign_batch(batch: pa.RecordBatch, pass_no: int) -> dict[str, np.ndarray]:
        matrices = (
            to_matrix(batch[name], clusters) for name in ("dots", "sizes", "squares")
        )
        return _reassign_papers(
            *matrices, batch["label"].to_numpy(), batch["lot"].to_numpy(), pass_no
        )

    def build_cluster_array(template: str, alias: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(c=label) for label in range(clusters))}) AS {alias}"
        )

    term_key = ["project_id", "term"]
    active_df = weights.withColumn("label", F.expr("int(lot div 2)"))
    stale_dfs = []
    for pass_no in range(MAX_PASSES):
        agg_exprs = F.expr("count(*) AS df"), build_cluster_array(
            "sum(IF(label = {c}, unit_weight, 0))", "sums"
        )
        term_sums = Lookup(
            active_df.groupBy(term_key).agg(*agg_exprs), term_key, popularity="df"
        )
        by_paper = term_sums.join(active_df).groupBy(*PAPER_KEY, "label", "lot")
        dots_df = materialize(
            by_paper.agg(build_cluster_array("sum(unit_weight * sums[{c}])", "dots"))
        )
        sizes_df = dots_df.groupBy("project_id").agg(
            build_cluster_array("count_if(label = {c})", "sizes")
        )
        sq_norms_df = term_sums.table.groupBy("project_id").agg(
            build_cluster_array("sum(sums[{c}] * sums[{c}])", "squares")
        )
        project_stats = Lookup(sizes_df.join(sq_norms_df, "project_id"), ["project_id"])
        input_columns = ["dots", "sizes", "squares", "label", "lot"]
        output_schema = "sq_distance double, restless boolean, following int"
        step_df = materialize(
            with_numpy_columns(
                project_stats.join(dots_df),
                input_columns,
                partial(reassign_batch, pass_no=pass_no),
                output_schema,
            )
        )

        convergence_df = step_df.groupBy("project_id").agg(
            F.expr(f"avg(int(restless)) <= {MAX_REASSIGNED_FRACTION} AS settled")
        )
        convergence = Lookup(
            convergence_df,
            ["project_id"],
            settled=F.count_if("settled"),
            projects=F.count("*"),
        )
        release(term_sums.table, dots_df, project_stats.table, *stale_dfs)
        papers_df = convergence.join(step_df)
        stale_dfs = [step_df, convergence.table]
        if (
            convergence.measured["settled"] == convergence.measured["projects"]
            or pass_no == MAX_PASSES - 1
        ):
            yield papers_df.select(_RESULT_COLUMNS)
            return
        if convergence.measured["settled"]:
            yield materialize(papers_df.filter("settled").select(_RESULT_COLUMNS))
        active_df = weights.join(
            papers_df.filter("NOT settled").selectExpr(
                *PAPER_KEY, "following AS label"
            ),
            PAPER_KEY,
        )
