"""Jobs that cluster posts by topic, using only the body text.

Each table is a checkpoint labelled with the input fingerprint and job settings. A restarted job, or
another job with the same output, resumes from the stages that are already published.
"""

from __future__ import annotations

from functools import cache, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.jobs.stem_vectors import StemVectors
from topicmill.jobs.topics import mixtures_stage
from topicmill.models import text_clusters
from topicmill.models.corpus import TermTable
from topicmill.models.seeding import SketchProvider, sketch_texts
from topicmill.models.text_clusters import Clusters, TreeRule, EuclideanRule
from topicmill.operators.agreement import compute_agreement_scores
from topicmill.operators.frames import collect_list_by_rank, create_local_df
from topicmill.operators.posts import split_by_age
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.tables import POST_FILES, fingerprint
from topicmill.sources.workspace import materialize, materialize_with_metrics


def cluster_posts(
    spark: SparkSession, posts: str, output: str, clusters: int = 20
) -> DataFrame:
    """Cluster posts with k-means on their stem TF-IDF vectors.

    Publishes the stem vectors, ``centres`` (stem weights per cluster), ``summary`` (size and top stems) and
    ``assignments`` (one row per post, with a null cluster and distance for posts without stems).
    """
    return _kmeans_stage(StemVectors.build(spark, posts, output), output, clusters)


def assign_posts(spark: SparkSession, posts: str, model: str, output: str) -> DataFrame:
    """Assign new posts to the clusters from a previous cluster-posts run, without refitting.

    Publishes ``new_assignments``, with one row per post that has a stem in the saved vocabulary.
    """
    assignments = _assign_to_saved_clusters(
        POST_FILES.read(spark, posts, spread=True), model
    )
    return SnapshotTable(spark, f"{output}/new_assignments").publish(assignments)


def report_trends(
    spark: SparkSession, posts: str, output: str, days: int = 7, clusters: int = 20
) -> DataFrame:
    """Fit clusters on older posts, assign posts from the last ``days`` days to them, and compare cluster shares.

    Publishes the model's tables and ``trends``, where ``growth`` is a cluster's share of recent posts
    divided by its share of older posts.
    """
    files = POST_FILES.read(spark, posts, spread=True)
    older_posts, recent_posts = split_by_age(files, days)
    _kmeans_stage(
        StemVectors.of(older_posts, f"{fingerprint(files)} days={days}", output),
        output,
        clusters,
    )
    summary = SnapshotTable(spark, f"{output}/summary").read()
    older_counts = summary.selectExpr(
        "cluster_no", "array_join(top_stems, ' ') AS top_stems", "size AS older_posts"
    )
    recent_counts = (
        _assign_to_saved_clusters(recent_posts, output)
        .groupBy("cluster_no")
        .agg(F.expr("count(*) AS new_posts"))
    )
    counts, metrics = materialize_with_metrics(
        older_counts.join(recent_counts, "cluster_no", "left").fillna(0),
        overall=F.expr("sum(new_posts) / sum(older_posts)"),
    )
    growth = F.try_divide(F.expr("new_posts / older_posts"), F.lit(metrics["overall"]))
    return SnapshotTable(spark, f"{output}/trends").publish(
        counts.withColumn("growth", growth)
    )


def build_post_tree(
    spark: SparkSession, posts: str, output: str, leaves: int = 20
) -> DataFrame:
    """Cluster posts hierarchically with bisecting k-means.

    Publishes the stem vectors, ``tree`` (each node's path, size and number), ``tree_centres`` (stem weights
    per node number) and ``tree_assignments``. A path is ``r`` followed by one digit per split, where 0 is the
    branch containing the smallest file path.
    """
    return _tree_stage(StemVectors.build(spark, posts, output), output, leaves)


def route_posts(spark: SparkSession, posts: str, model: str, output: str) -> DataFrame:
    """Assign new posts to leaves by traversing the tree from a previous build-post-tree run, without refitting.

    Publishes ``new_tree_paths``: each post's leaf and squared distance to the leaf centroid. Both are null for
    posts with no stems in the saved vocabulary.
    """
    features, centroids, nodes = _load_saved_model(
        POST_FILES.read(spark, posts, spread=True), model, "tree_centres", "tree"
    )
    paths = {node.tree_path for node in nodes}
    leaves = [node for node in nodes if node.tree_path + "0" not in paths]
    rule = TreeRule(
        np.array([leaf.size for leaf in leaves]),
        paths=tuple(leaf.tree_path[1:] for leaf in leaves),
    )
    tree = Clusters.of(
        centroids,
        np.eye(centroids.width)[:, [leaf.node_no for leaf in leaves]] * rule.sizes,
        rule,
    )
    assignments = features.vectors.join(
        tree.assign(features.corpus("unit_weights")), "file_path", "left"
    )
    tree_paths = assignments.select(
        "file_path", _tree_path(rule, "label"), "sq_distance"
    )
    return SnapshotTable(spark, f"{output}/new_tree_paths").publish(tree_paths)


def compare_methods(
    spark: SparkSession, posts: str, output: str, clusters: int = 20
) -> DataFrame:
    """Evaluate k-means, bisecting k-means and LDA, using the folders as ground-truth labels.

    Publishes each method's tables. Returns the ``posts`` count per method, cluster and folder, with the
    method's ``purity`` and normalised mutual information. All three are initialised from the same corpus sketch.
    """
    features = StemVectors.build(spark, posts, output)
    posts = features.corpus("unit_weights", "occurrences")
    get_sketch = cache(lambda: sketch_texts(posts, clusters, keep=["occurrences"]))
    assignments = {
        "kmeans": _kmeans_stage(features, output, clusters, get_sketch),
        "bisecting": _tree_stage(features, output, clusters, get_sketch),
        "lda": mixtures_stage(features, output, clusters, get_sketch).withColumnRenamed(
            "strongest", "cluster_no"
        ),
    }
    method_dfs = (
        df.selectExpr(f"'{method}' AS method", "file_path", "cluster_no")
        for method, df in assignments.items()
    )
    contingency_table = materialize(
        reduce(DataFrame.union, method_dfs)
        .join(features.non_zero, "file_path")
        .groupBy("method", "cluster_no", "folder")
        .agg(F.expr("count(*) AS posts"))
        .withColumn(
            "cluster_no",
            F.expr("dense_rank() OVER (PARTITION BY method ORDER BY cluster_no) - 1"),
        )
    )
    scores = compute_agreement_scores(
        contingency_table, ["method"], "cluster_no", "folder", "posts"
    )
    return contingency_table.join(scores.select("method", "purity", "nmi"), "method")


def _kmeans_stage(
    features: StemVectors,
    output: str,
    clusters: int,
    get_sketch: SketchProvider | None = None,
) -> DataFrame:
    spark = features.vectors.sparkSession
    label = f"{features.label} clusters={clusters}"

    def fit() -> DataFrame:
        assignments, kmeans = text_clusters.cluster(
            features.corpus("unit_weights"), clusters, sketched=get_sketch
        )
        centroids = _publish_centres(
            kmeans.means(), f"{output}/centres", label, features
        )
        top_weights = features.named(
            TermTable.of(centroids).heaviest(10).filter("weight > 0")
        )
        top_stems = (
            top_weights.groupBy("position")
            .agg(collect_list_by_rank("stem"))
            .toDF("cluster_no", "top_stems")
        )
        sizes = create_local_df(
            spark,
            enumerate(kmeans.rule.sizes.astype(int)),
            "cluster_no int, size bigint",
        )
        SnapshotTable(spark, f"{output}/summary").publish(
            sizes.join(top_stems, "cluster_no", "left"), label
        )
        all_posts = features.vectors.join(assignments, "file_path", "left")
        return all_posts.selectExpr(
            "file_path",
            "bigint(size(stem_indices)) AS stem_count",
            "cluster_no",
            "sq_distance",
        )

    return SnapshotTable(spark, f"{output}/assignments").publish_once(label, fit)


def _assign_to_saved_clusters(files: DataFrame, model: str) -> DataFrame:
    features, centroids, summary = _load_saved_model(files, model, "centres", "summary")
    sizes = np.array([cluster.size for cluster in summary])
    clusters = Clusters.of(
        centroids, np.eye(centroids.width, len(sizes)) * sizes, EuclideanRule(sizes)
    )
    return clusters.assign(features.corpus("unit_weights")).selectExpr(
        "file_path", "int(label) AS cluster_no"
    )


def _tree_stage(
    features: StemVectors,
    output: str,
    leaves: int,
    get_sketch: SketchProvider | None = None,
) -> DataFrame:
    spark = features.vectors.sparkSession
    label = f"{features.label} leaves={leaves}"

    def fit() -> DataFrame:
        assignments, tree = text_clusters.fit_bisecting_kmeans(
            features.corpus("unit_weights"), leaves, get_sketch
        )
        paths, leaf_membership = tree.rule.nodes()
        _publish_centres(
            tree.means(leaf_membership), f"{output}/tree_centres", label, features
        )
        nodes = zip(
            (f"r{path}" for path in paths),
            (leaf_membership @ tree.rule.sizes).astype(int),
            range(len(paths)),
        )
        nodes_df = create_local_df(
            spark, nodes, "tree_path string, size bigint, node_no int"
        )
        SnapshotTable(spark, f"{output}/tree").publish(nodes_df, label)
        return assignments.select(
            "file_path",
            "cluster_no",
            _tree_path(tree.rule, "cluster_no"),
            "sq_distance",
        )

    return SnapshotTable(spark, f"{output}/tree_assignments").publish_once(label, fit)


def _tree_path(rule: TreeRule, leaf_col: str) -> Column:
    paths = F.lit([f"r{path}" for path in rule.paths]).cast("array<string>")
    return F.get(paths, F.col(leaf_col).cast("int")).alias("tree_path")


def _publish_centres(
    centroids: DataFrame, location: str, label: str, features: StemVectors
) -> DataFrame:
    table = SnapshotTable(centroids.sparkSession, location)
    return table.publish(
        centroids.withColumnRenamed("term", "stem_index"),
        label,
        vocabulary=features.label,
    )


def _load_saved_model(
    files: DataFrame, model: str, centroids_name: str, summary_name: str
) -> tuple[StemVectors, TermTable, list]:
    """Return ``files`` vectorised with the latest fit's vocabulary, plus its centroids and sorted summary rows."""
    centroids_table, summary_table = (
        SnapshotTable(files.sparkSession, f"{model}/{name}")
        for name in (centroids_name, summary_name)
    )
    summary_rows = sorted(summary_table.read().collect())
    snapshot = centroids_table.find(summary_table.latest().label)
    features = StemVectors.under_saved_vocabulary(
        files, model, snapshot.details["vocabulary"]
    )
    return features, TermTable.of(centroids_table.read(snapshot)), summary_rows
