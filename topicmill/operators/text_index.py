"""A persistent inverted index of tf-idf vectors, with exact batch search using MaxScore (Turtle and Flood 1995).

1. Each term stores a champion list of its highest-weighted documents. Scoring the best of these gives each query a
   threshold (``floor``), a lower bound on the cosine similarity of its top-k results.
2. A term contributes at most its query weight times its maximum document weight, and a set of terms at most the L2
   norm of their query weights. The most frequent terms that together cannot reach the threshold are skipped, so their
   postings are not joined to the query.
3. The remaining terms' postings give partial scores. A document is fully scored only if the skipped terms could still
   raise its score to the threshold.

Documents and queries are deduplicated, and the join is tiled for skewed terms that occur in many of both.
Short queries benefit most. Whole documents have so many terms that few can be skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.functions.numbers import ZERO_TOLERANCE, score_desc
from topicmill.functions.text import bag_of_words
from topicmill.functions.vectors import euclidean_norm
from topicmill.operators import tfidf
from topicmill.operators.frames import collect_if_small, with_pushdown_barrier
from topicmill.operators.skew import Lookup, lookup_join, salted_join, top_n_per_group
from topicmill.sources.snapshots import SnapshotTable
from topicmill.sources.workspace import materialize, materialize_with_metrics, release

# Champion list size per term. Champions tighten the score thresholds without affecting the results.
CHAMPIONS = 16

# Approximate maximum number of queries, and of postings, in one join tile of a term.
TILE_ROWS = 4096

# Maximum number of visited terms to push down as a filter on the postings scan, so it can skip other row groups.
NAMED_TERMS = 1000

# Sort keys of the tables that the terms snapshot references.
_STORAGE_KEYS = {
    "postings": ["term", "vector"],
    "vectors": ["vector"],
    "copies": ["vector", "id"],
}

_PAIR_KEY = ["query", "vector"]


@dataclass(frozen=True)
class SearchResult:
    """Result ``rows`` (``id``, ``rank``, ``neighbor``, ``cosine``) and counts of visited and skipped postings."""

    rows: DataFrame
    visited_postings: int
    skipped_postings: int


@dataclass(frozen=True)
class TextIndex:
    """An inverted index over deduplicated tf-idf vectors.

    ``copies`` maps documents with identical term counts to one ``vector``, identified by a digest of those counts.
    Vectors are stored whole in ``vectors`` and by term in ``postings``. ``terms`` holds each term's ``idf``, posting
    count (``holders``), maximum weight (``greatest``) and champion list (``champions``).
    """

    terms: DataFrame
    postings: DataFrame
    vectors: DataFrame
    copies: DataFrame

    @classmethod
    def build(cls, documents: DataFrame) -> TextIndex:
        """Index documents with a unique ``id`` and a ``terms`` array. Empty documents count only toward the idf."""
        bags, idf_lookup = tfidf.materialize_term_bags(documents.select("id", "terms"))
        hashed_bags = materialize(_with_digest(bags, "vector"))
        unique_bags = hashed_bags.groupBy("vector").agg(
            F.expr("min(id) AS first_id"), F.expr("first(bag) AS bag")
        )
        counts = idf_lookup.join(
            unique_bags.selectExpr("vector", "first_id", "inline(bag)")
        ).filter("idf > 0")
        raw_vectors = _collect_term_vectors(
            counts, ["vector", "first_id"], "occurrences * idf"
        )
        with_norms = with_pushdown_barrier(
            raw_vectors, "length", euclidean_norm("weights")
        )
        normalized = with_norms.withColumn(
            "weights", F.expr("transform(weights, weight -> weight / length)")
        )
        vectors = materialize(normalized.drop("length"))

        postings = vectors.selectExpr(
            "vector", "inline(arrays_zip(terms, weights)) AS (term, weight)"
        )
        top_postings = top_n_per_group(
            postings, ["term"], [F.desc("weight"), "vector"], CHAMPIONS
        ).groupBy("term")
        bounds = top_postings.agg(
            F.expr("max(weight) AS greatest"),
            F.expr("collect_list((vector, weight)) AS champions"),
        )
        posting_counts = postings.groupBy("term").agg(F.expr("count(*) AS holders"))
        terms = materialize(
            idf_lookup.table.select("term", "idf")
            .join(posting_counts, "term")
            .join(bounds, "term")
        )
        release(bags, idf_lookup.table)
        return cls(terms, postings, vectors, hashed_bags.select("vector", "id"))

    def save(self, location: str) -> None:
        """Publish the four tables. ``terms`` is published last and records the snapshot versions of the others."""
        spark, versions = self.terms.sparkSession, {}
        for name, sort_cols in _STORAGE_KEYS.items():
            table = SnapshotTable(spark, f"{location}/{name}")
            table.publish(
                getattr(self, name)
                .repartitionByRange(*sort_cols)
                .sortWithinPartitions(*sort_cols)
            )
            versions[name] = table.latest().version
        SnapshotTable(spark, f"{location}/terms").publish(self.terms, **versions)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> TextIndex:
        terms_table = SnapshotTable(spark, f"{location}/terms")
        snapshot = terms_table.current()
        tables = {
            name: SnapshotTable(spark, f"{location}/{name}") for name in _STORAGE_KEYS
        }
        dataframes = {
            name: table.read(table.at(snapshot.details[name]))
            for name, table in tables.items()
        }
        return cls(terms_table.read(snapshot), **dataframes)

    def search(self, queries: DataFrame, count: int) -> SearchResult:
        """Return the top ``count`` documents by positive cosine similarity for each query (unique ``id``, ``terms``).

        Queries are weighted by the index's idf, and out-of-vocabulary terms are ignored. Ties go to the smaller id.
        """
        query_bags = materialize(
            _with_digest(
                queries.select("id", bag_of_words("terms").alias("bag")), "query"
            )
        )
        counts = query_bags.dropDuplicates(["query"]).selectExpr("query", "inline(bag)")
        weighted = tfidf.unit_weights(
            salted_join(counts, self.terms, ["term"]), ["query"]
        )
        query_terms = materialize(
            weighted.withColumnRenamed("unit_weight", "share").drop(
                "weight", "occurrences", "idf"
            )
        )
        plan, metrics = materialize_with_metrics(
            _with_skipped_terms(
                query_terms.drop("champions").join(
                    self._floors(query_terms, count), "query", "left"
                )
            ),
            visited=F.expr("coalesce(sum(IF(skipped, 0, holders)), 0)"),
            skipped=F.expr("coalesce(sum(IF(skipped, holders, 0)), 0)"),
        )
        scored = self._cosines(
            self._contenders(plan.filter("NOT skipped")), query_terms
        )
        top_vectors = materialize(
            top_n_per_group(
                scored, ["query"], [score_desc("cosine"), "first_id"], count
            )
        )
        rows = lookup_join(
            query_bags.select("id", "query"),
            self._as_documents(top_vectors, count),
            ["query"],
        )
        release(query_terms, plan, top_vectors)
        return SearchResult(
            rows.select("id", "rank", "neighbor", "cosine"),
            metrics["visited"],
            metrics["skipped"],
        )

    def _floors(self, query_terms: DataFrame, count: int) -> DataFrame:
        """Compute each query's score threshold, omitting queries whose terms have fewer than ``count`` champions."""
        champions = query_terms.selectExpr("query", "share", "inline(champions)")
        partial_scores = champions.groupBy(_PAIR_KEY).agg(
            F.expr("sum(share * weight) AS partial")
        )
        candidates = top_n_per_group(
            partial_scores, ["query"], [score_desc("partial"), "vector"], 2 * count
        )
        ranked = top_n_per_group(
            self._cosines(candidates, query_terms), ["query"], [F.desc("cosine")], count
        )
        return ranked.filter(f"rank = {count}").selectExpr(
            "query", f"cosine - {2 * ZERO_TOLERANCE} AS floor"
        )

    def _contenders(self, visited_terms: DataFrame) -> DataFrame:
        """Return the (query, vector) pairs that share a visited term and can still reach the query's threshold."""
        count_exprs = F.expr("count(*) AS askers"), F.expr("max(holders) AS holders")
        term_stats = Lookup(
            visited_terms.groupBy("term").agg(*count_exprs), ["term"], "holders"
        )
        postings = self.postings
        if (
            pushdown_terms := collect_if_small(
                term_stats.table.select("term"), NAMED_TERMS
            )
        ) is not None:
            postings = postings.filter(
                F.col("term").isin(pushdown_terms["term"].to_pylist())
            )

        def assign_tiles(
            df: DataFrame, key: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            own_tile = f"pmod(xxhash64({key}), ceil({count_col} / {TILE_ROWS})) AS {count_col}_tile"
            other_tiles = f"explode(sequence(0L, ceil({other_count_col} / {TILE_ROWS}) - 1)) AS {other_count_col}_tile"
            return term_stats.join(df).selectExpr(*df.columns, own_tile, other_tiles)

        tiled_queries = assign_tiles(
            visited_terms.drop("holders"), "query", "askers", "holders"
        )
        matched = tiled_queries.join(
            assign_tiles(postings, "vector", "holders", "askers"),
            ["term", "askers_tile", "holders_tile"],
        )
        # Vectors have unit norm, so their weights on the visited terms bound their norm over the skipped terms.
        residual_norm = (
            f"sqrt(greatest(1 - sum(weight * weight), 0) + {ZERO_TOLERANCE})"
        )
        upper_bound = f"sum(share * weight) + least(max(skipped_bound), max(skipped_length) * {residual_norm})"
        return (
            matched.groupBy(_PAIR_KEY)
            .agg(F.expr(f"{upper_bound} >= max(floor) AS contends"))
            .filter("contends")
        )

    def _cosines(self, pairs: DataFrame, query_terms: DataFrame) -> DataFrame:
        queries = _collect_term_vectors(query_terms, ["query"], "share").toDF(
            "query", "asked_terms", "shares"
        )
        joined = salted_join(
            materialize(lookup_join(pairs.select(_PAIR_KEY), queries, ["query"])),
            self.vectors,
            ["vector"],
        )
        weight_maps = (
            "map_from_arrays(asked_terms, shares), map_from_arrays(terms, weights)"
        )
        products = f"map_values(map_zip_with({weight_maps}, (term, share, weight) -> coalesce(share * weight, 0D)))"
        return joined.selectExpr(
            *_PAIR_KEY,
            "first_id",
            f"aggregate({products}, 0D, (total, x) -> total + x) AS cosine",
        )

    def _as_documents(self, top_vectors: DataFrame, count: int) -> DataFrame:
        """Expand vectors into ranked documents. Only a vector's ``count`` smallest ids can appear in a result."""
        documents = lookup_join(
            self.copies, top_vectors.select("vector").distinct(), ["vector"]
        )
        neighbors = top_n_per_group(documents, ["vector"], ["id"], count).selectExpr(
            "vector", "id AS neighbor"
        )
        candidates = lookup_join(
            top_vectors.select(*_PAIR_KEY, "cosine"), neighbors, ["vector"]
        ).drop("vector")
        return top_n_per_group(
            candidates, ["query"], [score_desc("cosine"), "neighbor"], count
        )


def _with_digest(bags: DataFrame, name: str) -> DataFrame:
    return bags.withColumn(name, F.expr("unhex(md5(to_json(sort_array(bag))))"))


def _collect_term_vectors(entries: DataFrame, key: list[str], weight: str) -> DataFrame:
    """Aggregate to one row per ``key``, with parallel arrays of sorted ``terms`` and their ``weights``."""
    grouped = entries.groupBy(key).agg(
        F.expr(f"sort_array(collect_list(struct(term, {weight} AS weight))) AS entries")
    )
    return grouped.selectExpr(
        *key, "entries.term AS terms", "entries.weight AS weights"
    )


def _with_skipped_terms(query_terms: DataFrame) -> DataFrame:
    """Flag each query's ``skipped`` terms, and add their score upper bound and the L2 norm of their query weights."""
    running_window = "OVER (PARTITION BY query ORDER BY holders DESC, term)"
    query_window = "OVER (PARTITION BY query)"
    return (
        query_terms.fillna(0.0, "floor")
        .selectExpr(
            "*",
            f"sum(share * greatest) {running_window} AS bound",
            f"sqrt(sum(share * share) {running_window}) AS length",
        )
        .withColumn("skipped", F.expr("least(bound, length) < floor"))
        .selectExpr(
            "*",
            *(
                f"max(IF(skipped, {name}, 0)) {query_window} AS skipped_{name}"
                for name in ("bound", "length")
            ),
        )
        .drop("greatest", "bound", "length")
    )
