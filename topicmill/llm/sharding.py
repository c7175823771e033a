"""Assign documents to size-bounded shards with extendible hashing, using only DataFrame operations.

A shard is the set of documents whose hashes share a given bit prefix. Only oversized buckets are split on the
next bit, so as the corpus grows, only the shards that overflow are repartitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmill.llm.columns import namespace_columns, text_bytes, restore_columns
from topicmill.operators.skew import Lookup
from topicmill.sources.workspace import materialize, materialize_with_metrics, release

SHARD_BYTES = 32 << 20
HASH_BITS = 62

# Number of split levels resolved in one pass over the per-hash sizes.
LEVELS_PER_PASS = 12
SHARDS_PER_TASK = 16


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``, ``shard_depth`` (the shard's local depth) and ``shard_bytes`` (its total text size).

    In binary, ``shard`` is a 1 followed by the shard's hash prefix, so splitting shard s gives 2s and 2s + 1.
    A shard exceeds ``max_bytes`` only if it holds a single oversized document. Null text counts as zero bytes.
    The hash covers both id and text, so null and duplicate ids do not cause skew; rows with the same id and text
    whose combined size exceeds the limit are rehashed by row position. Empty input produces no shards. Other
    columns are preserved unless an output column of the same name overwrites them.
    """
    return _assign_shards(docs, max_bytes)[0]


def write_shards(
    docs: DataFrame, location: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to the new directory ``location`` and return a DataFrame that reads them."""
    spark, (assigned, num_shards) = docs.sparkSession, _assign_shards(docs, max_bytes)
    num_tasks = max(
        min(num_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        num_shards // SHARDS_PER_TASK,
        1,
    )
    # Shard ids at the same depth are consecutive, so round-robin assignment balances better than hash partitioning.
    repartitioned = assigned.repartitionById(
        num_tasks, (F.col("shard") % num_tasks).cast("int")
    )
    repartitioned.write.partitionBy("shard").parquet(location, compression="zstd")
    return spark.read.schema(assigned.schema).parquet(location)


def _assign_shards(docs: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with their shard assignments, and the number of shards."""
    hashed = namespace_columns(
        docs,
        hash=_shard_hash("doc_id", "text"),
        bytes=F.length(text_bytes()).cast("long"),
    )
    sizes, num_unsplittable = _compute_sizes_by_hash(hashed, max_bytes)
    if num_unsplittable:
        oversized_hashes = Lookup(
            sizes.filter(_is_oversized(max_bytes)).select(
                "hash", F.lit(True).alias("crowded")
            ),
            ["hash"],
        )
        flagged = oversized_hashes.join(hashed, "left")
        salted_hash = _shard_hash("hash", F.monotonically_increasing_id())
        # Materialize the salted hashes, because row positions may change when a task is retried.
        rehashed = materialize(
            flagged.filter("crowded").withColumn("hash", salted_hash)
        )
        hashed = flagged.filter("crowded IS NULL").union(rehashed)
        sizes, _ = _compute_sizes_by_hash(hashed, max_bytes)
    buckets, metrics = materialize_with_metrics(
        _split_oversized_buckets(sizes, max_bytes), n=F.count("*"), depth=F.max("depth")
    )
    release(sizes)

    # Cap the directory size at four slots per bucket; the few deeper buckets share a slot.
    global_depth = min(metrics["depth"] or 0, metrics["n"].bit_length() + 1)
    directory = Lookup(_build_bucket_directory(buckets, global_depth), ["slot"])
    joined = directory.join(hashed.withColumn("slot", _hash_prefix(global_depth)))
    matching_bucket = F.expr(
        f"filter(buckets, b -> b.prefix = shiftright(hash, {HASH_BITS} - b.depth))[0]"
    )
    assigned = restore_columns(
        joined.withColumn("bucket", matching_bucket),
        shard=F.expr("shiftleft(1L, bucket.depth) + bucket.prefix"),
        shard_depth=F.col("bucket.depth"),
        shard_bytes=F.col("bucket.bytes"),
    )
    return assigned, metrics["n"]


def _shard_hash(*columns: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _is_oversized(max_bytes: int) -> Column:
    return (F.col("bytes") > max_bytes) & (F.col("docs") > 1)


def _compute_sizes_by_hash(hashed: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """Return byte and document counts per hash, and the number of oversized hashes, which no prefix can split."""
    totals = hashed.groupBy("hash").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("docs")
    )
    sizes, metrics = materialize_with_metrics(
        totals, inseparable=F.count_if(_is_oversized(max_bytes))
    )
    return sizes, metrics["inseparable"]


def _split_oversized_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets as (depth, prefix, bytes): those that need no split but whose parent is oversized."""
    size_aggs = F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs")
    leaf_buckets, pending = [], sizes
    for min_depth in range(0, HASH_BITS + 1, LEVELS_PER_PASS):
        max_depth = min(min_depth + LEVELS_PER_PASS - 1, HASH_BITS)
        levels = (
            pending.groupBy(_hash_prefix(max_depth).alias("finest"))
            .agg(*size_aggs)
            .withColumn(
                "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
            )
            .groupBy(
                "depth",
                F.expr(f"shiftright(finest, {max_depth} - depth)").alias("prefix"),
            )
            .agg(*size_aggs)
            .withColumn(
                "splits", _is_oversized(max_bytes) & (F.col("depth") < HASH_BITS)
            )
        )
        levels, metrics = materialize_with_metrics(
            levels, unsettled=F.expr(f"count_if(splits AND depth = {max_depth})")
        )
        unsplit = levels.filter("NOT splits").select("depth", "prefix", "bytes")
        children = unsplit.selectExpr(
            "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
        )
        leaf_buckets.append(unsplit.join(children, ["depth", "prefix"], "left_anti"))
        if not metrics["unsettled"]:
            break
        oversized_prefixes = levels.filter(f"splits AND depth = {max_depth}").select(
            "prefix"
        )
        pending = sizes.join(
            oversized_prefixes, _hash_prefix(max_depth) == F.col("prefix"), "left_semi"
        )
    return reduce(DataFrame.unionByName, leaf_buckets)


def _build_bucket_directory(buckets: DataFrame, global_depth: int) -> DataFrame:
    """Map each ``global_depth``-bit hash prefix to its ``buckets``. A bucket with a shorter prefix spans several slots."""
    hash_start, hash_stop = (
        f"shiftleft({prefix}, {HASH_BITS} - depth)"
        for prefix in ("prefix", "prefix + 1")
    )
    slots_sql = f"sequence(shiftright({hash_start}, {HASH_BITS - global_depth}), shiftright({hash_stop} - 1, {HASH_BITS - global_depth}))"
    entries = buckets.select(
        F.explode(F.expr(slots_sql)).alias("slot"),
        F.struct(*buckets.columns).alias("bucket"),
    )
    return entries.groupBy("slot").agg(F.collect_list("bucket").alias("buckets"))
