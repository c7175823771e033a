"""Skew-resistant joins, rankings and running totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from topicmill.sources.workspace import materialize, materialize_with_metrics

# Maximum measured, uncompressed size at which a lookup table is broadcast.
BROADCAST_BYTES = 32 << 20

# Upper limit on both the number of salts per hot key and the number of keys treated as hot.
MAX_SALTS = 1000

# Keys with fewer rows than this are not worth salting.
HOT_FROM_ROWS = 1000


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts``, whose join keys may be skewed, to a table with few rows per key.

    One pass collects statistics on the fact keys. If they are small enough to broadcast, a semi join filters the
    table before the shuffle. Fact rows with hot keys are salted by a hash of the row, and the matching
    table rows are replicated once per salt.
    """
    keys, key_hash_sql = list(keys), f"xxhash64({', '.join(keys)})"
    num_salts = min(
        4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    agg_exprs = (
        F.expr("count(*)"),
        _total_bytes(facts.select(keys)),
        F.expr(f"approx_top_k({key_hash_sql}, {num_salts})"),
    )
    row_count, key_bytes, top_keys = facts.agg(*agg_exprs).first()
    if key_bytes <= BROADCAST_BYTES:
        table = table.join(F.broadcast(facts.select(keys)), keys, "left_semi")
    hot_keys = [
        f"{key}L"
        for key, count in top_keys
        if count > max(row_count / num_salts, HOT_FROM_ROWS)
    ]
    if not hot_keys:
        return facts.join(table, keys, how)
    salts_per_key = F.expr(
        f"IF({key_hash_sql} IN ({', '.join(hot_keys)}), {num_salts}, 1)"
    )
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*facts.columns), salts_per_key)
    )
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted_facts.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


class Lookup:
    """A materialized lookup table with few rows per key, whose measured size determines the join strategy.

    ``popularity`` optionally names a positive column, such as a document frequency, that is constant per key and
    indicates how many fact rows have that key. Additional table-level ``aggregates`` are stored in ``measured``.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        popularity: str | None = None,
        **aggregates: Column,
    ):
        self.keys = list(keys)
        self._popularity = popularity
        self._bytes = _total_bytes(table)
        self.table, self.measured = materialize_with_metrics(
            table, bytes=self._bytes, **aggregates
        )
        self.is_empty, self.is_small = (
            self.measured["bytes"] == 0,
            self.measured["bytes"] <= BROADCAST_BYTES,
        )

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join ``facts`` to the lookup table.

        A small table is broadcast. For a large table with a popularity column, only the hottest keys are broadcast,
        which keeps most fact rows and all hot keys out of the shuffle. Otherwise, a salted join is used.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.keys, how)
        if self._popularity is None:
            return salted_join(facts, self.table, self.keys, how)
        hot_table = F.broadcast(self.table.filter(self._is_popular))
        cold_table = self.table.filter(~self._is_popular)
        cold_facts = facts.join(hot_table, self.keys, "left_anti")
        return facts.join(hot_table, self.keys).unionByName(
            cold_facts.join(cold_table, self.keys, how)
        )

    @cached_property
    def _is_popular(self) -> Column:
        """Predicate for the hottest keys, using the lowest power-of-two cutoff that fits the broadcast limit."""
        level_sizes = (
            self.table.groupBy(F.floor(F.log2(self._popularity)))
            .agg(self._bytes)
            .collect()
        )
        level_sizes.sort(reverse=True)
        cumulative_bytes = accumulate(size for _, size in level_sizes)
        cutoff_level = next(
            level
            for (level, _), size in zip(level_sizes, cumulative_bytes)
            if size > BROADCAST_BYTES
        )
        return F.floor(F.log2(self._popularity)) > cutoff_level


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    popularity: str | None = None,
) -> DataFrame:
    """Join ``facts`` to ``table`` through a single-use :class:`Lookup`."""
    return Lookup(table, keys, popularity).join(facts, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast. Use only on tables that are cheap to scan."""
    return table.agg(_total_bytes(table)).first()[0] <= BROADCAST_BYTES


def _total_bytes(rows: DataFrame) -> Column:
    return F.expr(
        f"coalesce(sum({' + '.join(_estimate_size_sql(field.name, field.dataType) for field in rows.schema)}), 0)"
    )


def _estimate_size_sql(value_sql: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the size in bytes of ``value_sql`` in a broadcast row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimate_size_sql(f"{value_sql}.{field.name}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 24L, (total, x) -> total + {_estimate_size_sql('x', data_type.elementType)}), 8L)"
    return "8L"


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank``.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``count`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {count}")


def running(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Replace the ``sums`` and ``maxima`` columns with their running sums and maxima within each group.

    Range partitioning splits a large group across consecutive partitions. Each partition is scanned independently
    and combined with the carry-over from earlier partitions. Only one group can span a partition boundary,
    so the broadcast carry-over table has fewer rows than there are partitions.
    """
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            {
                f"_carried_{name}": agg_func(name).over(preceding_window)
                for name, agg_func in agg_funcs.items()
            }
        )
        .withColumn("_earlier_slices", F.count("*").over(preceding_window))
        .filter("_earlier_slices > 0")
        .drop(*agg_funcs)
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(name).over(running_window) + F.expr(f"coalesce(_carried_{name}, 0)")
        for name in sums
    }
    totals |= {
        name: F.greatest(F.max(name).over(running_window), f"_carried_{name}")
        for name in maxima
    }
    return (
        partitioned.join(F.broadcast(carry_over), [*group_cols, "_slice"], "left")
        .withColumns(totals)
        .select(rows.columns)
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 0-based row number following a total ``order``, without moving all rows to a single partition.

    After a distributed sort, IDs are consecutive within each partition; a per-partition offset closes the gaps.
    """
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_cols)
    )
    offsets, rows_before = {0: 0}, 0
    for partition_id, row_count, first_id in sorted(
        partitioned.groupBy("_slice").agg(F.count("*"), F.min("_id")).collect()
    ):
        offsets[partition_id] = rows_before - first_id
        rows_before += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return partitioned.withColumn(
        name, F.expr(f"_id + array({offsets_sql})[_slice]")
    ).drop(*id_cols)
