"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.functions.arrays import from_matrix


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, once per
    reference. It does not do that for the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_numpy_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[[pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed in batches with NumPy. Only ``input_cols`` leave the JVM."""

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = compute(pa.record_batch(list(columns), names=list(input_cols)))
        arrays = [
            from_matrix(values) if values.ndim == 2 else values
            for values in results.values()
        ]
        return pa.StructArray.from_arrays(arrays, list(results))

    computed = with_pushdown_barrier(
        df, "_computed", F.arrow_udf(compute_batch, schema)(*input_cols)
    )
    return computed.selectExpr(*df.columns, "_computed.*")


def with_missing_columns(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Add any missing columns from ``column_types`` as nulls of the given SQL types."""
    null_columns = (
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in column_types.items()
        if name not in df.columns
    )
    return df.selectExpr("*", *null_columns)


def repartition_for_expansion(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ahead of a large fan-out. Spark would otherwise size partitions by the unexpanded data."""
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *partition_cols)


def collect_list_by_rank(value_col: str) -> Column:
    """Aggregate ``value_col`` into an array ordered by ``rank``. Intended for groups already limited to a few rows."""
    return F.expr(f"sort_array(collect_list(struct(rank, {value_col}))).{value_col}")


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else return None. Fetches at most ``max_rows + 1`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model parameters. Values may be NumPy scalars and arrays."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
