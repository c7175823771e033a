"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor and tells the planner its size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from topicmill.sources.files import Folder


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to Hadoop's scratch directory on the default file system.

    A cluster whose default file system is node-local must configure a shared directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    fallback_dir = Folder.scratch(spark).uri()
    if fallback_dir.startswith("file:") and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(fallback_dir)
    return sc.getCheckpointDir()


def new_temp_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory. Data written there is kept until the application exits."""
    return f"{_new_temp_folder(spark, prefix).location}/data"


def _new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = Folder(spark, f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. The files are kept until :func:`release` or application exit."""
    spark = frame.sparkSession
    folder = _new_temp_folder(spark, "stage")
    frame.write.parquet(f"{folder.location}/data")
    materialized_df = spark.read.schema(frame.schema).parquet(f"{folder.location}/data")
    materialized_df.stored_in = folder
    return materialized_df


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := vars(df).pop("stored_in", None):
            folder.remove_temporary()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files after each action instead of waiting for garbage collection.

    Peak shuffle disk usage for a chain of materialized steps is then that of the largest step, not the sum.
    """
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for repeated scans and unpersist it on exit. Lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
