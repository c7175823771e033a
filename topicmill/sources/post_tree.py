"""Read and write a directory tree with one UTF-8 text file per post.

Spark's built-in file sources skip empty and hidden files, and list every file before the job starts.
This module lists and reads the tree on the executors, so no file is skipped and a listing can be
filtered to new files before any are opened.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from topicmill.operators.frames import repartition_for_expansion
from topicmill.sources import listing
from topicmill.sources.files import Folder


def write_tree(files_df: DataFrame, root: str) -> int:
    """Write each ``raw_text`` to its ``file_path`` under ``root`` and return the number of files.

    Task retries are idempotent: they write the same bytes to the same paths.
    """
    uri = _to_arrow_uri(files_df.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [
                posixpath.join(base_path, _validate_relative_path(path))
                for path in batch["file_path"].to_pylist()
            ]
            for directory in {posixpath.dirname(path) for path in paths}:
                fs.create_dir(directory)
            for path, text in zip(paths, batch["raw_text"]):
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(text.as_buffer())
            yield pa.record_batch({"files": [len(paths)]})

    fs, base_path = FileSystem.from_uri(uri)
    fs.create_dir(base_path)
    file_counts_df = files_df.select("file_path", "raw_text").mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts_df.selectExpr("coalesce(sum(files), 0)").first()[0]


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Return every ``file_path`` relative to ``root``, with its ``modified_at`` if the listing provides it."""
    return listing.list_files(spark, listing.get_store(_to_arrow_uri(spark, root)))


def read_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Read the listed files into the ``post_files`` schema. Invalid UTF-8 bytes are replaced with U+FFFD."""
    uri = _to_arrow_uri(listing_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)

        def read_file(file_path: str, micros: int | None) -> dict:
            path = posixpath.join(base_path, file_path)
            micros = (
                (fs.get_file_info(path).mtime_ns or 0) // 1000
                if micros is None
                else micros
            )
            with fs.open_input_file(path) as file:
                return {
                    "file_path": file_path,
                    "micros": micros,
                    "raw_text": file.read().decode(errors="replace"),
                }

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [read_file(**entry) for entry in batch.to_pylist()]
            )

    repartitioned_df = repartition_for_expansion(
        listing_df.selectExpr("file_path", "unix_micros(modified_at) AS micros"),
        "file_path",
    )
    files_df = repartitioned_df.mapInArrow(
        read_partition, "file_path string, micros bigint, raw_text string"
    )
    folder_expr = "regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder"
    return files_df.selectExpr(
        "file_path", folder_expr, "timestamp_micros(micros) AS modified_at", "raw_text"
    )


def _to_arrow_uri(spark: SparkSession, location: str) -> str:
    return re.sub("^s3a:", "s3:", Folder(spark, location).uri())


def _validate_relative_path(path: str) -> str:
    if {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} is not a plain relative file path")
    return path
