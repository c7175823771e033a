"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    A plain path is local to the driver; a URI can point to any storage that Spark supports. The content is shipped
    with the job, so executors do not need their own copy.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
