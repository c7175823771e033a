"""Recursive file listing on the executors, including skewed trees where one directory holds most of the files.

The unit of work is a range of names in a directory. If the store supports sorted listing from any offset, a task
lists a bounded number of entries from its range and splits the remainder by name prefix for other tasks to process.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from importlib import import_module
from importlib.util import find_spec
from itertools import accumulate, batched, pairwise
from typing import Any, ClassVar, Protocol
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.frames import repartition_for_expansion
from topicmill.sources.workspace import materialize_with_metrics

LIST_PAGE_SIZE = 1000

# On an ordered store, the remainder of a range is split after this many entries.
MAX_ENTRIES_PER_RANGE = 50_000

# Maximum number of split points per prefix length.
FAN_OUT = 32

# (name, modification time in microseconds if the listing provides it). Directory names end in a slash.
Entry = tuple[str, int | None]

# File rows hold a path and modification time. Pending ranges hold a directory path and the name bounds (after, upto].
_LISTING_SCHEMA = "path string, micros bigint, after string, upto string"
_LISTING_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "micros": pa.int64(),
        "after": pa.string(),
        "upto": pa.string(),
    }
)


class Store(Protocol):
    """The root of a directory tree. Directory paths are relative and end in a slash; the root is the empty path."""

    is_ordered: ClassVar[bool]

    def entries(self, directory: str, after: str) -> Iterator[Entry]:
        """List a directory. Ordered stores start after the given name; others are only asked for full listings."""


@dataclass(frozen=True)
class MountedStore:
    """Streams names from a mounted file system. Fetching an mtime costs an extra call, so the read task does it."""

    root: str
    is_ordered: ClassVar[bool] = False

    def entries(self, directory: str, after: str) -> Iterator[Entry]:
        with os.scandir(posixpath.join(self.root, directory)) as dir_entries:
            for entry in dir_entries:
                if entry.is_dir() or entry.is_file():
                    yield entry.name + "/" * entry.is_dir(), None


@dataclass(frozen=True)
class ObjectStore:
    """A store supporting S3's paginated ``ListObjectsV2``. ``connect`` creates a boto3-style client inside a task."""

    bucket: str
    prefix: str
    connect: Callable[[], Any]
    is_ordered: ClassVar[bool] = True

    def entries(self, directory: str, after: str) -> Iterator[Entry]:
        client = self.connect()
        prefix = self.prefix + directory
        request = {
            "Bucket": self.bucket,
            "Prefix": prefix,
            "Delimiter": "/",
            "MaxKeys": LIST_PAGE_SIZE,
        }
        cursor = {"StartAfter": prefix + after} if after else {}
        while True:
            page = client.list_objects_v2(**request, **cursor)
            files = (
                (item["Key"], item["LastModified"]) for item in page.get("Contents", ())
            )
            yield from _parse_page_entries(
                files,
                (item["Prefix"] for item in page.get("CommonPrefixes", ())),
                prefix,
                after,
            )
            if not page["IsTruncated"]:
                return
            cursor = {"ContinuationToken": page["NextContinuationToken"]}


@dataclass(frozen=True)
class GoogleStore:
    """A Google Cloud Storage bucket. ``connect`` creates a ``google.cloud.storage.Client`` inside a task."""

    bucket: str
    prefix: str
    connect: Callable[[], Any]
    is_ordered: ClassVar[bool] = True

    def entries(self, directory: str, after: str) -> Iterator[Entry]:
        prefix = self.prefix + directory
        request = {
            "prefix": prefix,
            "delimiter": "/",
            "start_offset": prefix + after,
            "page_size": LIST_PAGE_SIZE,
        }
        for page in self.connect().list_blobs(self.bucket, **request).pages:
            yield from _parse_page_entries(
                ((blob.name, blob.updated) for blob in page),
                page.prefixes,
                prefix,
                after,
            )


@dataclass(frozen=True)
class AzureStore:
    """An Azure Storage container, paginated sequentially. ``connect`` creates its ``ContainerClient``."""

    prefix: str
    connect: Callable[[], Any]
    is_ordered: ClassVar[bool] = False

    def entries(self, directory: str, after: str) -> Iterator[Entry]:
        prefix = self.prefix + directory
        blobs = self.connect().walk_blobs(
            name_starts_with=prefix, delimiter="/", results_per_page=LIST_PAGE_SIZE
        )
        for page in map(list, blobs.by_page()):
            files = (
                (item.name, item.last_modified)
                for item in page
                if not item.name.endswith("/")
            )
            yield from _parse_page_entries(
                files,
                (item.name for item in page if item.name.endswith("/")),
                prefix,
                after,
            )


@dataclass(frozen=True)
class ArrowStore:
    """Fallback for other PyArrow file systems. Lists a directory in one call; HDFS already caps directory size."""

    uri: str
    is_ordered: ClassVar[bool] = False

    def entries(self, directory: str, after: str) -> Iterator[Entry]:
        fs, base_path = FileSystem.from_uri(self.uri)
        for entry in fs.get_file_info(
            FileSelector(posixpath.join(base_path, directory))
        ):
            if entry.type in (FileType.File, FileType.Directory):
                yield entry.base_name + "/" * (not entry.is_file), (
                    entry.mtime_ns or 0
                ) // 1000


def get_store(uri: str) -> Store:
    """Return the store for a URI. S3, GCS and Azure use paginated listing if their Python clients are installed."""
    scheme, bucket, path = urlsplit(uri)[:3]
    prefix = posixpath.join(unquote(path).strip("/"), "")
    if scheme == "file":
        return MountedStore(unquote(path))
    if scheme == "s3" and _is_installed("boto3"):
        return ObjectStore(bucket, prefix, lambda: import_module("boto3").client("s3"))
    if scheme == "gs" and _is_installed("google.cloud.storage"):
        return GoogleStore(
            bucket, prefix, lambda: import_module("google.cloud.storage").Client()
        )
    if (
        scheme in ("abfs", "abfss")
        and _is_installed("azure.storage.blob")
        and _is_installed("azure.identity")
    ):
        return AzureStore(
            prefix, lambda: _create_azure_container_client(*bucket.split("@"))
        )
    return ArrowStore(uri)


def list_files(spark: SparkSession, store: Store) -> DataFrame:
    """Return the ``file_path`` of every file, with its ``modified_at`` if the listing provides it."""

    def list_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for name_range in batch.to_pylist()
            for row in list_range(store, **name_range)
        )
        for page in batched(rows, LIST_PAGE_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(page, _LISTING_ARROW_TYPE))

    file_dfs = []
    ranges_df = spark.sql("SELECT '' AS path, '' AS after, string(NULL) AS upto")
    while True:
        listing_df = repartition_for_expansion(ranges_df, "path", "after").mapInArrow(
            list_ranges, _LISTING_SCHEMA
        )
        entries_df, metrics = materialize_with_metrics(
            listing_df, ranges=F.count("after")
        )
        file_dfs.append(
            entries_df.filter("after IS NULL").selectExpr(
                "path", "timestamp_micros(micros)"
            )
        )
        if not metrics["ranges"]:
            return reduce(DataFrame.union, file_dfs).toDF("file_path", "modified_at")
        ranges_df = entries_df.filter("after IS NOT NULL").drop("micros")


def list_range(
    store: Store, path: str, after: str, upto: str | None
) -> Iterator[tuple]:
    """Yield the files in a range, a new range per subdirectory, and subranges for any unlisted remainder."""
    first_name, alphabet = None, set()
    for entry_count, (name, mtime_micros) in enumerate(store.entries(path, after), 1):
        if upto is not None and name > upto:
            return
        yield path + name, mtime_micros, "" if name.endswith("/") else None, None
        if store.is_ordered:
            first_name = first_name or name
            alphabet.update(name.rstrip("/"))
            if entry_count == MAX_ENTRIES_PER_RANGE:
                split_points = (
                    prefix
                    for prefix in _get_split_prefixes(first_name, name, alphabet)
                    if upto is None or prefix < upto
                )
                yield from (
                    (path, None, *bounds)
                    for bounds in pairwise([name, *split_points, upto])
                )
                return


def _parse_page_entries(
    files: Iterable[tuple[str, datetime]],
    directories: Iterable[str],
    prefix: str,
    after: str,
) -> list[Entry]:
    """Convert a page of object keys to sorted entries, skipping the directory marker and names up to ``after``."""
    mtime_by_key = {
        key: round(mtime.timestamp() * 1e6) for key, mtime in files
    } | dict.fromkeys(directories)
    return [
        (key[len(prefix) :], mtime_by_key[key])
        for key in sorted(mtime_by_key)
        if key > prefix + after
    ]


def _is_installed(module_name: str) -> bool:
    return all(map(find_spec, accumulate(module_name.split("."), "{}.{}".format)))


def _create_azure_container_client(container: str, host: str) -> Any:
    account_url = f"https://{host.replace('.dfs.', '.blob.')}"
    identity = import_module("azure.identity")
    return import_module("azure.storage.blob").ContainerClient(
        account_url, container, identity.DefaultAzureCredential()
    )


def _get_split_prefixes(
    first_name: str, last_name: str, alphabet: set[str]
) -> list[str]:
    """Return split points after ``last_name``, at most one character longer than the listed names' common prefix."""
    sampled_chars = sorted(alphabet)[:: len(alphabet) // FAN_OUT + 1]
    prefix_lengths = range(len(os.path.commonprefix([first_name, last_name])) + 1)
    prefixes = {
        last_name.rstrip("/")[:length] + char
        for length in prefix_lengths
        for char in sampled_chars
    }
    return sorted(prefix for prefix in prefixes if prefix > last_name)
