"""Read and write web pages as WARC 1.1 files, with an index for random access to records.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest. To read
records, the selected index rows are sorted by position and nearby byte ranges are coalesced into a single read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.llm.columns import text_bytes
from topicmill.llm.words import chunk_by_size, chunk_texts
from topicmill.operators.frames import repartition_for_expansion
from topicmill.operators.skew import Lookup, lookup_join, running, salted_join
from topicmill.sources.files import Folder
from topicmill.sources.workspace import materialize

FILE_BYTES = 1 << 30
COMPRESSION_LEVEL = 6

# One task reads all records in a file region. Reading through a gap of up to MAX_GAP_BYTES is cheaper than a new request.
REGION_BYTES = 4 << 20
MAX_GAP_BYTES = 64 << 10
# Approximate payload bytes that a task holds in memory at a time.
BATCH_BYTES = 8 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = (
    "page_id long, url string, digest string, payload_bytes long, record_type string, record_id string, "
    "original_id string, file string, offset long, length long"
)
RECORD_SCHEMA = "page_id long, target_uri string, record_type string, refers_to long, payload_digest string, payload binary"

RecordLocation = tuple[str, int, int]


def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to the new folder ``location`` and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response, and the others become revisits without a payload. Null ids sort lowest, and rows tied for the largest
    id are all responses. Null html is treated as empty, and a null or empty URL is archived as about:blank. Duplicate
    rows each get a record with a unique id, and pages are never split across records. Other columns are ignored.
    Empty input produces an empty index and no WARC files.

    Pages with the most common payloads are written without a shuffle, so their duplicates do not skew a single task.
    Each task attempt writes its own files, and the index references only those from successful attempts.
    """
    spark = pages.sparkSession
    url = F.make_valid_utf8("url").alias("url")
    payload = text_bytes("html").alias("payload")
    df = pages.select(F.col("page_id").cast("long"), url, payload)
    df = df.withColumn("content", F.sha2("payload", 256))
    df = df.withColumn(
        "record_id", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    records = lookup_join(
        _with_unique_record_ids(df), originals, ["content"], "left", popularity="copies"
    ).selectExpr(
        "page_id",
        "url",
        "record_id",
        "payload",
        "IF(page_id <=> original.page_id, NULL, original) AS original",
    )

    folder = Folder(spark, f"{location}/records").uri()
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _WarcWriter(folder, date, file_bytes)
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_texts(batch["payload"], BATCH_BYTES)
        ):
            yield pa.RecordBatch.from_pylist(
                [writer.add_page(**page) for page in chunk.to_pylist()], schema
            )
        writer.finish_file()

    records.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{location}/index")
    return read_index(spark, location)


def _with_unique_record_ids(df: DataFrame) -> DataFrame:
    """Assign a new ``record_id`` to each duplicate row after the first. Only rows sharing a page id are checked."""
    keyed = df.withColumn("page", F.array("page_id"))
    duplicate_ids = Lookup(
        keyed.groupBy("page").agg(F.expr("count(*) AS holders")).where("holders > 1"),
        ["page"],
        "holders",
    )
    if duplicate_ids.is_empty:
        return df
    flagged = duplicate_ids.join(keyed, "left")
    candidates = flagged.where("holders > 1").withColumns(
        {"nth": F.expr("1L"), "row": F.monotonically_increasing_id()}
    )
    numbered = running(materialize(candidates), ["record_id"], ["row"], sums=["nth"])
    rekeyed = numbered.withColumn(
        "record_id", F.expr("IF(nth = 1, record_id, md5(record_id || nth))")
    )
    return (
        flagged.where("holders IS NULL")
        .select(df.columns)
        .union(rekeyed.select(df.columns))
    )


def read_index(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{location}/index")


def read_records(location: str, index_df: DataFrame) -> DataFrame:
    """Read one record, with schema :data:`RECORD_SCHEMA`, for each archive index row in ``index_df``.

    A revisit gets the payload of the response it ``refers_to``, even if that response is not in ``index_df``. The
    job fails if a payload does not match its record's digest.
    """
    spark = index_df.sparkSession
    record_location = F.struct("file", "offset", "length")
    selected = index_df.select(
        "original_id", "payload_bytes", record_location.alias("record")
    )
    responses = read_index(spark, location).where("original_id IS NULL")
    sources = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min(record_location).alias("source")
    )
    requests = selected.where("original_id IS NULL").withColumn(
        "source", F.col("record")
    )
    requests = requests.unionByName(
        salted_join(selected.where("original_id IS NOT NULL"), sources, ["original_id"])
    )

    folder = Folder(spark, f"{location}/records").uri()
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(folder)
        for batch in batches:
            for chunk in chunk_by_size(batch["payload_bytes"].to_numpy(), BATCH_BYTES):
                records, sources = _to_record_locations(
                    batch["record"][chunk]
                ), _to_record_locations(batch["source"][chunk])
                parsed = {
                    loc: _parse_record(member)
                    for loc, member in _fetch_record_bytes(
                        fs, path, {*records, *sources}
                    )
                }
                rows = [
                    _build_record_row(parsed[record][0], parsed[source][1])
                    for record, source in zip(records, sources)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    regions = requests.withColumn(
        "region", F.expr(f"xxhash64(record.file, record.offset div {REGION_BYTES})")
    )
    return (
        repartition_for_expansion(regions, "region")
        .sortWithinPartitions("record")
        .mapInArrow(read_partition, RECORD_SCHEMA)
    )


def coalesce_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Sort a file's (offset, length) ranges and group nearby ones into reads of bounded size."""
    groups = []
    for offset, length in sorted(ranges):
        if (
            not groups
            or offset - sum(groups[-1][-1]) > MAX_GAP_BYTES
            or offset + length - groups[-1][0][0] > BATCH_BYTES
        ):
            groups.append([])
        groups[-1].append((offset, length))
    return groups


class _WarcWriter:
    """Writes a task's records to rolling WARC files. A file has the suffix ``.open`` until it is complete."""

    def __init__(self, folder: str, date: str, file_bytes: int):
        self._files, self._folder = _resolve_filesystem(folder)
        self._date, self._file_bytes = date, file_bytes
        self._stream = self._name = None

    def add_page(
        self,
        page_id: int | None,
        url: str | None,
        record_id: str,
        payload: bytes,
        original: dict | None,
    ) -> dict:
        """Write a page's record and return its index row."""
        digest = _payload_digest(payload)
        record_type = "revisit" if original else "response"
        fields = {
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http;msgtype=response",
        }
        if original:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _format_urn(original["record_id"]),
                "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
                "WARC-Refers-To-Date": self._date,
                "WARC-Refers-To-Page-ID": original["page_id"],
            }
        http_header = _format_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            },
        )
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self._start_file()
        offset = self._stream.tell()
        self._append(
            record_type,
            record_id,
            fields,
            http_header if original else http_header + payload,
        )
        return {
            "page_id": page_id,
            "url": url,
            "digest": digest,
            "payload_bytes": len(payload),
            "record_type": record_type,
            "record_id": _format_urn(record_id),
            "original_id": fields.get("WARC-Refers-To"),
            "file": self._name,
            "offset": offset,
            "length": self._stream.tell() - offset,
        }

    def finish_file(self) -> None:
        if self._stream is not None:
            self._stream.close()
            self._files.move(
                f"{self._folder}/{self._name}.open", f"{self._folder}/{self._name}"
            )

    def _start_file(self) -> None:
        self.finish_file()
        file_id = uuid.uuid4().hex
        self._name = f"pages-{TaskContext.get().partitionId():05}-{file_id}.warc.gz"
        self._files.create_dir(self._folder)
        self._stream = self._files.open_output_stream(
            f"{self._folder}/{self._name}.open", buffer_size=1 << 20
        )
        fields = {
            "WARC-Filename": self._name,
            "Content-Type": "application/warc-fields",
        }
        self._append(
            "warcinfo",
            file_id,
            fields,
            b"software: topicmill\r\nformat: WARC File Format 1.1\r\n",
        )

    def _append(
        self, record_type: str, record_id: str, fields: dict, block: bytes
    ) -> None:
        required_fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _format_urn(record_id),
            "WARC-Date": self._date,
        }
        record = (
            _format_header(
                "WARC/1.1", required_fields | fields | {"Content-Length": len(block)}
            )
            + block
            + b"\r\n\r\n"
        )
        self._stream.write(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_urn(record_id: str) -> str:
    return f"<{uuid.UUID(record_id, version=3).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode line breaks and other characters that are invalid in a header."""
    return quote(url or "about:blank", safe=punctuation)


def _to_record_locations(column: pa.Array) -> list[RecordLocation]:
    return [tuple(location.values()) for location in column.to_pylist()]


def _fetch_record_bytes(
    fs: FileSystem, folder: str, locations: set[RecordLocation]
) -> Iterator[tuple[RecordLocation, bytes]]:
    ranges_by_file = defaultdict(list)
    for name, offset, length in locations:
        ranges_by_file[name].append((offset, length))
    for name, ranges in ranges_by_file.items():
        with fs.open_input_file(f"{folder}/{name}") as file:
            for range_group in coalesce_ranges(ranges):
                start = range_group[0][0]
                data = file.read_at(sum(range_group[-1]) - start, start)
                for offset, length in range_group:
                    yield (name, offset, length), data[
                        offset - start : offset - start + length
                    ]


def _parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes]:
    """Decompress a record and return its WARC header fields and payload."""
    header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _build_record_row(fields: dict[str, str], payload: bytes) -> dict:
    digest = _payload_digest(payload)
    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    ids = {
        "page_id": fields.get("WARC-Page-ID"),
        "refers_to": fields.get("WARC-Refers-To-Page-ID"),
    }
    return {name: value and int(value) for name, value in ids.items()} | {
        "target_uri": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "payload": payload,
    }
