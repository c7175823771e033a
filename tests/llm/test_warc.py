import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    NO_AQE_OR_BROADCAST_CONF,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings
from topicmill.llm import queries, warc
from topicmill.llm.tables import PAGES
from topicmill.operators import skew
from topicmill.operators.frames import create_local_df

# Synthetic pages, including a header injection attempt and a payload that looks like a WARC record.
SHARED = f"<p>{generate_text(1, 50)}</p>"
NESTED = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
ROWS = [
    (1, "http://a.test/é b", SHARED),
    (7, "http://a.test/7", SHARED),
    (None, "http://a.test/none", SHARED),
    (2, None, None),
    (3, "", ""),
    *[(0, "http://a.test/\r\nWARC-Type: revisit", NESTED)] * 2,
    (-4, "http://a.test/long", generate_text(2, 60_000)),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def pages(spark, rows=ROWS):
    return with_conflicting_columns(create_local_df(spark, rows, PAGES.columns))


@pytest.mark.parametrize(
    "min_bytes, originals", [(0, {1: 7, None: 7, 2: 3}), (1, {1: 7, None: 7})]
)
def test_edge_case_pages_round_trip(spark, output, min_bytes, originals):
    index = warc.write_archive(pages(spark), output, min_bytes, file_bytes=1000)
    expected = [
        (
            n,
            "revisit" if n in originals else "response",
            originals.get(n),
            digest(html),
            (html or "").encode(),
        )
        for n, _, html in ROWS
    ]
    assert_same_rows(
        collect_rows(warc.read_records(output, index).drop("target_uri")), expected
    )
    assert_same_rows(
        collect_rows(index.select("url", "digest")),
        [(url, digest(html)) for _, url, html in ROWS],
    )
    for file in Path(output, "records").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo"
        )
    for row in index.collect():
        record = gzip.decompress(
            Path(output, "records", row.file).read_bytes()[row.offset :][: row.length]
        )
        header, _, block = record.partition(b"\r\n\r\n")
        assert (
            header.endswith(b"Content-Length: %d" % (len(block) - 4))
            and header.count(b"\r\nWARC-Type") == 1
        )
        assert (SHARED.encode() in block) == (row.page_id == 7)


def test_revisit_resolves_payload_and_digest_mismatch_raises(spark, output):
    index = warc.write_archive(pages(spark), output)
    (record,) = warc.read_records(output, index.filter("page_id = 1")).collect()
    assert (record.target_uri, record.payload) == (
        "http://a.test/%C3%A9%20b",
        SHARED.encode(),
    )
    corrupt_index = (
        index.filter("page_id = 1")
        .drop("original_id")
        .selectExpr("*", "string(NULL) AS original_id")
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        warc.read_records(output, corrupt_index).collect()


def test_coalesces_nearby_ranges_up_to_batch_size():
    far_offset = 2 * warc.MAX_GAP_BYTES
    large_length = warc.BATCH_BYTES
    ranges = [(far_offset, 10), (100, 50), (0, 60), (far_offset + 10, large_length)]
    assert warc.coalesce_ranges(ranges) == [
        [(0, 60), (100, 50)],
        [(far_offset, 10)],
        [(far_offset + 10, large_length)],
    ]


def test_empty_table_round_trips(spark, output):
    assert (
        warc.read_records(
            output, warc.write_archive(pages(spark, []), output)
        ).collect()
        == []
    )


def test_skewed_payload_is_spread_across_tasks(spark, output, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 500)
    rows = [
        (n, f"http://a.test/{n}", SHARED if n < 200 else f"<p>{n // 2}</p>")
        for n in range(400)
    ]
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        index = warc.write_archive(pages(spark, rows).repartition(8), output)
        actual = collect_rows(
            warc.read_records(output, index).select("page_id", "refers_to")
        )
    max_id_by_html = {html: n for n, _, html in rows}
    assert_same_rows(
        actual,
        [
            (n, None if max_id_by_html[html] == n else max_id_by_html[html])
            for n, _, html in rows
        ],
    )
    assert max(Counter(row.file for row in index.collect()).values()) < len(rows) / 4


def test_archived_pages_query_on_generated_data(generated):
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html))
        for page in generated.table("pages")
    ]
    assert_same_rows(
        [row[:3] for row in generated.run(queries.archived_pages)], expected
    )
    max_id_by_html = {
        html: page_id for page_id, _, html in sorted(generated.table("pages"))
    }
    originals = [
        (page.page_id, max_id_by_html[page.html]) for page in generated.table("pages")
    ]
    types = [
        (
            (page_id, "response", None)
            if page_id == original
            else (page_id, "revisit", original)
        )
        for page_id, original in originals
    ]
    assert_same_rows(
        [(row.page_id, *row[3:5]) for row in generated.run(queries.archived_pages)],
        types,
    )


def test_duplicate_rows_get_unique_record_ids(spark, output):
    rows = [
        (1, "http://a.test/", SHARED),
        (2, "http://a.test/", SHARED),
        (None, None, None),
    ] * 3
    index = warc.write_archive(pages(spark, rows), output)
    assert index.select("record_id").distinct().count() == len(rows)
    actual = collect_rows(
        warc.read_records(output, index).select("page_id", "refers_to")
    )
    assert_same_rows(actual, [(1, 2), (2, None), (None, None)] * 3)
