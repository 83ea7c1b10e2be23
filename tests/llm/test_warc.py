"""Round-trip tests for chunked writing and reading of WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import tracemalloc
import zlib
from collections import defaultdict

import pytest

from foldsmith.llm import jobs
from foldsmith.llm.sql import load_corpus_sql
from foldsmith.llm.warc import (
    pages_to_chunks,
    build_page_index,
    read_archives,
    write_archives,
)
from foldsmith.llm.warc_format import CorruptArchiveError, read_records, write_record
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import prose, collect_sorted_rows

# Synthetic pages, including a URL and a body that mimic WARC headers.
PAGES = [
    (1, "http://example.org/a", "<p>é</p>"),
    (2, None, None),
    (3, "http://example.org/\r\nWARC-Type: forged", ""),
    (4, "http://example.org/long", prose(30_000, 0)),
    (5, "http://example.org/b", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (6, "http://example.org/c", "twice"),
    (6, "http://example.org/c", "twice"),
    (None, "http://example.org/d", "<p>é</p>"),
]
PAGE_SCHEMA = "page_id long, url string, html string"
# A synthetic record in the style of a third-party WARC writer.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nX-Note: folded\r\n over\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("in_order", [True, False])
def test_edge_case_pages_round_trip_with_running_digests(
    spark, tmp_path, in_order, either_route
):
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA).selectExpr(
        "*", "0 as payload", "0 as sha1"
    )
    archive_dir = str(tmp_path / "new folder")
    input_chunks = pages_to_chunks(pages, chunk_bytes=700)
    assert (
        write_archives(
            input_chunks if in_order else input_chunks.repartition(5),
            archive_dir,
            in_order,
        )
        == 8
    )
    chunks = read_archives(spark, archive_dir, chunk_bytes=1000)
    payloads = defaultdict(bytes)
    for row in collect_sorted_rows(chunks, "record_id", "chunk_no"):
        payloads[row["record_id"]] += row["chunk"]
        payload_prefix = payloads[row["record_id"]]
        assert len(row["chunk"]) <= 1000
        assert (row["n_bytes"], row["digest"]) == (
            len(payload_prefix),
            digest(payload_prefix),
        )
    assert {body.decode() for body in payloads.values()} == {
        html or "" for *_, html in PAGES
    }

    index = collect_sorted_rows(build_page_index(chunks), "page_id", "record_type")
    assert [row["refers_to"] for row in index] == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
        1,
    ]
    for row, (page_id, _, html) in zip(index, PAGES, strict=True):
        body = (html or "").encode()
        assert (
            list(row.values())[:3] == [page_id, len(body), digest(body)]
            and row["is_intact"]
        )
        assert (row["record_type"] == "response") == (row["refers_to"] is None)


def test_small_payloads_are_not_deduplicated_and_each_record_is_a_gzip_member(
    spark, tmp_path
):
    pages = spark.createDataFrame(PAGES, PAGE_SCHEMA)
    write_archives(pages_to_chunks(pages, min_revisit_bytes=6), str(tmp_path))
    members = []
    for remaining in (path.read_bytes() for path in tmp_path.iterdir()):
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == len(PAGES) and all(
        m.startswith(b"WARC/1.1\r\n") for m in members
    )
    assert sum(b"WARC-Type: revisit" in member for member in members) == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_to_chunks(pages), str(tmp_path))


def test_large_record_is_streamed_with_bounded_memory():
    archive = io.BytesIO()
    chunk = bytes(1 << 16)
    n_chunks = 1000
    tracemalloc.start()
    write_record(
        archive, {}, b"", len(chunk) * n_chunks, itertools.repeat(chunk, n_chunks), 1
    )
    archive.seek(0)
    sizes = [
        part.n_bytes
        for part in read_records(gzip.open(archive), len(chunk))
        if part.is_last
    ]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [len(chunk) * n_chunks] and peak < sizes[0] / 20


def test_reads_third_party_records(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC * 2)
    rows = collect_sorted_rows(read_archives(spark, str(tmp_path)), "record_no")
    assert [row["chunk"] for row in rows] == [b"hello"] * 2
    assert dict(rows[0]["headers"])["x-note"] == "folded over"


# The records are intentionally corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        THIRD_PARTY_WARC[:-7],
        THIRD_PARTY_WARC.replace(b": 5", b": 4"),
        THIRD_PARTY_WARC[1:],
    ],
)
def test_rejects_corrupt_records(damaged):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(damaged), 100))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(
            pages_to_chunks(spark.createDataFrame([], PAGE_SCHEMA)), str(tmp_path)
        )
        == 0
    )
    assert build_page_index(read_archives(spark, str(tmp_path))).collect() == []


def test_round_trip_job_matches_sql(spark, small_dir):
    expected = run_sql(small_dir, load_corpus_sql("archived_pages"))
    assert_same_rows(jobs.warc_round_trip(spark, small_dir).toArrow(), expected)
