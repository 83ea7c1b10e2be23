"""Read and write WARC archives as a DataFrame of chunks, so no task has to buffer a whole record.

A record consists of the rows with the same `record_id`, ordered by `chunk_no`. The writer streams
these rows into gzip members, and the reader streams them back with a running payload digest.
Archives can be stored on any file system supported by both Spark and PyArrow.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    lit,
    lpad,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    substring,
    translate,
    when,
)

from foldsmith import storage
from foldsmith.functions.arrays import Batches, arrow_schema, chunk_by_size
from foldsmith.llm.frames import (
    KEY,
    SIZE,
    group_size,
    skew_aware_join,
    split_batches,
    with_row_key,
)
from foldsmith.llm.warc_format import (
    PAYLOAD_DIGEST,
    CorruptArchiveError,
    read_records,
    write_record,
)

CHUNK_BYTES = 1 << 16

_PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_READ_SCHEMA = (
    "archive string, record_id string, record_no long, chunk_no long, is_last boolean, "
    "headers map<string, string>, http_head binary, chunk binary, n_bytes long, digest string"
)
_BUFFER_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 512


def pages_to_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each `(page_id, url, html)` row to a record's ordered chunks for `write_archives`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes
    a response record, and the others become revisit records that reference it and have no payload.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and line breaks in
    URLs are percent-encoded. Null ids sort last. Rows with the same id are treated as separate
    pages, so one copy of a duplicate row is the response. Other columns are ignored, and empty
    input produces no records.
    """
    payloads = with_row_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).selectExpr(KEY, "page_id", "url", "cast(coalesce(html, '') as binary) as payload")
    payloads = payloads.withColumns(
        {"sha1": sha1("payload"), "size": octet_length("payload")}
    )
    duplicates = (
        payloads.filter(col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min(KEY).alias("first"), group_size())
        .filter(col(SIZE) > 1)
    )
    records = skew_aware_join(payloads, storage.store(duplicates), ["sha1"], "left")
    is_revisit = coalesce(col("first") != col(KEY), lit(False))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        _PAGE_ID: col("page_id").cast("string"),
        PAYLOAD_DIGEST: concat(lit("sha1:"), _base32("sha1")),
        "WARC-Refers-To": when(is_revisit, _record_id("first")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    records = records.withColumn("record_id", _record_id(KEY)).select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(_HTTP_HEAD), "size", lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        when(is_revisit, 0).otherwise(col("size")).cast("long").alias("payload_bytes"),
        "payload",
    )
    chunk_nos = expr(f"sequence(0, greatest(payload_bytes - 1, 0) div {chunk_bytes})")
    chunk_sql = f"substring(payload, chunk_no * {chunk_bytes} + 1, least(payload_bytes, {chunk_bytes}))"
    chunks = records.withColumn("chunk_no", explode(chunk_nos)).withColumn(
        "chunk", expr(chunk_sql)
    )
    return chunks.drop("payload")


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, level: int = 1
) -> int:
    """Write one `.warc.gz` file per task to a new or empty folder and return the record count.

    Rows are `(record_id, chunk_no, chunk)`, and each record's first row also has its `headers`,
    `http_head` and `payload_bytes`. Set `in_order` to skip the shuffle and sort when each record's
    rows are already contiguous and ordered. Files get their final name only once complete, and a
    retried task writes the same name, so losing an executor does not duplicate records.
    """
    spark = chunks.sparkSession
    if storage.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    uri = storage.make_folder(spark, folder)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in split_batches(batches, "chunk")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task, (fs, path) = TaskContext.get(), _resolve_filesystem(uri)
        filename = f"part-{task.partitionId():05d}.warc.gz"
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}-{filename}"
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as sink:
            n_records = _write_rows(sink, chain([first_row], rows), level)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"n_records": [n_records]})

    df = chunks.select("record_id", "headers", "http_head", "payload_bytes", "chunk")
    return (
        df.mapInArrow(write_partition, "n_records long")
        .agg(F.sum("n_records"))
        .first()[0]
        or 0
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files in a folder, one row per chunk.

    Each row has `archive`, `record_id`, `record_no` and `chunk_no`, the record's `headers` (keyed
    by lowercase name) and `http_head`, the `chunk`, and the payload's running `n_bytes` and Base32
    SHA-1 `digest`. When `is_last` is true, these two cover the whole payload. A corrupt file raises
    an error.
    """
    schema = arrow_schema(_READ_SCHEMA)

    def read_file(uri: str) -> Iterator[tuple]:
        fs, path = _resolve_filesystem(uri)
        with fs.open_input_stream(path) as stream:
            try:
                for chunk in read_records(
                    io.BufferedReader(stream, _BUFFER_BYTES), chunk_bytes
                ):
                    yield uri, chunk.headers.get("warc-record-id"), *chunk
            except CorruptArchiveError as exc:
                raise CorruptArchiveError(f"{uri}: {exc}") from None

    def read_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for uri in batch[0].to_pylist()
            for row in read_file(uri)
        )
        chunk_col = schema.get_field_index("chunk")
        for batch_rows in chunk_by_size(
            rows, lambda row: len(row[chunk_col]) + _ROW_OVERHEAD_BYTES, _BUFFER_BYTES
        ):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path").mapInArrow(read_partition, _READ_SCHEMA)


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the output of `read_archives`.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`
    and `is_intact`. A revisit's size and digest come from the response it references, and are null
    if that response is missing. `is_intact` is true when the digest matches the declared one.
    """
    records = chunks.filter("is_last").selectExpr(
        "record_id",
        f"try_cast(headers['{_PAGE_ID.lower()}'] as long) as page_id",
        "n_bytes as payload_bytes",
        "digest as payload_digest",
        "headers['warc-type'] as record_type",
        "headers['warc-refers-to'] as response_id",
        "headers['warc-target-uri'] as url",
        f"headers['{PAYLOAD_DIGEST.lower()}'] as declared",
    )
    records = storage.store(records)
    responses = records.filter("record_type = 'response'")
    payload_cols = ["payload_bytes", "payload_digest"]
    targets = responses.selectExpr(
        "record_id as response_id", "page_id as refers_to", *payload_cols
    )
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    revisit_counts = revisits.groupBy("response_id").agg(group_size())
    referenced = storage.store(
        revisit_counts.join(targets.hint("merge"), "response_id", "left")
    )
    return (
        skew_aware_join(revisits, referenced, ["response_id"], "left", "record_id")
        .unionByName(responses, allowMissingColumns=True)
        .withColumn(
            "is_intact", expr("upper(declared) = concat('SHA1:', payload_digest)")
        )
        .select(
            "page_id", *payload_cols, "record_type", "refers_to", "url", "is_intact"
        )
    )


def _write_rows(sink: BinaryIO, rows: Iterator[dict], level: int) -> int:
    n_records = 0
    for _, record_rows in groupby(rows, itemgetter("record_id")):
        first_row = next(record_rows)
        chunks = (row["chunk"] or b"" for row in chain([first_row], record_rows))
        headers = {
            k: v for k, v in first_row["headers"] if k.lower() != "content-length"
        }
        write_record(
            sink,
            headers,
            first_row["http_head"] or b"",
            first_row["payload_bytes"],
            chunks,
            level,
        )
        n_records += 1
    return n_records


def _record_id(key_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = md5(concat_ws(":", key_col, "sha1"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(hex_col: str) -> Column:
    """Convert a 160-bit hex string to RFC 4648 Base32, 40 bits at a time."""
    groups = (conv(substring(hex_col, start, 10), 16, 32) for start in (1, 11, 21, 31))
    digits = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, '/:@')}"
    )
