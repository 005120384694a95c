"""Read and write pages as WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so it can be indexed by offset. Tasks stream archives through
Arrow's file systems (local, HDFS, S3, GCS) and keep one batch of records in memory at a time.
"""

import gzip
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from traitmill.llm.documents import ROW_OVERHEAD_BYTES, repartition_for_compute
from traitmill.operators.joins import lookup_join, materialize_with_stats
from traitmill.runtime import materialize_with_metrics
from traitmill.sources.files import matching_paths

_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
# The standard WARC profile for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:invalid"
_DEFAULT_TIMESTAMP = "1970-01-01T00:00:00Z"
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 2**14


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**23,
) -> None:
    """Write one record for each row `(page_id, url, html)` to `.warc.gz` files in a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id becomes the response record
    and the rest become revisit records. Null ids sort last, ties are broken by time and URL, and
    among exact duplicate rows only one becomes the response. A null URL is written as
    `about:invalid`, control characters in URLs are percent-encoded, and a missing timestamp
    defaults to the Unix epoch. Other columns are ignored.

    Task retries are idempotent: each page's archive and position depend only on the data, and a
    file is renamed to its final path only after it is fully written.
    """
    if matching_paths(pages.sparkSession, f"{folder}/*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    time = col(time_column) if time_column else lit(None)
    seconds = unix_seconds(time.cast("timestamp"))
    utc_timestamp = timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01'"))
    date = coalesce(
        regexp_replace(utc_timestamp.cast("string"), " (.*)", "T$1Z"),
        lit(_DEFAULT_TIMESTAMP),
    )
    rows = pages.select(
        col("page_id").cast("long"),
        date.alias("date"),
        coalesce(col("url").cast("string"), lit(_DEFAULT_URL)).alias("url"),
        sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    digests, metrics = materialize_with_metrics(
        rows.drop("payload"), size=F.sum(col("size") + ROW_OVERHEAD_BYTES)
    )
    capture_cols = ["page_id", "date", "url"]
    first_capture = F.min(struct(isnull("page_id"), *capture_cols))
    originals = digests.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    first_capture_cols = [
        first_capture[name].alias(f"first_{name}") for name in capture_cols
    ]
    originals = originals.agg(count("*").alias("n"), *first_capture_cols)
    rows = lookup_join(
        rows,
        materialize_with_stats(originals.filter("n > 1").drop("n")),
        ["digest"],
        "left",
    )

    is_first = " AND ".join(f"{name} <=> first_{name}" for name in capture_cols)
    n_archives = max(1, math.ceil((metrics["size"] or 0) / archive_bytes))
    rows = rows.withColumns(
        {
            "payload": expr(f"if(first_url IS NULL OR ({is_first}), payload, NULL)"),
            "archive": pmod(xxhash64(*capture_cols, "digest"), n_archives),
        }
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start : start + 256]
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        partition_pages = (
            page for batch_slice in slices for page in batch_slice.to_pylist()
        )
        for archive, archive_pages in groupby(
            partition_pages, lambda page: page["archive"]
        ):
            _write_file(
                f"{folder}/part-{archive:06d}.warc.gz",
                _serialize_records(archive_pages),
            )
            yield pa.record_batch({"archive": [archive]})

    sorted_rows = repartition_for_compute(rows, "archive").sortWithinPartitions(
        "archive", *capture_cols, "digest"
    )
    sorted_rows.mapInArrow(write_partition, "archive long").count()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record from a folder's `.warc.gz` files.

    `offset` and `length` locate the record in its `archive`. `payload_bytes` and `payload_digest`
    describe the full payload, even for a revisit, where `payload` is null and `refers_to` is the
    original page id. If `payloads` is false, `payload` is always null and is not transferred. The
    result is empty if there are no files. A truncated file or a digest mismatch fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        records = (record for path in paths for record in _read_file(path, payloads))
        for chunk in batched(records, 512):
            yield pa.RecordBatch.from_pylist(chunk, _RECORDS_SCHEMA)

    schema = from_arrow_schema(_RECORDS_SCHEMA)
    if not matching_paths(spark, folder):
        return spark.createDataFrame([], schema)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select("path").mapInArrow(read_partition, schema)


def restore_pages(records: DataFrame) -> DataFrame:
    """Return `(page_id, url, html)` for each record, resolving revisits to the original payload."""
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    referenced_responses = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    originals = materialize_with_stats(
        referenced_responses.select("payload_digest", "payload").distinct()
    )
    pages = responses.unionByName(
        lookup_join(revisits, originals, ["payload_digest"], "left")
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _write_file(path: str, records: Iterable[bytes]) -> None:
    filesystem, path = _resolve_filesystem(path)
    parent, _, name = path.rpartition("/")
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for record in records:
            file.write(gzip.compress(record, compresslevel=1, mtime=0))
    filesystem.move(temp_path, path)


def _serialize_records(pages: Iterable[dict]) -> Iterator[bytes]:
    """Yield a serialized WARC record for each page.

    Duplicate rows must be adjacent. If their payload is deduplicated, every row after the first
    becomes a revisit.
    """
    key_cols = "page_id", "date", "url", "digest"
    for capture_key, duplicates in groupby(
        pages, lambda page: tuple(page[name] for name in key_cols)
    ):
        for occurrence, page in enumerate(duplicates):
            is_revisit = page["first_url"] is not None and (
                occurrence > 0 or page["payload"] is None
            )
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": page["size"],
            }
            block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
                b"" if is_revisit else page["payload"]
            )
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": _record_id(*capture_key, occurrence),
                "WARC-Date": page["date"],
                "WARC-Target-URI": _escape_url(page["url"]),
                "WARC-Payload-Digest": f"sha256:{page['digest']}",
                "Page-ID": page["page_id"],
                "Content-Type": "application/http; msgtype=response",
                "Content-Length": len(block),
            }
            if is_revisit:
                original = page["first_page_id"], page["first_date"], page["first_url"]
                fields |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _record_id(*original, page["digest"], 0),
                    "WARC-Refers-To-Date": page["first_date"],
                    "WARC-Refers-To-Target-URI": _escape_url(page["first_url"]),
                    "Refers-To-Page-ID": page["first_page_id"],
                }
            yield _format_headers("WARC/1.1", fields) + block + _DOUBLE_CRLF


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _read_file(path: str, payloads: bool) -> Iterator[dict]:
    for offset, length, record in _iter_gzip_members(path):
        warc_header, _, body = record.partition(_DOUBLE_CRLF)
        fields = _parse_headers(warc_header)
        if len(body) != int(fields["content-length"]) + len(_DOUBLE_CRLF):
            raise ValueError(
                f"{path}: the gzip member at {offset} is not one whole record"
            )
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        http_header, _, payload = body[: -len(_DOUBLE_CRLF)].partition(_DOUBLE_CRLF)
        algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
        expected_digest = (
            digest.lower() if algorithm == "sha256" and len(digest) == 64 else None
        )
        if fields["warc-type"] == "revisit":
            payload = None
            size = _parse_headers(http_header).get("content-length")
            digest = expected_digest
        else:
            size = len(payload)
            digest = hashlib.sha256(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"{path}: the payload at {offset} does not match its digest"
            )
        url = fields["warc-target-uri"]
        int_fields = {
            "page_id": fields.get("page-id"),
            "refers_to": fields.get("refers-to-page-id"),
            "payload_bytes": size,
        }
        yield {
            name: None if value is None else int(value)
            for name, value in int_fields.items()
        } | {
            "archive": path,
            "offset": offset,
            "length": length,
            "record_type": fields["warc-type"],
            "url": None if url == _DEFAULT_URL else url,
            "captured_at": fields["warc-date"],
            "payload_digest": digest,
            "payload": payload if payloads else None,
        }


def _iter_gzip_members(path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    filesystem, resolved_path = _resolve_filesystem(path)
    with filesystem.open_input_stream(
        resolved_path, compression=None, buffer_size=2**20
    ) as file:
        offset, pending = 0, b""
        while pending := pending or file.read(_READ_BYTES):
            decompressor = zlib.decompressobj(wbits=31)
            parts, length = [decompressor.decompress(pending)], len(pending)
            while not decompressor.eof:
                if not (chunk := file.read(_READ_BYTES)):
                    raise ValueError(f"{path}: the record at {offset} is cut short")
                parts.append(decompressor.decompress(chunk))
                length += len(chunk)
            pending = decompressor.unused_data
            yield offset, length - len(pending), b"".join(parts)
            offset += length - len(pending)
