"""Read and write web pages as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame, which allows random access by offset. Small frames compress poorly on their
own, so a shared dictionary supplies their common headers and markup. It is trained on a sample of the records and
stored in a skippable frame at the start of each archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.dataflow import hash_fraction, salted_lookup, text_or_empty
from cupel.llm.warc_format import (
    dictionary_frame,
    format_record,
    parse_record,
    read_frames,
    skippable_header,
)
from cupel.storage.scratch import materialize, scratch_space

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maximum total size of the complete records used to train the dictionary.
SAMPLE_BYTES = 2**25

# Upper bound on the size of a response record, excluding its URL and payload.
_HEADER_BYTES = 512

_RECORD_SCHEMA = """
    archive string, offset long, stored_bytes long, record_type string, record_id string, refers_to_record string,
    page_id long, url string, payload binary
"""
_BATCH_BYTES = 2**22
_PAGES_PER_CHUNK = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    dictionary_bytes: int = 110 * 2**10,
    archive_bytes: int = 2**24,
    level: int = 3,
) -> None:
    """Write one record per (page_id, url, html) row to archives of about `archive_bytes` in a new `folder`.

    The payload is the full html encoded as UTF-8, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest page_id is stored as a response record and the rest
    as revisit records. Ties are broken by the largest url, and exact duplicates of that row are also stored as
    responses. A null page_id sorts lowest and is omitted from the record, a null url is written as about:blank, and
    spaces and control characters in a url are percent-encoded. Other columns are ignored. The archives are committed
    together once all are complete.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = F.struct(
        F.col("page_id").cast("long").alias("id"),
        F.col("url").cast("string").alias("url"),
    )
    df = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    df = df.withColumn(
        "digest",
        F.when(
            F.length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
        ),
    )

    with scratch_space(pages.sparkSession, "payload-digests") as scratch:
        # Percent-encoding can triple the length of a URL.
        n_bytes = F.length("payload").cast("long") + 3 * F.coalesce(
            F.octet_length("page.url"), F.lit(0)
        )
        sized_df = df.withColumn("n_bytes", n_bytes + _HEADER_BYTES)
        digests = scratch.materialize(sized_df.drop("payload"))
        sample = _sample_pages(sized_df, digests).toArrow().to_pylist()
        dictionary = _train_dictionary(
            [_build_page_record(date, **row) for row in sample],
            date,
            dictionary_bytes,
            level,
        )

        candidates = digests.drop("n_bytes").dropna(subset="digest")
        originals = candidates.groupBy("digest").agg(F.max("page").alias("original"))
        revisits = (
            salted_lookup(candidates, originals, "digest", F.col("page"))
            .where("page != original")
            .distinct()
        )
        # Materialize the revisits so Spark knows their size and only shuffles the payloads if the revisits are too
        # large to broadcast.
        records = df.join(
            scratch.materialize(revisits), ["page", "digest"], "left"
        ).drop("digest")
        archives = records.mapInArrow(
            partial(_build_archives, date, dictionary, level, archive_bytes),
            "content binary",
        )
        # The text writer preserves each row's raw bytes and commits its files safely on any file system.
        writer = archives.select(F.col("content").cast("string")).write
        writer.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
            folder
        )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the archives in `folder`. Each archive is read by a single task.

    Returns each record's location (archive, offset, stored_bytes), record_type, record_id, refers_to_record, page_id,
    url and payload. The payload is empty for revisit records.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(partial(_records, arrow_schema), _RECORD_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the output of `read_records` with the payload replaced by payload_bytes and payload_digest (hex SHA-1).

    Both are computed from the stored payload. A revisit record inherits them from the response it references, and
    `refers_to` holds that response's page_id.
    """
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    records = materialize(
        read_records(spark, folder).withColumns(payload_stats).drop("payload"),
        "warc-index",
    )
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_stats,
    )
    revisits = records.where("record_type = 'revisit'").drop(*payload_stats)
    resolved = salted_lookup(
        revisits,
        responses.distinct(),
        "refers_to_record",
        F.struct("archive", "offset"),
    )
    return records.where("record_type = 'response'").unionByName(
        resolved, allowMissingColumns=True
    )


def _record_id(*id_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(id_parts))}>"


def _target_uri(page: dict) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )


def _labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_page_record(
    date: str, page: dict, payload: bytes, original: dict | None = None
) -> bytes:
    digest = _labelled_digest(payload)
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original in (None, page):
        return format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, date, digest),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_head)


def _build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(_labelled_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        headers, b"software: cupel\r\nformat: WARC File Format 1.1\r\n"
    )


def _sample_pages(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Sample whole pages by hash, up to SAMPLE_BYTES in total. `sizes` holds n_bytes for every row of `df`."""
    within_limit = F.col("n_bytes") <= SAMPLE_BYTES
    total_bytes = sizes.where(within_limit).agg(F.sum("n_bytes")).first()[0] or 0
    page_hash = hash_fraction("page", "payload")
    sampled = df.where(within_limit & (page_hash * total_bytes < SAMPLE_BYTES))
    cum_bytes = F.sum("n_bytes").over(
        Window.orderBy(page_hash).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    )
    return (
        sampled.withColumn("so_far", cum_bytes)
        .where(F.col("so_far") <= SAMPLE_BYTES)
        .select("page", "payload")
    )


def _train_dictionary(
    records: list[bytes], date: str, n_bytes: int, level: int
) -> bytes:
    # Training fails with too few samples, so pad the input with empty-page records.
    empty_records = [
        _build_page_record(date, {"id": page_id, "url": None}, b"")
        for page_id in range(16)
    ]
    return zstandard.train_dictionary(
        n_bytes, records + empty_records, k=256, d=8, level=level
    ).as_bytes()


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_CHUNK):
            yield from batch[start : start + _PAGES_PER_CHUNK].to_pylist()


def _build_archives(
    date: str,
    dictionary: bytes,
    level: int,
    archive_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    records = (_build_page_record(date, **row) for row in _iter_pages(batches))
    for first in records:
        archive = bytearray(
            dictionary_frame(dictionary)
            + compress(_build_warcinfo_record(date, first))
            + compress(first)
        )
        while len(archive) < archive_bytes and (record := next(records, None)):
            archive += compress(record)
        # Wrap the newline appended by the text writer in a trailing skippable frame.
        archive += skippable_header(1)
        yield pa.record_batch({"content": pa.array([archive], pa.binary())})


def _records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for path, content in (row for batch in batches for row in zip(*batch.columns)):
        for offset, stored_bytes, record in read_frames(
            memoryview(content.as_buffer())
        ):
            headers, block = parse_record(record)
            if headers["warc-type"] not in ("response", "revisit"):
                continue
            page_id = (
                int(headers["warc-page-id"]) if "warc-page-id" in headers else None
            )
            record_fields = (
                headers["warc-type"],
                headers["warc-record-id"],
                headers.get("warc-refers-to"),
            )
            page_fields = (
                page_id,
                headers.get("warc-target-uri"),
                block.partition(b"\r\n\r\n")[2],
            )
            buffer.append(
                (path.as_py(), offset, stored_bytes, *record_fields, *page_fields)
            )
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch([*zip(*buffer)], schema=schema)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch([*zip(*buffer)], schema=schema)
