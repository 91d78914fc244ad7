"""Write web pages to WARC files with payload deduplication, and extract pages from WARC records."""

import re
import uuid
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.files import HadoopFileSystem
from bannerlake.llm.batches import Batches, rebatch_by_size
from bannerlake.llm.warc_records import encode_record, resolve_uri
from bannerlake.operators.joins import LookupTable
from bannerlake.workspace import checkpoint

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_BATCH_BYTES = 4 << 20


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase Base32, as used in WARC headers."""
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _make_record_id(page_id: int | None, digest: str, captured: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured}/{page_id}/{digest}').urn}>"


def _encode_page_record(page: dict, captured: str, compress: bool) -> bytes:
    """Encode a page as a response record, or as a revisit record with the same HTTP header and no body."""
    is_revisit = page["refers_to"] is not None
    url = re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: quote(match[0]),
        page["url"] or _PLACEHOLDER_URL,
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["digest"], captured),
        "WARC-Date": captured,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(
            page["refers_to"], page["digest"], captured
        )
        fields["Refers-To-Page-ID"] = page["refers_to"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return encode_record(fields, http_header.encode() + (page["body"] or b""), compress)


def _write_archive(
    folder: str, captured: str, compress: bool, batches: Batches
) -> Batches:
    """Write a partition to a hidden temporary file, then rename it so that task retries are idempotent."""
    pages = (
        page
        for batch in rebatch_by_size(batches, "body", _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task_context = TaskContext.get()
    filename = f"part-{task_context.partitionId():05d}.warc{'.gz' if compress else ''}"
    fs, path = resolve_uri(folder)
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in chain([first_page], pages):
            file.write(_encode_page_record(page, captured, compress))
            record_count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [record_count]})


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured: datetime | None = None,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to a new `folder`, one record each, and return the files written.

    Each non-empty partition produces one file, reported as its `path` and number of `records`. Among pages with
    identical HTML of at least `min_revisit_bytes`, the one with the largest id is written as a response record
    and the others as revisit records referring to it. `captured` sets the record timestamp and defaults to now.

    Null HTML is treated as empty. Missing URLs become `about:invalid`, and spaces and control characters in URLs
    are percent-encoded. Null ids sort lowest, and duplicate rows produce identical records. Other columns are
    ignored. Empty input produces an empty folder.
    """
    fs = HadoopFileSystem(pages.sparkSession)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists.")
    fs.make_folder(folder)

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    ).withColumns(
        {"size": F.length("payload"), "digest": payload_digest(F.col("payload"))}
    )
    pages_by_digest = hashed_pages.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = pages_by_digest.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("pages")
    ).filter("pages > 1")
    refers_to = F.nullif("response_id", "page_id")
    records = (
        LookupTable(duplicates.drop("pages"), "digest")
        .attach(hashed_pages, "left")
        .withColumns(
            {
                "refers_to": refers_to,
                "body": F.when(refers_to.isNull(), F.col("payload")),
            }
        )
        .drop("payload", "response_id")
    )
    warc_date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(_write_archive, fs.qualified(folder), warc_date, compress)
    return checkpoint(records.mapInArrow(write_partition, "path string, records long"))


def extract_archived_pages(records: DataFrame) -> DataFrame:
    """Extract pages from the response and revisit records returned by `read_warc`.

    Each row has `page_id`, `url`, `record_type`, `payload` (null for revisits), the `payload_bytes` and
    `payload_digest` of the full payload, and `refers_to` (the page a revisit references). Size and digest are
    computed from the payload for responses and read from the headers, unverified, for revisits. Ids are null
    for archives not written by `write_warc`.
    """

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name))

    is_response = get_field("warc-type") == "response"
    declared_bytes = F.regexp_extract(
        "http_head", r"(?im)^content-length: *(\d+)", 1
    ).try_cast("long")
    declared_digest = F.substring_index(get_field("warc-payload-digest"), ":", -1)
    return records.filter(get_field("warc-type").isin("response", "revisit")).select(
        get_field("page-id").try_cast("long").alias("page_id"),
        get_field("warc-target-uri").alias("url"),
        get_field("warc-type").alias("record_type"),
        F.when(is_response, F.col("payload")).alias("payload"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, payload_digest(F.col("payload")))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        get_field("refers-to-page-id").try_cast("long").alias("refers_to"),
    )
