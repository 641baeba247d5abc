"""Read and write WARC 1.1 web archives, storing each payload once and its duplicates as revisit records.

Only metadata is shuffled by payload digest to find each payload's original. Archives go through Spark's built-in
writer, so they are committed only after all tasks succeed and can be written to any file system Spark supports.

A *capture* is a row of ``page_id``, ``url``, ``captured_at`` (ISO 8601 string), ``http_headers``, ``payload`` and
``payload_digest`` (``algorithm:value``). The payload is null when only its digest is known.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm.batches import BATCH_BYTES, slice_by_bytes
from meterlake.llm.corpus import (
    content_key,
    unique_column_name,
    has_unique_ids,
    null_to_empty,
    read_table,
)
from meterlake.operators.frames import Workspace, materialize
from meterlake.session import make_scratch_path
from meterlake.sources.files import change_suffix

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 32 * 2**20
CAPTURE_COLUMNS = (
    "page_id",
    "url",
    "captured_at",
    "http_headers",
    "payload",
    "payload_digest",
)
# Standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.string(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to captures timestamped ``captured_at`` (default: now).

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    timestamp = lit(_format_iso_timestamp(captured_at or datetime.now(UTC)))
    columns = (
        "page_id",
        "url",
        timestamp,
        format_string(template, F.length(payload)).cast("binary"),
        payload,
    )
    return pages.select(*columns, _sha256_label(payload)).toDF(*CAPTURE_COLUMNS)


def write_archives(
    captures: DataFrame,
    path: str,
    min_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write captures to ``.warc.gz`` files in a new directory, gzipping each record separately with new WARC headers.

    Payloads of at least ``min_bytes`` are deduplicated by digest: the capture with the lowest ``page_id`` becomes the
    response and the rest become revisits. Null IDs sort last, and ties go to the earliest capture. Duplicate rows are
    written once. A capture without a payload stays a revisit, even if its original is not in the input. A null URL is
    written as ``about:blank``, and invalid URL characters are percent-encoded. Files roll over after the record that
    reaches ``archive_bytes``, however large that record is. Empty input produces a directory with no archives.
    """
    captures = captures.select(*CAPTURE_COLUMNS)
    if has_unique_ids(captures, "page_id"):
        captures = captures.withColumn("key", col("page_id").cast("long"))
    else:
        captures = captures.withColumn(
            "key", content_key(*CAPTURE_COLUMNS)
        ).dropDuplicates(["key"])
    written_at = _format_iso_timestamp(datetime.now(UTC))
    run_id = uuid.uuid4()

    with Workspace() as workspace:
        size = F.length("payload").alias("size")
        metadata = workspace.store(
            captures.select(
                "key", "page_id", "url", "captured_at", "payload_digest", size
            )
        )
        original = F.min(when(isnotnull("size"), _capture_sort_key("key", "url")))
        originals = workspace.store(
            metadata.groupBy("payload_digest")
            .agg(original.alias("original"), count("*").alias("n"))
            .where("n > 1")
        )
        revisits = workspace.store(
            metadata.where(isnull("size") | (col("size") >= min_bytes))
            .join(originals, "payload_digest")
            .where("key != original.key")
            .select("key", "original")
        )
        records = captures.join(revisits, "key", "left")
        records = records.withColumn(
            "payload", when(isnull("original"), col("payload"))
        )
        archives = records.mapInArrow(
            lambda batches: _serialize_archives(
                batches, run_id, written_at, archive_bytes
            ),
            "content binary",
        )
        # The text writer emits raw bytes followed by the line separator, which supplies the archive's final zero byte.
        writer = archives.select(col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(path, compression="none", lineSep="\0")
    change_suffix(captures.sparkSession, path, ".txt", ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits from all ``.warc`` and ``.warc.gz`` files in a directory, skipping other records.

    Each row is a capture plus ``archive``, ``record_type``, ``record_id`` and ``refers_to_record``. Missing fields
    are null, except that a response's digest defaults to its payload's SHA-256. A corrupt archive fails the job.
    Each task holds one compressed archive in memory at a time, up to a limit of 2 GB.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    records = files.select("path", "content").mapInArrow(
        _parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    digest = coalesce("payload_digest", _sha256_label(col("payload")))
    return records.withColumns(
        {"page_id": col("page_id").try_cast("long"), "payload_digest": digest}
    )


def resolve_revisits(
    records: DataFrame, restored: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its original response by digest, setting ``refers_to`` to the original's ``page_id``.

    The ``restored`` columns are copied from the original. Both they and ``refers_to`` are null for unmatched revisits.
    If several responses share a digest, the original is chosen as in :func:`write_archives`.
    """
    original_col = unique_column_name(records, "original")
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    referenced = responses.join(
        revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
    )
    original = F.min(_capture_sort_key(struct(*restored).alias("values"))).alias(
        original_col
    )
    # Materialize so that Spark can split skewed join partitions when a payload has many revisits.
    resolved = revisits.join(
        materialize(referenced.groupBy("payload_digest").agg(original)),
        "payload_digest",
        "left",
    )
    updates = {name: col(original_col)["values"][name] for name in restored} | {
        "refers_to": col(original_col)["page_id"]
    }
    return responses.withColumn("refers_to", lit(None)).unionByName(
        resolved.withColumns(updates).drop(original_col)
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Rewrite the responses and revisits in ``source`` to ``target``, deduplicating payloads across all archives."""
    write_archives(read_archives(spark, source), target, min_bytes)


def _capture_sort_key(*extra_columns: Column | str) -> Column:
    return struct(
        isnull("page_id").alias("unnumbered"), "page_id", "captured_at", *extra_columns
    )


def _sha256_label(payload: Column) -> Column:
    return concat(lit("sha256:"), sha2(payload, 256))


def _format_iso_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def _serialize_archives(
    batches: Iterator[pa.RecordBatch],
    run_id: uuid.UUID,
    written_at: str,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per serialized archive, omitting its trailing zero byte."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["payload"])
    )
    records = (
        _serialize_capture(capture, run_id, written_at)
        for chunk in chunks
        for capture in chunk.to_pylist()
    )
    for first_record in records:
        info_fields = {
            "WARC-Date": written_at,
            "Content-Type": "application/warc-fields",
        }
        content = bytearray(
            _serialize_record(
                "warcinfo", uuid.uuid4(), info_fields, b"software: meterlake\r\n"
            )
            + first_record
        )
        while len(content) < archive_bytes and (record := next(records, None)):
            content += record
        # A gzip member ends with the high byte of its size, zero below 16 MiB. If nonzero, append an empty member.
        if content[-1]:
            content += gzip.compress(b"", mtime=0)
        yield pa.record_batch(
            {"content": pa.array([memoryview(content)[:-1]], pa.binary())}
        )


def _serialize_capture(capture: dict, run_id: uuid.UUID, written_at: str) -> bytes:
    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=string.punctuation)

    is_revisit = capture["payload"] is None
    fields = {
        "WARC-Date": capture["captured_at"] or written_at,
        "WARC-Target-URI": encode_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": capture["payload_digest"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": (
            "application/http; msgtype=response"
            if capture["http_headers"]
            else "application/octet-stream"
        ),
    }
    if original := capture["original"]:
        fields["WARC-Refers-To"] = f"<{uuid.uuid5(run_id, str(original['key'])).urn}>"
        fields["WARC-Refers-To-Target-URI"] = encode_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["captured_at"] or written_at
    block = (capture["http_headers"] or b"") + (capture["payload"] or b"")
    return _serialize_record(
        "revisit" if is_revisit else "response",
        uuid.uuid5(run_id, str(capture["key"])),
        fields,
        block,
    )


def _serialize_record(
    record_type: str, record_id: uuid.UUID, fields: Mapping[str, object], block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n",
        compresslevel=4,
        mtime=0,
    )


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for archive_path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for fields, block in _parse_records(archive_path, content.as_buffer()):
                if fields.get("warc-type") in ("response", "revisit"):
                    rows.append(_row(archive_path, fields, block))
                    buffered_bytes += len(block) + sum(map(len, fields.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_records(
    archive_path: str, content: pa.Buffer
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    stream = pa.BufferReader(content)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=stream, mode="rb")
        if archive_path.endswith(".gz")
        else stream
    )
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{archive_path} has {version[:40]!r} where a record should begin."
            )
        header = b"".join(
            iter(lambda: line if (line := stream.readline()).strip() else None, None)
        )
        # Unfold header continuation lines, which start with whitespace.
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        fields = {
            name.lower(): value.strip()
            for name, value in re.findall(r"([^:\n]+):(.*)", unfolded)
        }
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(f"{archive_path} has a record that is cut off.")
        yield fields, block


def _row(archive_path: str, fields: Mapping[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_offset = _HTTP_HEADERS_END_PATTERN.search(block).end() if is_http else 0
    return {
        "archive": archive_path,
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "page_id": fields.get("warc-page-id"),
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "http_headers": block[:payload_offset],
        "payload": (
            block[payload_offset:] if fields["warc-type"] == "response" else None
        ),
        "payload_digest": fields.get("warc-payload-digest"),
    }


def archived_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's record type, payload size and payload digest."""
    archive_dir = make_scratch_path(spark, "archives")
    write_archives(
        pages_to_captures(read_table(spark, input_dir, "pages")), archive_dir
    )
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "sha256": sha2("payload", 256),
    }
    records = read_archives(spark, archive_dir).withColumns(payload_stats)
    metadata = materialize(
        records.select(
            "page_id", "captured_at", "record_type", "payload_digest", *payload_stats
        )
    )
    return resolve_revisits(metadata, restored=list(payload_stats)).select(
        "page_id",
        "payload_bytes",
        col("sha256").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
