"""Read and write web archives (WARC, ISO 28500), and derive metadata and text records from responses.

Every step maps over records without a shuffle. I/O goes through Spark's text
data source, so files can be in any storage system, compressed, and of any size:
a task holds one batch of records in memory at a time, never a whole file.

Record DataFrames use the ``RECORD_COLUMNS`` schema. ``headers`` preserves all
header fields in order, including duplicates, and ``block`` holds the content.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, lower, regexp_extract_all, trim
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailflow.llm.markup import Page, parse_html

RECORD_COLUMNS = "headers string, block binary, error string"

_RECORD_END = "\r\n\r\n"
_VERSION = "WARC/1."
_BATCH_BYTES = 4 << 20
_MAX_PAYLOAD_BYTES = 256 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_CONTENT_LENGTH = re.compile(rb"\nContent-Length:[ \t]*([0-9]{1,18})\b", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)


class Record(NamedTuple):
    headers: str | None
    block: bytes | None
    error: str | None = None


def header(name: str) -> Column:
    """Extract the first value of a header field from each record, or null if it is missing."""
    return get(
        regexp_extract_all("headers", lit(rf"(?i)(?:^|\n)\Q{name}\E:[ \t]*([^\r\n]*)")),
        0,
    )


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one archive per partition to the new directory ``path``. Rows with null headers or block are skipped."""
    content = concat(
        lit(f"{_VERSION}1\r\n"),
        "headers",
        lit(_RECORD_END),
        col("block").cast("string"),
    )
    records.select(content.alias("record")).dropna().write.text(
        path, compression=compression, lineSep=_RECORD_END
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from compressed or uncompressed archives.

    Files are split on the record delimiter. A record whose block contains the
    delimiter is reassembled using its ``Content-Length``. Truncated or malformed
    records are returned with an ``error``, and reading continues. A record with an
    embedded delimiter also gets an error if it spans two input splits of an
    uncompressed file; compressed files are never split across tasks.
    """
    pieces = spark.read.text(path, lineSep=_RECORD_END + _VERSION)
    return _map_records(
        pieces.selectExpr("_metadata.file_path", "binary(value)"), _parse_records
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Convert each ``response`` to a ``metadata`` record and, if it is HTML or text, a ``conversion`` record.

    The metadata is JSON with the source's WARC and HTTP headers, its digests,
    and the page's title, meta tags and links. The conversion is its plain text
    in UTF-8. Both reference the response via ``WARC-Refers-To``, copy its URI,
    date and digests, and are linked by ``WARC-Concurrent-To``. Their ids are derived
    deterministically from the response, so duplicate rows and task retries produce identical records.

    A response that is corrupt, fails digest verification or cannot be decoded produces
    only metadata, with ``error`` set. A null block is treated as empty. Other record
    types and rows without headers are skipped.
    """
    responses = records.where(lower(trim(header("WARC-Type"))) == "response").select(
        "headers", "block", "error"
    )
    return _map_records(
        responses,
        lambda rows: (
            record for row in rows for record in _derive_from_response(Record(*row))
        ),
    )


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Compute a labelled digest in WARC format, such as ``sha1:`` followed by 32 Base32 characters."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, content).digest()).decode()}"


def _map_records(df: DataFrame, func) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, emitting its records in batches of a few megabytes."""
    spark_schema = StructType.fromDDL(RECORD_COLUMNS)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for record in func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        ):
            buffer.append(record)
            buffer_size += len(record.headers or "") + len(record.block)
            if buffer_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def _parse_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[Record]:
    separator = (_RECORD_END + _VERSION).encode()
    lookahead = []
    while current := lookahead.pop() if lookahead else next(pieces, None):
        file_path, piece = current
        raw_headers, blank_line, block = piece.partition(_RECORD_END.encode())
        length_match = _CONTENT_LENGTH.search(raw_headers)
        if not length_match:
            yield Record(None, piece, "not a record")
            continue
        headers = raw_headers.partition(b"\n")[2].decode(errors="replace")
        length = int(length_match[1])
        # A missing blank line was consumed by the split, because the block itself starts with a WARC version line.
        offset = 0 if blank_line else len(_RECORD_END)
        consumed, size = [], len(block) - offset
        while size < length <= _MAX_PAYLOAD_BYTES and (
            next_piece := lookahead.pop() if lookahead else next(pieces, None)
        ):
            consumed.append(next_piece)
            size += len(separator) + len(next_piece[1])
        full_block = separator.join([block, *(content for _, content in consumed)])[
            offset:
        ]
        if (
            len(full_block) >= length
            and not full_block[length:].strip()
            and all(path == file_path for path, _ in consumed)
        ):
            yield Record(headers, full_block[:length])
        else:
            lookahead += reversed(consumed)
            yield Record(headers, block, "the block does not have its stated length")


def _parse_header_fields(headers: str) -> list[tuple[str, str]]:
    """Parse WARC or HTTP headers into name-value pairs, unfolding continuation lines."""
    return [
        (name, " ".join(value.split()) if "\n" in value else value.strip())
        for name, value in _FIELD.findall(headers)
    ]


def _fields_to_dict(fields: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(fields)}


def _is_digest_mismatch(expected: str | None, content: bytes) -> bool:
    """Return True if a Base32 or hex digest does not match the content. Unknown algorithms return False."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return value != actual.hex() and value.rstrip("=") != base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(payload: bytes) -> bytes:
    """Decode a payload that uses chunked transfer encoding.

    Crawlers often join the chunks but keep the header, so a payload without a terminating chunk is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(payload, position):
        position = size_match.end() + int(size_match[1], 16)
        if position == size_match.end():
            return b"".join(chunks)
        chunks.append(payload[size_match.end() : position])
    return payload


def _parse_response_page(http_headers: dict[str, str], payload: bytes) -> Page | None:
    """Parse an HTML or text response, or return None for other media types. Raises ValueError if it is unreadable."""
    content_type = http_headers.get("content-type", "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    if (encoding := http_headers.get("content-encoding", "").lower()) not in (
        "",
        "identity",
    ):
        decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
        try:
            payload = decompressor.decompress(payload, _MAX_PAYLOAD_BYTES)
        except zlib.error as error:
            raise ValueError(f"the payload cannot be unpacked as {encoding}") from error
        if not decompressor.eof:
            raise ValueError("the packed payload is cut short or too large")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        payload[:1024].decode("latin-1")
    )
    try:
        text = payload.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    return parse_html(text) if "html" in content_type else Page(text, None, [], [])


def _derive_from_response(response: Record) -> Iterator[Record]:
    block = response.block or b""
    warc_fields = _parse_header_fields(response.headers)
    head, payload = (
        [*_BLANK_LINE.split(block, 1), b""][:2]
        if block.startswith(b"HTTP/")
        else (b"", block)
    )
    status, _, raw_http_headers = head.decode("latin-1").partition("\n")
    http_fields = _parse_header_fields(raw_http_headers)
    warc_headers = _fields_to_dict(warc_fields)
    block_digest, payload_digest = warc_headers.get(
        "warc-block-digest"
    ), warc_headers.get("warc-payload-digest")

    error, page = response.error, None
    if not error and (
        _is_digest_mismatch(block_digest, block)
        or _is_digest_mismatch(payload_digest, payload)
    ):
        error = "the content does not have its stated digest"
    if not error and head:
        try:
            page = _parse_response_page(_fields_to_dict(http_fields), payload)
        except ValueError as exc:
            error = str(exc)

    block_digest, payload_digest = block_digest or digest(
        block
    ), payload_digest or digest(payload)
    metadata_id, conversion_id, fallback_response_id = (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {block_digest} {response.headers}').urn}>"
        for kind in ("metadata", "conversion", "response")
    )
    provenance_fields = {
        "WARC-Date": warc_headers.get("warc-date"),
        "WARC-Target-URI": warc_headers.get("warc-target-uri"),
        "WARC-Refers-To": warc_headers.get("warc-record-id", fallback_response_id),
        "WARC-Refers-To-Block-Digest": block_digest,
        "WARC-Refers-To-Payload-Digest": payload_digest,
    }

    def build_record(
        kind: str,
        record_id: str,
        concurrent_id: str | None,
        content_type: str,
        text: str,
    ) -> Record:
        content = text.encode(errors="replace")
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": record_id,
            **provenance_fields,
            "WARC-Concurrent-To": concurrent_id,
        }
        fields |= {
            "WARC-Block-Digest": digest(content),
            "Content-Type": content_type,
            "Content-Length": str(len(content)),
        }
        return Record(
            "\r\n".join(f"{name}: {value}" for name, value in fields.items() if value),
            content,
            error,
        )

    metadata = {
        "warc_headers": warc_fields,
        "http_status": status.strip(),
        "http_headers": http_fields,
    }
    metadata |= {
        "block_digest": block_digest,
        "payload_digest": payload_digest,
        "payload_bytes": len(payload),
    }
    metadata |= (
        {"title": page.title, "metas": page.metas, "links": page.links}
        if page
        else {"error": error}
    )
    yield build_record(
        "metadata",
        metadata_id,
        page and conversion_id,
        "application/json",
        json.dumps(metadata),
    )
    if page:
        yield build_record(
            "conversion",
            conversion_id,
            metadata_id,
            "text/plain; charset=utf-8",
            page.text,
        )
