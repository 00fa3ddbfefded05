"""Tests for WARC processing. All responses, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest

from retailflow.llm.markup import parse_html
from retailflow.llm.warc import (
    RECORD_COLUMNS,
    derive_records,
    digest,
    header,
    read_archives,
    write_archives,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents

HTML = """<!DOCTYPE html><html><head><META charset=utf-8><title>Tea &amp; cake</title><style>p{}</style>
<script>var end = "</p>";</script></head><body><!-- <p>hidden</p> --><h1>Tea</h1><p>Boil <b>wa</b>ter,
  1 < 2.<br>Then <a href="/pour?a=1&amp;b=2" title='a > b'>pour</a>.<img src=cup.png alt="Cup"></body></html>"""


def response(
    name: str,
    payload: bytes,
    http_headers: str = "Content-Type: text/html",
    *warc_headers: str,
) -> tuple:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: <urn:test:{name}>",
        *warc_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(headers), block, None


def serialize_record(record: tuple) -> bytes:
    return b"WARC/1.0\r\n" + record[0].encode() + b"\r\n\r\n" + record[1] + b"\r\n\r\n"


def collect_derived_records(
    spark, records: list[tuple]
) -> dict[tuple[str, str], tuple]:
    """Return each derived record's headers, block and error, keyed by (source record ID, record type)."""
    derived_df = derive_records(documents(spark, records, RECORD_COLUMNS))
    result_df = derived_df.select(header("warc-refers-to"), header("WARC-Type"), "*")
    return {
        (refers_to, record_type): (
            dict(line.split(": ", 1) for line in headers.split("\r\n")),
            bytes(block),
            error,
        )
        for refers_to, record_type, headers, block, error in result_df.collect()
    }


def test_parse_html_extracts_text_title_and_links():
    page = parse_html(HTML)
    assert page.text == "Tea & cake\nTea\nBoil water, 1 < 2.\nThen pour."
    assert (page.title, page.metas) == ("Tea & cake", [{"charset": "utf-8"}])
    expected_links = [
        ("A@/href", "/pour?a=1&b=2", "pour"),
        ("IMG@/src", "cup.png", "Cup"),
    ]
    assert [tuple(link.values()) for link in page.links] == expected_links


@pytest.mark.parametrize(
    "junk", ["<", "<a ", '<a b="', "<!--", "<script>", "<p " + "a" * 50, "&"]
)
def test_unclosed_markup_takes_linear_time(junk):
    assert parse_html("kept" + junk * 100_000).text.startswith("kept")


def test_derived_records_preserve_source_id_headers_and_digests(spark):
    payload_digest = f"sha256:{hashlib.sha256(HTML.encode()).hexdigest()}"
    warc_headers = [
        "WARC-Date: 2023-02-01T00:00:00Z",
        "WARC-Target-URI: http://é.test/",
        f"WARC-Payload-Digest: {payload_digest}",
    ]
    source = response(
        "a",
        HTML.encode(),
        "Content-Type: text/html\r\nX-Twice: 1\r\nX-Twice: 2,\r\n 3",
        *warc_headers,
    )
    records = collect_derived_records(spark, [source, source])
    (metadata_headers, metadata, _), (conversion_headers, text, _) = (
        records["<urn:test:a>", k] for k in ("metadata", "conversion")
    )

    assert text.decode() == parse_html(HTML).text
    for headers, sibling_headers, block in (
        (metadata_headers, conversion_headers, metadata),
        (conversion_headers, metadata_headers, text),
    ):
        assert (
            headers["WARC-Concurrent-To"]
            == sibling_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert (headers["WARC-Block-Digest"], headers["Content-Length"]) == (
            digest(block),
            str(len(block)),
        )
        assert (
            headers["WARC-Refers-To-Payload-Digest"],
            headers["WARC-Refers-To-Block-Digest"],
        ) == (payload_digest, digest(source[1]))
        assert (headers["WARC-Date"], headers["WARC-Target-URI"]) == (
            "2023-02-01T00:00:00Z",
            "http://é.test/",
        )
    metadata = json.loads(metadata)
    assert "\r\n".join(map(": ".join, metadata["warc_headers"])) == source[0]
    assert metadata["http_headers"][1:] == [["X-Twice", "1"], ["X-Twice", "2, 3"]]


def test_decodes_payloads_or_reports_errors(spark):
    compressed = gzip.compress("<p>é</p>".encode())
    chunked = b"3\r\n%s\r\n%x;note\r\n%s\r\n0\r\n\r\n" % (
        compressed[:3],
        len(compressed) - 3,
        compressed[3:],
    )
    records = collect_derived_records(
        spark,
        [
            response(
                "packed",
                chunked,
                "Content-Encoding: gzip\r\nTransfer-Encoding: chunked",
            ),
            response("joined", "é".encode(), "Transfer-Encoding: chunked"),
            response("latin", "<meta charset='latin-1'>é".encode("latin-1")),
            response(
                "plain", "é".encode(), "Content-Type: text/plain; charset=no-such-set"
            ),
            response("long", b"<i>" * 500_000 + "é".encode()),
            response("image", b"\x89PNG", "Content-Type: image/png"),
            response("cut", compressed[:-4], "Content-Encoding: gzip"),
            response(
                "altered",
                b"text",
                "Server: test",
                f"WARC-Block-Digest: {digest(b'other')}",
            ),
            ("WARC-Type: response\r\nWARC-Record-ID: <urn:test:null>", None, None),
            ("WARC-Type: request", b"GET /", None),
            (None, None, None),
        ],
    )
    texts = {
        record_id[10:-1]: block.decode()
        for (record_id, record_type), (_, block, _) in records.items()
        if record_type == "conversion"
    }
    assert texts == dict.fromkeys(["packed", "joined", "latin", "plain", "long"], "é")
    assert sorted(
        record_id[10:-1] for (record_id, _), (_, _, error) in records.items() if error
    ) == ["altered", "cut"]
    assert len(records) == 9 + len(texts)


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip_preserves_bytes(spark, tmp_path, compression):
    nested_record = serialize_record(response("inner", b"x"))
    payloads = [
        b"",
        bytes(range(256)),
        b"\r\n\r\n",
        nested_record * 2,
        b"y" * 3_000_000,
    ]
    records = [response(str(i), payload) for i, payload in enumerate(payloads)]
    records += [
        (f"WARC-Type: resource\r\nContent-Length: {len(block)}", block, None)
        for block in (nested_record, b"")
    ]
    write_archives(
        documents(spark, [*records, (None, b"", None)], RECORD_COLUMNS),
        str(tmp_path / "out"),
        compression,
    )
    assert_same_rows(read_archives(spark, str(tmp_path / "out")).collect(), records)


def test_reader_recovers_after_corrupt_records(spark, tmp_path):
    first, to_truncate, last = (
        serialize_record(response(name, b"some content here"))
        for name in ("first", "cut", "last")
    )
    gzip_members = [
        b"junk\r\n\r\n",
        first,
        to_truncate[:-14] + b"\r\n\r\n",
        last,
        to_truncate[:-14],
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_members)))
    actual = (
        read_archives(spark, str(tmp_path))
        .select(header("WARC-Record-ID"), "error")
        .collect()
    )
    assert [
        (record_id and record_id[10:-1], bool(error)) for record_id, error in actual
    ] == [
        (None, True),
        ("first", False),
        ("cut", True),
        ("last", False),
        ("cut", True),
    ]
