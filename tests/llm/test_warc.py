"""Tests for WARC processing. All records are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import json

import pytest

from tests.compare import records, to_sorted_tuples
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from tickloom.llm.derivatives import build_derivatives, write_derivatives
from tickloom.llm.warc import read_warc

PAGE = (
    '<!DOCTYPE html><title>Café &amp; co</title><script>var t="</p>";</script><!-- <p>no</p> -->'
    '<h1>Head</h1><p>One <b>bold</b>  <a title="a>b" href="/x?a=1&amp;b">link</a><br>1 < 2 &copy;'
)
TEXT = "Head\nOne bold link\n1 < 2 ©"
EMBEDDED_WARC_PAYLOAD = (
    b"see\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\xff"
)


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(name: str, body: bytes, *headers: str, kind: str = "response") -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    warc_headers = [
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:x:{name}>",
        f"WARC-Date: 2026-03-02T10:00:00Z\r\nWARC-Target-URI: http://{name}.test/",
        f"WARC-Block-Digest: {sha1(block)}\r\nWARC-Payload-Digest: {sha1(body)}",
        f"Content-Length: {len(block)}\r\n\r\n",
    ]
    return "\r\n".join(warc_headers).encode() + block + b"\r\n\r\n"


def parse_warc_records(data: bytes) -> list[tuple[dict, bytes]]:
    """Return the headers and block of each record, validating its declared length and digest."""
    parsed = []
    while data:
        raw_headers, _, data = data.partition(b"\r\n\r\n")
        version, *lines = raw_headers.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        block = data[:size]
        terminator = data[size : size + 4]
        data = data[size + 4 :]
        assert (version, terminator) == ("WARC/1.1", b"\r\n\r\n")
        assert (
            headers["WARC-Block-Digest"]
            == "sha256:" + hashlib.sha256(block).hexdigest()
        )
        parsed.append((headers, block))
    return parsed


GZIPPED_PAGE = gzip.compress(PAGE.encode())
CHUNKED_BODY = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
    GZIPPED_PAGE[:5],
    len(GZIPPED_PAGE) - 5,
    GZIPPED_PAGE[5:],
)
RECORDS = {
    "plain": response(
        "plain", PAGE.encode(), "Content-Type: text/html", "X: 1", "X: 2\r\n more"
    ),
    "latin": response(
        "latin", PAGE.encode("latin-1"), "content-type: text/html; charset=latin-1"
    ),
    "zipped": response(
        "zipped", CHUNKED_BODY, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    ),
    "image": response("image", b"\x89PNG\0", "Content-Type: image/png"),
    "quoting": response(
        "quoting", EMBEDDED_WARC_PAYLOAD, "Content-Type: text/plain; charset=nonsense"
    ),
    "empty": response("empty", b""),
    "long": response("long", b"<p>word " * 200_000 + b"<a " * 50_000),
    "corrupt": response("corrupt", b"<p>right").replace(b"right", b"wrong"),
    "request": response("request", b"", kind="request"),
}


@pytest.fixture(scope="module")
def derived(spark) -> dict:
    edge_cases = {
        "cut": RECORDS["plain"][:-20],
        "bare": b"WARC/1.1\r\nWARC-Type: response\r\n\r\nhello",
        "again": RECORDS["plain"],
        "junk": b"\xff\0",
        "null": None,
    }
    records_df = table(
        spark, list((RECORDS | edge_cases).items()), "name string, record binary"
    )
    return collect_by_id(
        build_derivatives(
            with_conflicting_columns(records_df, "text", "status", "block")
        ),
        "name",
    )


def test_derivatives_reference_source_response_and_each_other(derived):
    [(metadata, _)] = parse_warc_records(derived["plain"]["metadata_record"])
    [(conversion, text)] = parse_warc_records(derived["plain"]["conversion_record"])
    assert text.decode() == TEXT
    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    for headers, sibling_headers in ((metadata, conversion), (conversion, metadata)):
        assert (
            headers["WARC-Concurrent-To"]
            == sibling_headers["WARC-Record-ID"]
            != headers["WARC-Record-ID"]
        )
        assert headers["WARC-Refers-To"] == "<urn:x:plain>"
        assert headers["WARC-Target-URI"] == "http://plain.test/"
        assert headers["WARC-Date"] == "2026-03-02T10:00:00Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1(PAGE.encode())
    assert derived["again"] | {"name": "plain"} == derived["plain"]


def test_metadata_preserves_all_headers_in_order(derived):
    metadata = json.loads(parse_warc_records(derived["plain"]["metadata_record"])[0][1])
    assert [header["value"] for header in metadata["http_headers"]] == [
        "text/html",
        "1",
        "2 more",
    ]
    assert len(metadata["warc_headers"]) == 7
    assert (metadata["http_status"], metadata["title"]) == (200, "Café & co")
    assert metadata["links"] == [{"tag": "a", "url": "/x?a=1&b"}]


def test_decodes_http_bodies_without_truncation(derived):
    assert derived["latin"]["title"] == derived["zipped"]["title"] == "Café & co"
    assert derived["quoting"]["text"] == EMBEDDED_WARC_PAYLOAD.decode(errors="replace")
    assert derived["long"]["text"].split("\n") == ["word"] * 200_000
    assert derived["empty"]["text"] == ""


def test_reports_corrupt_records_and_skips_non_responses(derived):
    error_statuses = {
        name: row["status"] for name, row in derived.items() if row["status"] != "ok"
    }
    assert error_statuses == {
        "image": "no_text",
        "corrupt": "corrupt",
        "cut": "truncated",
    }
    assert not {"request", "junk", "null"} & derived.keys()
    assert derived["image"]["conversion_record"] is None
    assert derived["bare"]["refers_to"].startswith("<urn:uuid:")


def test_reads_and_writes_archive_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(RECORDS.values()))
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS.values()))
    )
    archive_df = read_warc(spark, str(tmp_path / "in"))
    assert to_sorted_tuples(archive_df, "record") == sorted(
        (record,) for record in 2 * [*RECORDS.values()]
    )

    write_derivatives(archive_df, str(tmp_path))
    for subdir, expected_count in (("wat", 16), ("wet", 14)):
        files = (tmp_path / subdir).glob("part-*.gz")
        assert (
            len(
                parse_warc_records(
                    b"".join(gzip.decompress(file.read_bytes()) for file in files)
                )
            )
            == expected_count
        )
        assert read_warc(spark, str(tmp_path / subdir)).count() == expected_count


def test_empty_input_returns_no_derivatives(spark):
    assert records(build_derivatives(table(spark, [], "record binary"))) == []
