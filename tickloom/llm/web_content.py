"""Decode web page bodies and extract their visible text, title and links."""

import codecs
import re
import zlib
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Bodies that decompress beyond this size are reported as undecodable to limit task memory use.
MAX_DECOMPRESSED_BYTES = 256 * 1024 * 1024

_LINK_TYPE = pa.struct({"tag": pa.string(), "url": pa.string()})
_PAGE_CONTENT_TYPE = pa.struct(
    {"text": pa.string(), "title": pa.string(), "links": pa.list_(_LINK_TYPE)}
)

# HTML elements that start a new line in the extracted text.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul"
).split()

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_CONTENT_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|(script|style|template|title)\b{_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG_PATTERN = re.compile(rf"<(?:/?([a-zA-Z][^\s/>]*+)|[!?])({_ATTRIBUTES_PATTERN})>?")
_LINK_URL_PATTERN = re.compile(
    r"""(?i)(?<![\w-])(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_HEADER_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")


def extract_page_content(
    body: Column, content_type: Column, encodings: Column
) -> Column:
    """Extract ``text``, ``title`` and ``links``, or return null if the body is not readable text.

    ``encodings`` lists the body's transfer and content encodings. Link URLs are not resolved.
    """

    def extract(
        bodies: pa.Array, content_types: pa.Array, body_encodings: pa.Array
    ) -> pa.Array:
        rows = zip(
            bodies, content_types.fill_null("").to_pylist(), body_encodings.to_pylist()
        )
        pages = (
            _parse_body(raw.as_py(), mime_type.lower(), encoding.lower())
            for raw, mime_type, encoding in rows
        )
        return pa.array(pages, _PAGE_CONTENT_TYPE, size=len(bodies))

    return arrow_udf(extract, from_arrow_type(_PAGE_CONTENT_TYPE))(
        body, content_type, encodings
    )


def _parse_body(body: bytes | None, content_type: str, encodings: str) -> dict | None:
    is_html = "html" in content_type or not content_type
    if body is None or not (is_html or content_type.startswith("text/")):
        return None
    if (
        body := _dechunk_and_decompress(body, set(re.findall(r"[\w-]+", encodings)))
    ) is None:
        return None
    text = _decode_text(body, content_type)
    return _parse_html(text) if is_html else {"text": text, "links": []}


def _dechunk_and_decompress(body: bytes, encodings: set[str]) -> bytes | None:
    if "chunked" in encodings and _CHUNK_HEADER_PATTERN.match(body):
        chunks, offset = [], 0
        while (header := _CHUNK_HEADER_PATTERN.match(body, offset)) and (
            size := int(header[1], 16)
        ):
            chunks.append(body[header.end() : (offset := header.end() + size)])
        body = b"".join(chunks)
    if encodings <= {"chunked", "identity"}:
        return body
    decompressor = zlib.decompressobj(32 + zlib.MAX_WBITS)
    try:
        body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return None if decompressor.unconsumed_tail else body


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode with the charset from the header, else the body's first 1024 bytes, else UTF-8."""
    charset_match = _CHARSET_PATTERN.search(
        f"{content_type} {body[:1024].decode('latin-1')}"
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        try:
            return (
                body.decode(charset_match[1], "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")


def _parse_html(html: str) -> dict:
    titles, links = [], []

    def handle_hidden_content(match: re.Match) -> str:
        if (match[1] or "").lower() == "title":
            titles.append(" ".join(unescape(match[2]).split()))
        return ""

    def handle_tag(match: re.Match) -> str:
        tag_name = (match[1] or "").lower()
        if tag_name and match[2] and (url_match := _LINK_URL_PATTERN.search(match[2])):
            links.append(
                {"tag": tag_name, "url": unescape(url_match[url_match.lastindex])}
            )
        return "\n" if tag_name in _BLOCK_TAGS else ""

    lines = unescape(
        _TAG_PATTERN.sub(
            handle_tag, _HIDDEN_CONTENT_PATTERN.sub(handle_hidden_content, html)
        )
    ).split("\n")
    text = "\n".join(" ".join(words) for words in map(str.split, lines) if words)
    return {"text": text, "title": next(iter(titles), None), "links": links}
