"""Read and write WARC files, and build and parse their records with Spark SQL expressions."""

import re
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    decode,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring,
    to_json,
    translate,
    trim,
    zip_with,
)

CRLF = "\r\n"

# Files are split into fragments at this delimiter, which marks a possible start of a record.
_RECORD_BOUNDARY = b"\nWARC/1."
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = pa.schema({"file": pa.string(), "record": pa.binary()})
_BATCH_BYTES = 4 * 1024 * 1024


def get_header(headers: Column | str, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if it is absent."""
    matches = F.filter(headers, lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def digest(content: Column | str) -> Column:
    return concat(lit("sha256:"), sha2(content, 256))


def record_id(*parts: Column) -> Column:
    """Derive a deterministic version 8 UUID from ``parts``, so task retries produce the same id."""
    hex_digest = sha2(to_json(array(*parts)), 256)
    uuid_pattern = r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def build_record(fields: Mapping[str, Column], block: Column) -> Column:
    """Serialise a record, adding its content length and block digest. Null fields are omitted."""
    block = block.cast("binary")
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": octet_length(block),
    }
    header_lines = [
        concat(lit(f"{name}: "), translate(value.cast("string"), CRLF, "  "))
        for name, value in fields.items()
    ]
    header = concat_ws(CRLF, lit("WARC/1.1"), *header_lines, lit(CRLF))
    return concat(header.cast("binary"), block, lit(2 * CRLF).cast("binary"))


def split_message(message: Column | str) -> Column:
    """Split a WARC record or HTTP message into a text ``head`` and a binary ``body``."""
    decoded = decode(message, "ISO-8859-1")
    header_length = length(regexp_extract(decoded, r"(?s)^.*?(?:\n\r?\n|\z)", 0))
    header = make_valid_utf8(substring(message, 1, header_length).cast("string"))
    return struct(
        header.alias("head"), substr(message, header_length + 1).alias("body")
    )


def parse_header_fields(header: Column | str) -> Column:
    """Parse header fields into ordered (``name``, ``value``) structs, joining folded lines."""

    def build_field(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), trim(value).alias("value"))

    unfolded = regexp_replace(header, r"\r?\n[ \t]+", " ")
    field_pattern = lit(r"\n([^:\s]+):([^\r\n]*)")
    return zip_with(
        *(regexp_extract_all(unfolded, field_pattern, group) for group in (1, 2)),
        build_field,
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new directory, with one WARC file per partition."""
    unterminated = substring("record", 1, octet_length("record") - len(2 * CRLF))
    lines = records.dropna(subset="record").select(unterminated.cast("string"))
    lines.write.text(path, compression=compression, lineSep=2 * CRLF)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its source ``file``.

    Files are streamed, so they can be of any size. Records are framed by Content-Length, so a block
    may contain embedded records. However, if Spark splits an uncompressed file inside such a block,
    the two parts are emitted as separate records, which downstream parsing detects as incomplete.
    """
    fragments = spark.read.text(path, lineSep=_RECORD_BOUNDARY.decode())
    fragments = fragments.select("_metadata.file_path", col("value").cast("binary"))
    return fragments.mapInArrow(_read_record_batches, "file string, record binary")


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fragments = (
        (file.as_py(), fragment.as_py())
        for batch in batches
        for file, fragment in zip(*batch)
    )
    rows, buffered_bytes = [], 0
    for file, file_fragments in groupby(fragments, itemgetter(0)):
        for record in _iter_records(fragment for _, fragment in file_fragments):
            rows.append({"file": file, "record": record})
            if (buffered_bytes := buffered_bytes + len(record)) > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    version_prefix = _RECORD_BOUNDARY.lstrip()
    for fragment in fragments:
        record = bytearray(version_prefix + fragment.removeprefix(version_prefix))
        blank_line = _BLANK_LINE_PATTERN.search(record)
        if length_match := blank_line and _CONTENT_LENGTH_PATTERN.search(
            record, 0, blank_line.end()
        ):
            block_end = blank_line.end() + int(length_match[1])
            while (
                len(record) < block_end
                and (next_fragment := next(fragments, None)) is not None
            ):
                record += _RECORD_BOUNDARY + next_fragment
            if len(record) >= block_end:
                record[block_end:] = 2 * CRLF.encode()
        yield bytes(record)
