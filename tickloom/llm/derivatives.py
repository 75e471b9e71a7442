"""Web archive derivatives: a metadata (WAT) and a plain-text (WET) record for each response.

Both records reference the response and each other by record id, and carry the response's target
URI, date and payload digest. No shuffle is required.
"""

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    concat_ws,
    ifnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    startswith,
    struct,
    substring,
    to_json,
    when,
)

from tickloom.functions.columns import with_pushdown_barrier
from tickloom.llm.columns import pack_rows, unpack_rows
from tickloom.llm.warc import (
    build_record,
    digest,
    get_header,
    parse_header_fields,
    record_id,
    split_message,
    write_warc,
)
from tickloom.llm.web_content import extract_page_content
from tickloom.session import checkpoint_df

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build the derivative records and their fields for each WARC response in ``record``.

    Adds ``refers_to``, ``target_uri``, ``payload_digest``, ``title``, ``text``, ``n_links``,
    ``metadata_record``, ``conversion_record`` and a ``status``: ``truncated`` if the block is
    shorter than declared, ``corrupt`` if its digest does not match, ``no_text`` if its body is not
    readable text, and otherwise ``ok``. Damaged responses are converted on a best-effort basis.
    Responses without text have no conversion record. The metadata lists all WARC and HTTP headers
    in order.

    Null and non-response records are dropped. A missing record id or payload digest is derived
    from the response's bytes. Duplicate rows produce identical derivatives, including their ids.
    """
    responses = _parse_responses(records)
    text = col("content.text")
    source_id = col("source_id")
    metadata_id = record_id(lit("metadata"), source_id)
    conversion_id = when(text.isNotNull(), record_id(lit("conversion"), source_id))

    def build_derived_record(
        warc_type: str,
        warc_id: Column,
        concurrent_id: Column,
        content_type: str,
        block: Column,
    ) -> Column:
        headers = {
            "WARC-Type": lit(warc_type),
            "WARC-Record-ID": warc_id,
            "WARC-Date": get_header("warc", "WARC-Date"),
            "WARC-Target-URI": get_header("warc", "WARC-Target-URI"),
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Source-Payload-Digest": col("payload_digest"),
            "Content-Type": lit(content_type),
        }
        return build_record(headers, block)

    metadata = struct(
        col("warc").alias("warc_headers"),
        col("http_status"),
        col("http").alias("http_headers"),
        col("payload_digest"),
        octet_length("payload").alias("payload_bytes"),
        "status",
        "content.title",
        "content.links",
    )
    return unpack_rows(
        responses.withColumn("metadata", to_json(metadata)),
        refers_to=source_id,
        target_uri=get_header("warc", "WARC-Target-URI"),
        payload_digest=col("payload_digest"),
        status=col("status"),
        title=col("content.title"),
        text=text,
        n_links=ifnull(array_size("content.links"), lit(0)),
        metadata_record=build_derived_record(
            "metadata", metadata_id, conversion_id, "application/json", col("metadata")
        ),
        conversion_record=build_derived_record(
            "conversion", conversion_id, metadata_id, "text/plain; charset=utf-8", text
        ),
    )


def write_derivatives(records: DataFrame, path: str) -> None:
    """Write the metadata records to ``path/wat`` and the plain-text records to ``path/wet``."""
    derivatives = checkpoint_df(
        build_derivatives(records).select("metadata_record", "conversion_record")
    )
    for subdir, column in zip(("wat", "wet"), derivatives.columns):
        write_warc(derivatives.select(col(column).alias("record")), f"{path}/{subdir}")


def _parse_responses(records: DataFrame) -> DataFrame:
    """Parse WARC responses into their headers, block, payload and content."""
    df = pack_rows(records, outer=split_message(col("record")))
    df = with_pushdown_barrier(
        df.withColumn("warc", parse_header_fields("outer.head")), "outer", "warc"
    )
    content_length = get_header("warc", "Content-Length").try_cast("int")
    df = df.filter(lower(get_header("warc", "WARC-Type")) == "response").withColumns(
        {
            "length": content_length,
            "block": ifnull(substring("outer.body", 1, content_length), "outer.body"),
        }
    )
    is_http = startswith("block", lit(b"HTTP/"))
    df = df.withColumn("inner", when(is_http, split_message(col("block")))).withColumns(
        {
            "http": parse_header_fields("inner.head"),
            "http_status": regexp_extract("inner.head", r"^\S+ +(\d{3})", 1).try_cast(
                "int"
            ),
            "payload": ifnull("inner.body", "block"),
        }
    )
    encodings = [
        get_header("http", name) for name in ("Transfer-Encoding", "Content-Encoding")
    ]
    content_type = get_header(ifnull("http", "warc"), "Content-Type")
    digest_mismatch_udf = arrow_udf(_detect_digest_mismatches, "boolean")
    df = df.withColumns(
        {
            "content": extract_page_content(
                col("payload"), content_type, concat_ws(",", *encodings)
            ),
            "corrupt": digest_mismatch_udf(
                "block", get_header("warc", "WARC-Block-Digest")
            ),
        }
    )
    status = (
        when(octet_length("block") < col("length"), "truncated")
        .when(col("corrupt"), "corrupt")
        .when(col("content.text").isNull(), "no_text")
        .otherwise("ok")
    )
    fallback_id = record_id(digest("row.record"))
    return df.withColumns(
        {
            "status": status,
            "source_id": ifnull(get_header("warc", "WARC-Record-ID"), fallback_id),
            "payload_digest": ifnull(
                get_header("warc", "WARC-Payload-Digest"), digest("payload")
            ),
        }
    )


def _detect_digest_mismatches(blocks: pa.Array, labels: pa.Array) -> pa.Array:
    """Flag blocks that do not match their base16/32/64 digest. Unknown algorithms are skipped."""

    def is_mismatch(block: pa.Scalar, label: str) -> bool:
        algorithm, _, expected = label.lower().rstrip("=").partition(":")
        if (algorithm := algorithm.replace("-", "")) not in _DIGEST_ALGORITHMS:
            return False
        actual = hashlib.new(algorithm, block.as_buffer()).digest()
        encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
        return all(
            encode(actual).decode().lower().rstrip("=") != expected
            for encode in encoders
        )

    return pa.array(
        map(is_mismatch, blocks, labels.fill_null("").to_pylist()), pa.bool_()
    )
