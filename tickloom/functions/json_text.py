"""Strict JSON parsing, with a regex fast path for the common message layout.

Nearly all of a feed's messages come from one serialiser, with the same keys in the same order. A
regular expression parses those in about half the time of a strict parse, and matches only text
for which both give the same result. All other text falls back to the strict parser.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    split,
    struct,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON values whose text needs no decoding: no escapes, and no integers that could overflow.
_SIMPLE_VALUE_PATTERNS = {
    "string": r'[^"\\\x00-\x1f]*+',
    "bigint": r"0|[1-9]\d{0,17}+",
    "boolean": "true|false",
}


def value_pattern(sql_type: str, captured: bool = True) -> str:
    """Build a regex for a JSON value of ``sql_type`` that needs no decoding."""
    group = f"({'' if captured else '?:'}{_SIMPLE_VALUE_PATTERNS[sql_type]})"
    return f'"{group}"' if sql_type == "string" else group


def object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a regex for a single-line JSON object with exactly these keys and value patterns."""
    return (
        r"\{"
        + ", ?".join(
            rf'"\Q{key}\E": ?{pattern}' for key, pattern in field_patterns.items()
        )
        + r"\}"
    )


def with_parsed_json(
    df: DataFrame,
    text: Column,
    schema_ddl: str,
    fast_path_pattern: str,
    capture_types: Mapping[str, str],
) -> DataFrame:
    """Add the struct columns ``usual`` and ``parsed``, at most one of which is non-null.

    Text matching ``fast_path_pattern`` populates ``usual``, with the field names and types in
    ``capture_types``. Any other JSON object populates ``parsed`` via :func:`with_json_object`.
    """
    # Simple values never contain a quote, so it is a safe delimiter for the capture groups.
    # Non-matching text yields empty groups.
    replacement = '"'.join(
        f"${group_index}" for group_index in range(1, len(capture_types) + 1)
    )
    delimited_values = regexp_replace(
        text, rf"(?s)\A(?:{fast_path_pattern}\z|.*)", replacement
    )
    fast_path_col = col("usual")
    is_match = fast_path_col != '"' * (len(capture_types) - 1)
    df = df.withColumn("usual", delimited_values)
    df = df.withColumn("usual", when(is_match, split(fast_path_col, '"')))
    df = with_json_object(df, "parsed", when(fast_path_col.isNull(), text), schema_ddl)
    typed_fields = [
        get(fast_path_col, index).cast(sql_type).alias(name)
        for index, (name, sql_type) in enumerate(capture_types.items())
    ]
    return df.withColumn(
        "usual", when(fast_path_col.isNotNull(), struct(*typed_fields))
    )


def with_json_object(
    df: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Add the struct ``output_col``, null unless ``text`` is exactly one complete JSON object.

    ``schema_ddl`` declares the fields to read. Keys are case-sensitive, and a value that does not
    match its type becomes null without affecting the other fields.

    ``from_json`` stops after the first value and would accept two concatenated records. The text
    is therefore parsed as an array whose second element must be a sentinel holding the text's hash.
    """
    text_hash = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), text_hash.cast("string"), lit("}]")
    )
    parsed_array = from_json(
        wrapped_json, f"array<struct<{schema_ddl}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )
    parsed_df = df.withColumn(output_col, when(text.isNotNull(), parsed_array))
    return parsed_df.withColumn(
        output_col, when(get(output_col, 1)["_seal"] == text_hash, get(output_col, 0))
    )


def is_json_string(value: Column) -> Column:
    """Return true if a variant holds a JSON string, and false for other types or null."""
    return schema_of_variant(value).eqNullSafe("STRING")
