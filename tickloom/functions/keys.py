"""Surrogate keys for the Gold star schema: MD5 hashes of the natural keys formatted as strings."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5

from tickloom.functions.clock import format_utc_timestamp

# Key serialization format: part delimiter, null placeholder and timestamp suffix.
SEPARATOR = "-"
NULL_PLACEHOLDER = "_null_"
UTC_SUFFIX = "+00"

# SQL equivalent of ``bar_key``, needed for catalog view definitions.
BAR_KEY_SQL = f"""md5(concat_ws('{SEPARATOR}', coalesce(symbol, '{NULL_PLACEHOLDER}'), coalesce(
    string(timestampadd(MICROSECOND, unix_micros(window_start), timestamp_ntz '1970-01-01'))
    || '{UTC_SUFFIX}', '{NULL_PLACEHOLDER}')))"""


def surrogate_key(*parts: Column) -> Column:
    """Return the hex MD5 hash of the concatenated string parts. The result is never null."""
    return md5(
        concat_ws(SEPARATOR, *[coalesce(part, lit(NULL_PLACEHOLDER)) for part in parts])
    )


def _format_key_timestamp(timestamp: Column) -> Column:
    return concat(format_utc_timestamp(timestamp), lit(UTC_SUFFIX))


def asset_key(symbol: Column) -> Column:
    return surrogate_key(symbol)


def minute_key(window_start: Column) -> Column:
    return surrogate_key(_format_key_timestamp(window_start))


def bar_key(symbol: Column, window_start: Column) -> Column:
    return surrogate_key(symbol, _format_key_timestamp(window_start))
