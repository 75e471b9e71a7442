"""Bronze records: a feed's payload wrapped in an envelope with its ingest time and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    regexp_extract,
    struct,
    when,
)

from tickloom.feeds import Feed
from tickloom.functions.clock import (
    format_iso_timestamp,
    parse_instant,
    utc_date,
    utc_hour,
)
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.json_text import object_pattern, value_pattern, with_parsed_json
from tickloom.functions.text import is_blank

RECORD_FIELDS = ("ingested_at", "source", "payload")

# Partition columns: the UTC date and hour at which a record arrived.
INGEST_HOUR_COLUMNS = ("ingest_date", "ingest_hour")

_ENVELOPE_FIELDS = {"ingested_at": "string", "source": "string"}

# Matches the ingest date and hour in a Bronze path, with or without Hive-style partition names.
_DATE_AND_HOUR_PATTERN = r"/(?:ingest_date=)?(\d{4}-\d\d-\d\d)/(?:ingest_hour=)?(\d\d?)"


def wrap_in_envelope(
    payloads: DataFrame, feed: Feed, arrived_at: Column | str | None = None
) -> DataFrame:
    """Wrap a feed's payload columns as records ingested at ``arrived_at`` (default: now).

    The result also includes the ``INGEST_HOUR_COLUMNS``.
    """
    arrived_at = current_timestamp() if arrived_at is None else arrived_at
    return payloads.withColumns(ingest_hour(arrived_at)).select(
        format_iso_timestamp(arrived_at).alias("ingested_at"),
        lit(feed.source).alias("source"),
        struct(*feed.payload).alias("payload"),
        *INGEST_HOUR_COLUMNS,
    )


def unwrap_envelope(records: DataFrame) -> DataFrame:
    """Parse ``ingested_at`` as a timestamp and flatten the payload into top-level columns."""
    timestamped = records.withColumn("ingested_at", parse_instant(col("ingested_at")))
    return timestamped.select("*", "payload.*").drop("payload")


def fast_path_record_pattern(feed: Feed) -> str:
    """Build a regex for lines with exactly the declared fields, all non-null and in order."""
    envelope_patterns = {
        name: value_pattern(sql_type) for name, sql_type in _ENVELOPE_FIELDS.items()
    }
    payload_patterns = {
        name: value_pattern(sql_type) for name, sql_type in feed.payload.items()
    }
    return object_pattern(
        {**envelope_patterns, "payload": object_pattern(payload_patterns)}
    )


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse non-blank lines into records; see :func:`with_record`."""
    return with_record(lines, feed).filter(col("intact") | ~is_blank(col("line")))


def with_record(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``line`` with the feed's declared schema and add the ``RECORD_FIELDS``.

    Unknown fields are ignored. ``intact`` flags lines that are a single complete JSON object; all
    other lines yield nulls.
    """
    capture_types = {**_ENVELOPE_FIELDS, **feed.payload}
    pattern = fast_path_record_pattern(feed)
    records = with_parsed_json(
        lines, col("line"), feed.record_schema, pattern, capture_types
    )

    fast_path = col("usual")
    parsed = col("parsed")
    payload = parsed["payload"]
    payload_cols = [
        coalesce(fast_path[name], payload[name]).alias(name) for name in feed.payload
    ]
    fields = {
        **{name: coalesce(fast_path[name], parsed[name]) for name in _ENVELOPE_FIELDS},
        "payload": when(
            fast_path.isNotNull() | payload.isNotNull(), struct(*payload_cols)
        ),
        "intact": fast_path.isNotNull() | parsed.isNotNull(),
    }
    return with_pushdown_barrier(
        records.withColumns(fields).drop("usual", "parsed"), *fields
    )


def ingest_hour(arrived_at: Column | str) -> dict[str, Column]:
    """Return the ``INGEST_HOUR_COLUMNS`` expressions for an arrival timestamp."""
    return {
        "ingest_date": utc_date(arrived_at),
        "ingest_hour": utc_hour(arrived_at).cast("int"),
    }


def with_ingest_hour(records: DataFrame) -> DataFrame:
    """Add the ``INGEST_HOUR_COLUMNS`` from ``ingested_at``; they are null if it fails to parse."""
    timestamped = records.withColumn("arrived_at", parse_instant(col("ingested_at")))
    return timestamped.withColumns(ingest_hour("arrived_at")).drop("arrived_at")


def with_ingest_hour_from_path(lines: DataFrame) -> DataFrame:
    """Add the ``INGEST_HOUR_COLUMNS`` from ``file_path``."""
    date, hour = (
        regexp_extract("file_path", _DATE_AND_HOUR_PATTERN, group) for group in (1, 2)
    )
    return lines.withColumns(
        {"ingest_date": date.try_cast("date"), "ingest_hour": hour.try_cast("int")}
    )
