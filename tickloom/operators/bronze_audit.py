"""Bronze file audits: line classification and schema drift detection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    map_filter,
    map_keys,
    substring_index,
    when,
)

from tickloom.feeds import FEEDS, Feed
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.json_text import with_json_object
from tickloom.functions.text import is_blank
from tickloom.operators.records import (
    fast_path_record_pattern,
    with_ingest_hour_from_path,
    with_record,
)

QUARANTINE_OUTCOMES = ("broken", "misfiled", "no_symbol")
STORED = "stored"

PARTITION_COLUMNS = ("source", "ingest_date")


def with_partition_columns(df: DataFrame) -> DataFrame:
    """Derive the ``PARTITION_COLUMNS`` from ``file_path``."""
    with_ingest_date = with_ingest_hour_from_path(df).drop("ingest_hour")
    return with_ingest_date.withColumn("source", substring_index("file_path", "/", 1))


def classify_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate a feed's lines per file and add the parsed record, ``copies`` and ``outcome``.

    The outcome is the first match among ``blank``, ``broken``, ``misfiled`` (the record's source
    differs from its directory), ``no_symbol`` and ``stored``. The raw text in ``line`` is retained
    only for lines that are not stored.
    """
    distinct_lines = (
        lines.filter(_is_in_feed_path(feed)).groupBy("file_path", "line").count()
    )
    outcome = (
        when(~col("intact"), when(is_blank(col("line")), "blank").otherwise("broken"))
        .when(col("source") != feed.source, "misfiled")
        .when(col("payload.symbol").isNull(), "no_symbol")
        .otherwise(STORED)
    )
    return (
        with_record(distinct_lines.withColumnRenamed("count", "copies"), feed)
        .withColumn("outcome", outcome)
        .withColumn("line", when(col("outcome") != STORED, col("line")))
        .drop("intact")
    )


def count_line_outcomes(classified_lines: DataFrame) -> DataFrame:
    """Count each file's lines by outcome. Duplicates of a stored line count as repeated."""

    def count_lines(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("copies")).otherwise(0))

    stored_count = count_if(col("outcome") == STORED)
    file_counts = classified_lines.groupBy("file_path").agg(
        F.sum("copies").alias("total_lines"),
        *[
            count_lines(outcome).alias(f"{outcome}_lines")
            for outcome in ("blank", *QUARANTINE_OUTCOMES)
        ],
        (count_lines(STORED) - stored_count).alias("repeated_lines"),
        stored_count.alias("stored_lines"),
    )
    return with_partition_columns(file_counts)


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count how often each declared or observed field is set, null or absent per source and date."""
    field_name = col("field_name")
    declared_fields = _declared_fields()

    def count_lines_with_field(keys_column: str) -> Column:
        return F.sum(
            when(array_contains(keys_column, field_name), col("count")).otherwise(0)
        )

    shapes = with_partition_columns(_count_payload_shapes(lines)).withColumn(
        "declared", declared_fields
    )
    field_counts = (
        shapes.withColumn("field_name", explode(array_union("present", "declared")))
        .groupBy(
            *PARTITION_COLUMNS,
            field_name,
            array_contains("declared", field_name).alias("declared"),
        )
        .agg(
            count_lines_with_field("present").alias("present"),
            count_lines_with_field("filled").alias("filled"),
        )
    )
    totals = shapes.groupBy(*PARTITION_COLUMNS).agg(F.sum("count").alias("total"))
    return field_counts.join(totals, list(PARTITION_COLUMNS)).select(
        *PARTITION_COLUMNS,
        field_name,
        "declared",
        col("filled").alias("filled_lines"),
        (col("present") - col("filled")).alias("null_lines"),
        (col("total") - col("present")).alias("absent_lines"),
    )


def _count_payload_shapes(lines: DataFrame) -> DataFrame:
    """Count lines per file and payload shape: all keys (``present``) and non-null keys (``filled``).

    Nearly all lines share a few shapes, so aggregating first keeps the later explode small.
    """
    line = col("line")
    is_fast_path = col("usual")
    payload = col("record.payload")
    matches_pattern = _by_feed(
        lambda feed: line.rlike(rf"\A{fast_path_record_pattern(feed)}\z")
    )
    flagged = lines.withColumn("usual", matches_pattern)
    parsed = with_json_object(
        flagged, "record", when(~is_fast_path, line), "payload map<string, string>"
    )
    payload_keys = {
        "present": map_keys(payload),
        "filled": map_keys(map_filter(payload, lambda _, value: value.isNotNull())),
    }
    with_keys = parsed.withColumns(
        {
            name: when(is_fast_path, _declared_fields()).otherwise(keys)
            for name, keys in payload_keys.items()
        }
    )
    valid_lines = with_pushdown_barrier(with_keys, *payload_keys).filter(
        col("present").isNotNull()
    )
    return valid_lines.groupBy("file_path", *payload_keys).count()


def _declared_fields() -> Column:
    return _by_feed(lambda feed: lit(list(feed.payload)))


def _by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    return coalesce(*[when(_is_in_feed_path(feed), build_expr(feed)) for feed in FEEDS])


def _is_in_feed_path(feed: Feed) -> Column:
    return col("file_path").startswith(f"{feed.source}/")
