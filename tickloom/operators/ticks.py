"""Ticks: the typed, timestamped schema shared by both feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.feeds import Feed
from tickloom.functions.clock import MINUTE, floor_time, from_epoch_millis
from tickloom.functions.columns import with_pushdown_barrier
from tickloom.functions.text import to_number
from tickloom.operators.records import unwrap_envelope


def to_ticks(records: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Convert records with a non-null symbol to ticks, keeping ``extra_cols`` from the payload.

    Unparseable timestamps and numbers become null; their rows are not dropped.
    """
    return payloads_to_ticks(unwrap_envelope(records), feed, *extra_cols)


def payloads_to_ticks(payloads: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Convert already flattened payloads to ticks; see :func:`to_ticks`."""
    event_time = (
        from_epoch_millis(col(feed.time_field))
        if feed.time_field
        else col("ingested_at")
    )
    return payloads.filter(col("symbol").isNotNull()).select(
        lit(feed.source).alias("source"),
        event_time.alias("event_time"),
        "symbol",
        to_number(col("price")).alias("price"),
        to_number(col(feed.quantity_field)).alias("quantity"),
        *extra_cols,
    )


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null ``event_time``."""
    return with_pushdown_barrier(ticks, "event_time").filter(
        col("event_time").isNotNull()
    )


def with_window_start(ticks: DataFrame, bar_duration: timedelta = MINUTE) -> DataFrame:
    """Add the ``window_start`` of each tick's bar, dropping ticks with a null ``event_time``."""
    return filter_timestamped_ticks(ticks).withColumn(
        "window_start", floor_time("event_time", bar_duration)
    )
