"""Uptime intervals of continuous traffic per subscription, used to find outages and reconnects."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import MINUTE, period_index, add_interval, utc_date
from tickloom.operators.sequences import with_session_start
from tickloom.sources.merge import finish_interrupted_merge, merge
from tickloom.sources.table import ParquetTable
from tickloom.streaming.runtime import StreamRun

# The maximum time a listener waits before reconnecting.
MAX_RECONNECT_GAP = MINUTE

_SESSION_KEY = ["stream_name", "session_id"]
_SCHEMA = (
    "stream_name string, session_id bigint, first_at timestamp, last_at timestamp, "
    "messages bigint, end_date date"
)


def read_stretches(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per uptime interval, including intervals that are still open."""
    return (
        _uptime_intervals_table(spark, location)
        .read()
        .groupBy("stream_name", "first_at", "last_at")
        .agg(F.sum("messages").alias("messages"), count("*").alias("sessions"))
    )


def start_feed_uptime(
    messages: DataFrame,
    location: str,
    run: StreamRun,
    max_pause: timedelta = MAX_RECONNECT_GAP,
) -> StreamingQuery:
    """Maintain each subscription's uptime intervals, split at gaps longer than ``max_pause``.

    The ``stretches`` table has one row per interval and listener session. It is partitioned by
    interval end date, so a batch reads only the intervals it could still extend.
    """
    table = _uptime_intervals_table(messages.sparkSession, location)

    def combine(existing: DataFrame, spans: DataFrame) -> DataFrame:
        return _merge_uptime_intervals(
            existing.drop("end_date").unionByName(spans), max_pause
        )

    def upsert(batch: DataFrame, load_id: str) -> None:
        min_date = batch.select(
            utc_date(add_interval(F.min("received_at"), -max_pause))
        ).first()[0]
        if min_date is not None:
            finish_interrupted_merge(table)
            partitions = [
                name for name in table.entries() if name >= f"end_date={min_date}"
            ]
            merge(
                table,
                _aggregate_session_spans(batch, max_pause),
                combine,
                load_id,
                partitions,
            )

    traffic = messages.filter(col("stream_name").isNotNull()).select(
        *_SESSION_KEY, "received_at"
    )
    return run.start_loads(traffic, upsert)


def _aggregate_session_spans(traffic: DataFrame, max_pause: timedelta) -> DataFrame:
    """Pre-aggregate messages into one span per session and time bucket of width ``max_pause``.

    No gap within a bucket can exceed ``max_pause``. Pre-aggregating keeps the downstream cost
    independent of a subscription's message rate.
    """
    buckets = traffic.groupBy(
        *_SESSION_KEY, period_index("received_at", max_pause).alias("slot")
    )
    return buckets.agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        count("*").alias("messages"),
    ).drop("slot")


def _merge_uptime_intervals(spans: DataFrame, max_pause: timedelta) -> DataFrame:
    """Return the message count per session and uptime interval, with the full interval's bounds."""
    sessions = (
        with_session_start(spans, ["stream_name"], "first_at", "last_at", max_pause)
        .groupBy(*_SESSION_KEY, col("run_start").alias("first_at"))
        .agg(F.max("last_at").alias("last_at"), F.sum("messages").alias("messages"))
    )
    intervals = sessions.withColumn(
        "last_at", F.max("last_at").over(Window.partitionBy("first_at", "stream_name"))
    )
    return intervals.withColumn("end_date", utc_date("last_at"))


def _uptime_intervals_table(spark: SparkSession, location: str) -> ParquetTable:
    return ParquetTable(spark, location, "stretches", _SCHEMA, ["end_date"])
