"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in a data directory."""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import FEEDS, QUOTES, TRADES, Feed
from tickloom.operators.ticks import to_ticks
from tickloom.sources import files

BAR_SCHEMA = (
    "window_start timestamp, window_end timestamp, symbol string, avg_price double, "
    "price_volatility double, min_price double, max_price double, total_volume double, "
    "tick_count bigint, source string"
)
AUDIT_SCHEMA = (
    "run_id string, run_at timestamp, dataset string, check_name string, table_name string, "
    "column_name string, severity string, failures bigint"
)
SCHEMAS = {
    "trade_messages": (
        "message_id bigint, received_at timestamp, session_id bigint, stream_name string, "
        "message string"
    ),
    "quote_responses": (
        "response_id bigint, polled_at timestamp, poller_id bigint, requested_symbol string, "
        "http_status int, body string"
    ),
    "watchlists": "watchlist_id bigint, source string, symbols string",
    "bronze_lines": "line_id bigint, file_path string, line string",
    "bronze_trades": TRADES.record_schema,
    "bronze_quotes": QUOTES.record_schema,
    "price_aggregates": BAR_SCHEMA,
    "price_lookups": "lookup_id bigint, symbol string, start_at timestamp, end_at timestamp",
    "check_results": AUDIT_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the declared schema of ``table``."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_aggregates")


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's Bronze table. All rows belong to that feed, regardless of their ``source``."""
    return read_table(
        spark, data_dir, "bronze_trades" if feed is TRADES else "bronze_quotes"
    )


def read_ticks(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    *payload_fields: str,
) -> DataFrame:
    """Read the feeds' Bronze tables as ticks, retaining the given ``payload_fields``."""
    tick_dfs = [
        to_ticks(read_records(spark, data_dir, feed), feed, *payload_fields)
        for feed in feeds
    ]
    return reduce(DataFrame.unionByName, tick_dfs)


def read_stream_with_schema(
    spark: SparkSession, path: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream, oldest files first.

    Without ``max_batch_bytes``, each micro-batch includes all unprocessed files.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no table at {path}")
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(re.sub(r"([^/]+\.parquet)$", r"{\1}", path))
