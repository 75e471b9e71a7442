"""Queries that run each streaming job until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import QUOTES, TRADES, Feed
from tickloom.operators.bars import BAR_COLUMNS, MEASURES
from tickloom.operators.parsing import parse_trades
from tickloom.plans import refresh
from tickloom.plans.steps import NO_DELAY_RETRY_POLICY
from tickloom.session import new_scratch_dir
from tickloom.sources.bronze import Bronze
from tickloom.sources.inputs import read_table, read_stream_with_schema, table_path
from tickloom.sources.silver import Silver
from tickloom.streaming import (
    alerts,
    dedupe,
    ingest,
    latest_quotes,
    moving_stats,
    uptime,
)
from tickloom.streaming.runtime import StreamRun
from tickloom.streaming.silver import start_silver_updates


def stream_ingest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw trade messages into Bronze and return the ingested records.

    Non-trade messages, symbols outside the watchlist and duplicate trades are dropped.
    """
    return _ingest_feed(spark, data_dir, TRADES, "trade_messages")


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream quote poll responses into Bronze and return the ingested records.

    Failed, throttled, empty and duplicate responses are dropped, as are symbols outside the
    watchlist.
    """
    return _ingest_feed(spark, data_dir, QUOTES, "quote_responses")


def feeds_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both raw feeds through to Gold and return the fact table joined to its dimensions."""
    tables = ("trade_messages", "quote_responses", "watchlists")
    paths = [table_path(data_dir, table) for table in tables]
    gold = refresh.feeds_to_gold(
        spark, *paths, new_scratch_dir(spark, "lake"), retries=NO_DELAY_RETRY_POLICY
    )
    columns = ["price_tick_id", "symbol", "classe_ativo", "window_start", *MEASURES]
    return gold.star().with_dimensions().select(*columns, "price_range_pct")


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Bronze trade stream and return input and output row counts per trade.

    Each trade is emitted exactly once. Records with a null key are always emitted.
    """
    location = _run_stream_to_completion(
        spark, dedupe.start_record_dedupe, data_dir, "bronze_trades"
    )
    input_df = read_table(spark, data_dir, "bronze_trades")
    output_df = dedupe.unique_records_table(spark, location).read()
    return _count_input_output_rows(
        input_df.select("payload.*"), output_df.select("payload.*")
    )


def stream_dedupe_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trade messages with bounded state and return input and output counts per trade.

    Keys expire after ten minutes, so the stream's state does not grow indefinitely.
    """
    location = _run_stream_to_completion(
        spark, dedupe.start_bounded_dedupe, data_dir, "trade_messages"
    )
    input_df = parse_trades(read_table(spark, data_dir, "trade_messages"))
    return _count_input_output_rows(
        input_df, dedupe.recent_trades_table(spark, location).read()
    )


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived Bronze files, stream them into Silver and return the bars.

    Each new file is merged into the existing bars, no matter how late its ticks are.
    """
    lake = new_scratch_dir(spark, "lake")
    bronze_root = f"{lake}/bronze"
    location = f"{lake}/silver"
    Bronze(spark, bronze_root).import_lines(read_table(spark, data_dir, "bronze_lines"))
    run = StreamRun(f"{lake}/checkpoint")
    start_silver_updates(spark, bronze_root, location, run).awaitTermination()
    return Silver(spark, location).read().select(*BAR_COLUMNS)


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised by the trade stream when a minute's price range exceeds 10%.

    An alert fires on the trade that crosses the threshold, well before the next refresh.
    """
    location = _run_stream_to_completion(
        spark, alerts.start_price_jump_alerts, data_dir, "trade_messages"
    )
    return alerts.read_alerts(spark, location)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each symbol.

    An out-of-order quote never overwrites a newer one.
    """
    location = _run_stream_to_completion(
        spark, latest_quotes.start_latest_quotes, data_dir, "quote_responses"
    )
    return latest_quotes.read_latest_quotes(spark, location)


def stream_moving_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade price mean and volatility over five-minute windows sliding every minute."""
    location = _run_stream_to_completion(
        spark, moving_stats.start_moving_stats, data_dir, "trade_messages"
    )
    return moving_stats.read_moving_stats(spark, location)


def stream_feed_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals of continuous traffic for each subscription.

    Gaps between intervals indicate idle periods or reconnects.
    """
    location = _run_stream_to_completion(
        spark, uptime.start_feed_uptime, data_dir, "trade_messages"
    )
    return uptime.read_stretches(spark, location)


def _ingest_feed(
    spark: SparkSession, data_dir: str, feed: Feed, table: str
) -> DataFrame:
    lake = new_scratch_dir(spark, "lake")
    bronze = Bronze(spark, f"{lake}/bronze")
    run = StreamRun(f"{lake}/checkpoint")
    input_paths = table_path(data_dir, table), table_path(data_dir, "watchlists")
    ingest.start_ingest(
        spark, feed.source, *input_paths, bronze.root, run
    ).awaitTermination()
    return bronze.read_unwrapped(feed)


def _run_stream_to_completion(
    spark: SparkSession, start: Callable[..., StreamingQuery], data_dir: str, table: str
) -> str:
    """Run a streaming query over ``table`` to completion and return its new output path."""
    scratch_dir = new_scratch_dir(spark, "stream")
    stream_df = read_stream_with_schema(spark, table_path(data_dir, table), table)
    start(
        stream_df, f"{scratch_dir}/output", StreamRun(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    return f"{scratch_dir}/output"


def _count_input_output_rows(input_df: DataFrame, output_df: DataFrame) -> DataFrame:
    combined_df = input_df.select(
        *TRADES.key, lit(False).alias("is_output")
    ).unionByName(output_df.select(*TRADES.key, lit(True).alias("is_output")))
    return combined_df.groupBy(*TRADES.key).agg(
        count_if(~col("is_output")).alias("arrivals"),
        count_if("is_output").alias("passed"),
    )
