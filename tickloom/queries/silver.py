"""Queries for ticks, bars and Silver table maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import FEEDS, QUOTES, TRADES, Feed
from tickloom.operators import bars
from tickloom.operators.records import with_ingest_hour
from tickloom.plans.silver import merge_daily_batches, bronze_to_silver
from tickloom.plans.warehouse import sync_warehouse
from tickloom.session import run_together, new_scratch_dir
from tickloom.sources.bronze import Bronze
from tickloom.sources.inputs import read_bars, read_table, read_ticks
from tickloom.sources.silver import Silver


def normalized_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize trades and quotes into a single DataFrame of typed ticks.

    Event time is the exchange timestamp for trades and the ingestion timestamp for quotes.
    Unparseable values become null.
    """
    return read_ticks(spark, data_dir)


def trade_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade ticks, using the exchange timestamp as event time."""
    return read_ticks(spark, data_dir, [TRADES])


def quote_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quote ticks, timestamped at ingestion, with cumulative daily volume as quantity."""
    return read_ticks(spark, data_dir, [QUOTES])


def silver_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both feeds into one-minute bars.

    Duplicate and late ticks are included. Minutes without ticks produce no bar.
    """
    return bars.make_bars(normalized_ticks(spark, data_dir))


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute bars, summing quantity as the volume."""
    return bars.make_bars(trade_ticks(spark, data_dir))


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quotes into one-minute bars, taking the maximum cumulative volume."""
    return bars.make_bars(quote_ticks(spark, data_dir))


def silver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each feed's bars to a new Silver table and read all sources as one DataFrame."""
    silver = Silver(spark, new_scratch_dir(spark, "silver"))
    for feed in FEEDS:
        silver.replace_source(feed, bars.make_bars(read_ticks(spark, data_dir, [feed])))
    return silver.read()


def silver_replace_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite Silver's quote bars with bars built from Bronze quotes and return the table."""
    silver = _restore_silver(spark, data_dir)
    silver.replace_source(QUOTES, quote_bars(spark, data_dir))
    return silver.read()


def silver_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite Silver's trade bars, adding a ``notional`` column, and return the table.

    Schema evolution adds the column without rewriting the other rows, where it reads as null.
    """
    silver = _restore_silver(spark, data_dir)
    bars_with_notional = bars.make_bars(
        trade_ticks(spark, data_dir), notional=bars.notional()
    )
    silver.replace_source(TRADES, bars_with_notional)
    return silver.read()


def bronze_to_silver_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver's trade bars from the Bronze files and return the table.

    A full refresh of the source picks up late-arriving trades and is idempotent.
    """
    return _rebuild_silver(spark, data_dir, TRADES)


def bronze_to_silver_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver's quote bars from the Bronze files and return the table.

    Bars from other sources are unchanged.
    """
    return _rebuild_silver(spark, data_dir, QUOTES)


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver incrementally from Bronze trades, one ingest date at a time.

    Each daily batch merges late trades into existing bars without rereading earlier batches.
    """
    records = with_ingest_hour(read_table(spark, data_dir, "bronze_trades"))
    silver = merge_daily_batches(
        records, TRADES.source, new_scratch_dir(spark, "silver")
    )
    return silver.read().select(*bars.BAR_COLUMNS, "deliveries")


def silver_warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync both feeds' bars to the warehouse table and return the action taken for each bar.

    A manually maintained copy accumulates missing, duplicate and stale bars.
    """
    silver = Silver(spark, new_scratch_dir(spark, "silver"))
    load_silver = partial(silver.load, silver_bars(spark, data_dir))
    warehouse, _ = run_together(
        spark, [partial(_restore_silver, spark, data_dir), load_silver]
    )
    return sync_warehouse(spark, silver.location, warehouse.location)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent bars.

    Useful as a quick freshness check on the last load.
    """
    return bars.get_latest_bars(read_bars(spark, data_dir))


def hourly_bar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute bars into hourly bars whose statistics match the underlying ticks.

    Averaging per-minute means and standard deviations would overweight minutes with few ticks.
    """
    hourly_bars = bars.roll_up(read_bars(spark, data_dir))
    return hourly_bars.withColumnRenamed("window_start", "hour_start")


def deduped_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bars from deduplicated trades, with the count and volume of replayed duplicates.

    Standard bars count every Bronze record, so this measures how much duplicates inflate them.
    """
    return bars.make_deduplicated_bars(read_table(spark, data_dir, "bronze_trades"))


def trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute OHLCV candles from deduplicated trades.

    Unlike bars, candles include open and close prices, VWAP, and buy and sell volume.
    """
    return bars.make_trade_candles(read_table(spark, data_dir, "bronze_trades"))


def quote_volume_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative daily quote volume to per-minute increments.

    Unlike the cumulative total, the increments are additive, like trade volume.
    """
    return bars.compute_quote_volume_increments(
        read_table(spark, data_dir, "bronze_quotes")
    )


def _restore_silver(spark: SparkSession, data_dir: str) -> Silver:
    silver = Silver(spark, new_scratch_dir(spark, "silver"))
    silver.load(read_bars(spark, data_dir))
    return silver


def _rebuild_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    bronze = Bronze(spark, new_scratch_dir(spark, "bronze"))
    load_bronze = partial(
        bronze.import_lines, read_table(spark, data_dir, "bronze_lines"), [feed]
    )
    silver, _ = run_together(
        spark, [partial(_restore_silver, spark, data_dir), load_bronze]
    )
    return bronze_to_silver(spark, feed.source, bronze.root, silver.location).read()
