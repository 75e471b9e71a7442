"""Moving average and volatility of trade prices, updated incrementally from the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, window
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import TRADES
from tickloom.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
)
from tickloom.functions.moments import pooled_mean, pooled_stddev
from tickloom.operators.parsing import parse_trades
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.operators.ticks import payloads_to_ticks
from tickloom.sources.merge import read_committed_rows, merge
from tickloom.sources.table import ParquetTable
from tickloom.streaming.runtime import StreamRun, format_duration

_SCHEMA = (
    "symbol string, window_start timestamp, window_end timestamp, tick_count bigint, "
    "avg_price double, price_volatility double, epoch_hour bigint"
)


def read_moving_stats(spark: SparkSession, location: str) -> DataFrame:
    return read_committed_rows(_moving_stats_table(spark, location)).drop("epoch_hour")


def start_moving_stats(
    messages: DataFrame,
    location: str,
    run: StreamRun,
    length: timedelta = 5 * MINUTE,
    max_delay: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain sliding-window mean and volatility in ``moving_stats``, with a one-minute slide.

    A trade is included if its event time is within ``max_delay`` of its arrival time, in either
    direction. The query is stateless: each batch is merged into the stored windows exactly once,
    so batches may arrive in any order. The table is partitioned by hour, and a live batch affects
    at most two partitions.
    """
    table = _moving_stats_table(messages.sparkSession, location)
    is_on_time = F.abs(micros_between("event_time", "received_at")) <= to_micros(
        max_delay
    )
    ticks = payloads_to_ticks(parse_trades(messages), TRADES, "received_at")

    def upsert(batch: DataFrame, load_id: str) -> None:
        merge(
            table,
            _aggregate_sliding_windows(batch, length),
            _merge_window_stats,
            load_id,
        )

    return run.start_loads(ticks.filter(col("price").isNotNull() & is_on_time), upsert)


def _aggregate_sliding_windows(ticks: DataFrame, length: timedelta) -> DataFrame:
    return (
        ticks.groupBy(
            "symbol",
            window("event_time", format_duration(length), format_duration(MINUTE)),
        )
        .agg(
            F.count("*").alias("tick_count"),
            avg("price").alias("avg_price"),
            stddev_samp("price").alias("price_volatility"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .withColumn("epoch_hour", period_index("window_start", HOUR))
        .drop("window")
    )


def _merge_window_stats(stored: DataFrame, new: DataFrame) -> DataFrame:
    count = col("tick_count")
    mean = col("avg_price")
    windows = stored.unionByName(new).groupBy(
        *ASSET_MINUTE_KEY, "window_end", "epoch_hour"
    )
    return windows.agg(
        F.sum(count).alias("tick_count"),
        pooled_mean(count, mean).alias("avg_price"),
        pooled_stddev(count, mean, col("price_volatility")).alias("price_volatility"),
    )


def _moving_stats_table(spark: SparkSession, location: str) -> ParquetTable:
    return ParquetTable(spark, location, "moving_stats", _SCHEMA, ["epoch_hour"])
