"""Price-jump alerts, triggered by the trade that pushes a minute's range over the threshold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import TRADES
from tickloom.functions.clock import HOUR, SECOND, period_index
from tickloom.functions.market import JUMP_THRESHOLD_PCT, change_pct, range_pct
from tickloom.operators.dedupe import first_per_key
from tickloom.operators.joins import lookup_join, null_safe_anti_join
from tickloom.operators.parsing import MESSAGE_ORDER, parse_trades
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.operators.ticks import payloads_to_ticks, with_window_start
from tickloom.session import cached
from tickloom.sources.merge import finish_interrupted_merge, merge
from tickloom.sources.table import ParquetTable
from tickloom.streaming.runtime import StreamRun

_ALERT_SCHEMA = (
    "symbol string, window_start timestamp, message_id bigint, alerted_at timestamp, "
    "min_price double, max_price double, price_range_pct double, epoch_hour bigint"
)
_RANGE_SCHEMA = (
    "symbol string, window_start timestamp, low double, high double, epoch_hour bigint"
)


def alerts_table(spark: SparkSession, location: str) -> ParquetTable:
    return ParquetTable(
        spark, location, "price_jump_alerts", _ALERT_SCHEMA, ["epoch_hour"]
    )


def read_alerts(spark: SparkSession, location: str) -> DataFrame:
    return alerts_table(spark, location).read().drop("epoch_hour")


def start_price_jump_alerts(
    messages: DataFrame,
    location: str,
    run: StreamRun,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> StreamingQuery:
    """Append at most one alert per symbol and minute to ``price_jump_alerts``.

    Alerts are emitted without waiting for the minute to end. Arbitrarily late trades can still
    trigger one, so each minute's low and high are stored in the ``minute_extremes`` table rather
    than in unbounded streaming state. Alerts are written before the price ranges and both writes
    are idempotent, so a failure between them causes no data loss or duplicates.
    """
    spark = messages.sparkSession
    alerts = alerts_table(spark, location)
    ranges = ParquetTable(
        spark, location, "minute_extremes", _RANGE_SCHEMA, ["epoch_hour"]
    )
    ticks = with_window_start(
        payloads_to_ticks(parse_trades(messages), TRADES, *MESSAGE_ORDER)
    )
    valid_ticks = ticks.filter(col("price") > 0).select(
        *ASSET_MINUTE_KEY, *MESSAGE_ORDER, "price"
    )

    def emit_alerts(batch: DataFrame, _: str) -> None:
        finish_interrupted_merge(ranges)
        with cached(batch) as trades, cached(
            _aggregate_price_ranges(trades, "price", "price")
        ) as new:
            hours = ranges.partitions_of(new)
            with cached(
                _find_crossing_minutes(ranges.read(hours), new, threshold_pct)
            ) as minutes:
                crossings = _find_first_crossings(trades, minutes, threshold_pct)
                alerts.append(
                    null_safe_anti_join(crossings, alerts.read(hours), ASSET_MINUTE_KEY)
                )
            merge(ranges, new, _merge_price_ranges, partitions=hours)

    return run.start_loads(valid_ticks, emit_alerts)


def _merge_price_ranges(known: DataFrame, new: DataFrame) -> DataFrame:
    return _aggregate_price_ranges(known.unionByName(new), "low", "high")


def _aggregate_price_ranges(df: DataFrame, low: str, high: str) -> DataFrame:
    ranges = df.groupBy(*ASSET_MINUTE_KEY).agg(
        F.min(low).alias("low"), F.max(high).alias("high")
    )
    return ranges.withColumn("epoch_hour", period_index("window_start", HOUR))


def _crosses_threshold(low: Column, high: Column, threshold_pct: float) -> Column:
    """Return whether the price range newly exceeds the threshold.

    The current range is ``min_price`` to ``max_price``; the previous one is ``low`` to ``high``.
    """
    already_exceeded = coalesce(change_pct(low, high) > threshold_pct, lit(False))
    return (range_pct() > threshold_pct) & ~already_exceeded


def _find_crossing_minutes(
    known: DataFrame, new: DataFrame, threshold_pct: float
) -> DataFrame:
    """Return the minutes that ``new`` pushes over the threshold, with their ``known`` ranges."""
    updates = new.select(
        *ASSET_MINUTE_KEY, col("low").alias("least"), col("high").alias("greatest")
    )
    merged = updates.join(known, list(ASSET_MINUTE_KEY), "left").withColumns(
        {"min_price": least("low", "least"), "max_price": greatest("high", "greatest")}
    )
    crossings = merged.filter(
        _crosses_threshold(col("low"), col("high"), threshold_pct)
    )
    return crossings.select(*ASSET_MINUTE_KEY, "low", "high")


def _find_first_crossings(
    trades: DataFrame, minutes: DataFrame, threshold_pct: float
) -> DataFrame:
    """Find the first trade to cross the threshold in each of ``minutes``.

    Trades are deduplicated by price, since only the first at each price can change the low or high.
    """
    candidates = lookup_join(trades, minutes, ASSET_MINUTE_KEY)
    preceding_ranges = with_preceding_aggregates(
        first_per_key(candidates, [*ASSET_MINUTE_KEY, "price"], MESSAGE_ORDER),
        ASSET_MINUTE_KEY,
        MESSAGE_ORDER,
        [period_index("received_at", SECOND)],
        batch_low=(F.min, col("price")),
        batch_high=(F.max, col("price")),
    )
    prev_low = least("low", "batch_low")
    prev_high = greatest("high", "batch_high")
    running_ranges = preceding_ranges.withColumns(
        {
            "min_price": least(prev_low, "price"),
            "max_price": greatest(prev_high, "price"),
        }
    )
    return running_ranges.filter(
        _crosses_threshold(prev_low, prev_high, threshold_pct)
    ).select(
        *ASSET_MINUTE_KEY,
        "message_id",
        col("received_at").alias("alerted_at"),
        "min_price",
        "max_price",
        range_pct().alias("price_range_pct"),
        period_index("window_start", HOUR).alias("epoch_hour"),
    )
