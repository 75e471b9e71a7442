"""Aggregate ticks into bars and candles per symbol and time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    max_by,
    min_by,
    raise_error,
    row_number,
    stddev_samp,
    struct,
    when,
)

from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    from_epoch_millis,
    period_index,
    add_interval,
)
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import total_volume
from tickloom.functions.moments import pooled_mean, pooled_stddev
from tickloom.functions.text import to_number
from tickloom.operators.dedupe import TRADE_DEDUPE_ORDER, first_per_key, sort_key
from tickloom.operators.records import unwrap_envelope
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.ticks import payloads_to_ticks, to_ticks, with_window_start

BAR_KEY = ("source", "symbol", "window_start")
MEASURES = (
    "avg_price",
    "price_volatility",
    "min_price",
    "max_price",
    "total_volume",
    "tick_count",
)
BAR_COLUMNS = ("window_start", "window_end", "symbol", *MEASURES, "source")


def make_bars(
    ticks: DataFrame,
    length: timedelta = MINUTE,
    by: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Build one bar per source, symbol, window and ``by`` columns, with any extra ``measures``.

    The mean is not volume-weighted, volatility is the sample standard deviation of the prices, and
    the tick count includes ticks with a null price.
    """
    bars = (
        with_window_start(ticks, length)
        .groupBy(*BAR_KEY, *by)
        .agg(
            avg("price").alias("avg_price"),
            stddev_samp("price").alias("price_volatility"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            total_volume("quantity").alias("total_volume"),
            F.count("*").alias("tick_count"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    bars_with_end = bars.withColumn("window_end", add_interval("window_start", length))
    return bars_with_end.select(*BAR_COLUMNS, *by, *measures)


def notional() -> Column:
    """Sum the traded value (price times quantity), as an extra measure for :func:`make_bars`."""
    return F.sum(col("price") * col("quantity"))


def make_mergeable_bars(
    ticks: DataFrame,
    length: timedelta = MINUTE,
    by: Sequence[str] = (),
    **measures: Column
) -> DataFrame:
    """Build bars for one batch of ticks, with the counts that :func:`combine_bars` needs."""
    bars = make_bars(ticks, length, by, priced_ticks=F.count("price"), **measures)
    return bars.withColumn("deliveries", lit(1).cast("bigint"))


def combine_bars(stored_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Merge mergeable ``new_bars`` into ``stored_bars``, as if recomputed from all ticks.

    Bars without new ticks are unchanged. Bars from a full rebuild lack ``priced_ticks``, so adding
    ticks to one with a non-null mean fails the job rather than corrupting its statistics.
    """
    updated_keys = new_bars.select(*BAR_KEY, lit(True).alias("_touched"))
    flagged_bars = stored_bars.join(updated_keys, list(BAR_KEY), "left")
    unchanged_bars = flagged_bars.filter(col("_touched").isNull()).drop("_touched")
    partial_bars = flagged_bars.filter("_touched").unionByName(
        new_bars, allowMissingColumns=True
    )
    return unchanged_bars.unionByName(
        merge_partial_bars(partial_bars), allowMissingColumns=True
    )


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars into one mergeable bar per source, symbol and window."""
    rebuilt_bar_error = raise_error(
        "ticks cannot be added to a rebuilt bar; rebuild its source instead"
    )
    priced_ticks = when(
        col("avg_price").isNotNull(), coalesce("priced_ticks", rebuilt_bar_error)
    )
    return partial_bars.groupBy(*BAR_KEY).agg(
        F.max("window_end").alias("window_end"),
        *_pooled_measures(priced_ticks),
        coalesce(F.sum(priced_ticks), lit(0)).alias("priced_ticks"),
        F.sum(coalesce("deliveries", lit(1))).alias("deliveries"),
    )


def _pooled_measures(priced_ticks: Column) -> list[Column]:
    mean = col("avg_price")
    return [
        pooled_mean(priced_ticks, mean).alias("avg_price"),
        pooled_stddev(priced_ticks, mean, col("price_volatility")).alias(
            "price_volatility"
        ),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        total_volume("total_volume").alias("total_volume"),
        F.sum("tick_count").alias("tick_count"),
    ]


def roll_up(bars: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Roll bars up into longer windows, matching the statistics of the underlying ticks.

    Exact duplicates are removed, and bars without a price or ticks are excluded.
    """
    valid_bars = bars.filter(
        all_not_null("symbol", "window_start", "avg_price") & (bars.tick_count > 0)
    )
    return (
        valid_bars.distinct()
        .groupBy(
            "source", "symbol", floor_time("window_start", length).alias("window_start")
        )
        .agg(F.count("*").alias("bars"), *_pooled_measures(col("tick_count")))
    )


def get_latest_bars(bars: DataFrame, count: int = 20) -> DataFrame:
    """Return the ``count`` most recent bars across all sources, with their rank in ``place``."""
    tiebreakers = ["symbol", "source", "tick_count", *MEASURES[:-1], "window_end"]
    sort_order = [desc_nulls_last("window_start"), *map(asc_nulls_last, tiebreakers)]
    rank = row_number().over(Window.orderBy(*sort_order))
    return bars.orderBy(*sort_order).limit(count).select(rank.alias("place"), "*")


def make_deduplicated_bars(records: DataFrame, length: timedelta = MINUTE) -> DataFrame:
    """Build bars from deduplicated trades, reporting replayed ticks and volume separately.

    A replay is assigned to a bar by its own trade time, which may differ from the original's.
    """
    trades = unwrap_envelope(records)
    has_key = all_not_null(*TRADES.key)
    window_start = floor_time(from_epoch_millis(col("trade_time_ms")), length)
    # Pre-aggregate to one row per trade and bar, regardless of the number of duplicates.
    grouped_trades = (
        trades.filter(has_key)
        .groupBy("trade_id", "symbol", window_start)
        .agg(
            F.min(sort_key(TRADE_DEDUPE_ORDER)).alias("first"),
            F.count("*").alias("copies"),
            F.sum(to_number(col("quantity"))).alias("copied_volume"),
        )
    )
    is_original = col("first") == F.min("first").over(
        Window.partitionBy("trade_id", "symbol")
    )
    grouped_trades = grouped_trades.select(
        *TRADES.key, "first.*", "copies", "copied_volume", is_original.alias("kept")
    )
    null_key_trades = trades.filter(~has_key).withColumns(
        {"copies": lit(1), "kept": lit(True)}
    )
    all_trades = grouped_trades.unionByName(null_key_trades, allowMissingColumns=True)
    ticks = payloads_to_ticks(
        all_trades, TRADES, "copies", "copied_volume", "kept"
    ).withColumns(
        {name: when(col("kept"), col(name)) for name in ("price", "quantity")}
    )

    replayed_volume = col("copied_volume") - coalesce("quantity", lit(0.0))
    bars = make_bars(
        ticks,
        length,
        kept_ticks=count_if("kept"),
        replayed_ticks=F.sum("copies") - count_if("kept"),
        replayed_volume=coalesce(F.sum(replayed_volume), lit(0.0)),
    )
    non_empty_bars = bars.withColumn("tick_count", col("kept_ticks")).filter(
        col("tick_count") > 0
    )
    return non_empty_bars.select(
        "symbol", "window_start", *MEASURES, "replayed_ticks", "replayed_volume"
    )


def make_trade_candles(records: DataFrame, length: timedelta = 5 * MINUTE) -> DataFrame:
    """Build OHLC candles with VWAP and buy/sell volume from deduplicated trades."""
    keyed_trades = (
        unwrap_envelope(records).drop("source").filter(all_not_null(*TRADES.key))
    )
    trades = first_per_key(keyed_trades, TRADES.key, TRADE_DEDUPE_ORDER)
    ticks = with_window_start(
        payloads_to_ticks(trades, TRADES, "trade_id", "is_buyer_maker"), length
    )
    price = col("price")
    quantity = col("quantity")
    is_sell = col("is_buyer_maker")
    ordering_key = struct("event_time", "trade_id")
    return (
        ticks.filter((price > 0) & (quantity > 0))
        .groupBy("symbol", "window_start")
        .agg(
            min_by(price, ordering_key).alias("open_price"),
            F.max(price).alias("high_price"),
            F.min(price).alias("low_price"),
            max_by(price, ordering_key).alias("close_price"),
            F.count("*").alias("trades"),
            F.sum(quantity).alias("volume"),
            (notional() / F.sum(quantity)).alias("vwap"),
            F.sum(when(~is_sell, quantity).otherwise(0.0)).alias("buy_volume"),
            F.sum(when(is_sell, quantity).otherwise(0.0)).alias("sell_volume"),
        )
    )


def compute_quote_volume_increments(records: DataFrame) -> DataFrame:
    """Compute the cumulative quote volume per minute and its additive increments.

    The cumulative volume resets each trading day, and a stale quote never lowers it.
    """
    partition_keys = ["symbol", "latest_trading_day"]
    ticks = with_window_start(to_ticks(records, QUOTES, "latest_trading_day"))
    minute_volumes = (
        ticks.filter(all_not_null(*partition_keys) & (col("quantity") >= 0))
        .groupBy(*partition_keys, "window_start")
        .agg(F.max("quantity").alias("volume"))
    )
    buckets = [period_index("window_start", DAY)]
    minute_volumes = with_preceding_aggregates(
        minute_volumes,
        partition_keys,
        ["window_start"],
        buckets,
        before=(F.max, col("volume")),
    )
    running_volume = greatest("volume", "before")
    return minute_volumes.select(
        *partition_keys,
        "window_start",
        running_volume.alias("running_volume"),
        (running_volume - coalesce("before", lit(0.0))).alias("minute_volume"),
    )
