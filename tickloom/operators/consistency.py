"""Consistency checks within the quote feed, across feeds, and between Bronze and Silver."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    struct,
    when,
)

from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.clock import (
    MILLISECOND,
    MINUTE,
    floor_time,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import change_pct
from tickloom.functions.text import to_number
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.joins import lookup_join
from tickloom.operators.records import unwrap_envelope
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.ticks import (
    filter_timestamped_ticks,
    to_ticks,
    with_window_start,
)
from tickloom.session import checkpoint_df


def check_quote_consistency(
    records: DataFrame, tolerance_pct: float = 0.01
) -> DataFrame:
    """Count percent change mismatches and cumulative volume drops per symbol and trading day."""
    group_keys = ["symbol", "latest_trading_day"]
    reported_change = to_number(regexp_replace("change_percent", r"%\z", ""))
    previous_close = to_number(col("previous_close"))
    is_mismatch = (
        F.abs(reported_change - change_pct(previous_close, to_number(col("price"))))
        > tolerance_pct
    )
    quotes = (
        unwrap_envelope(records)
        .filter(all_not_null(*group_keys))
        .groupBy(
            *group_keys,
            "ingested_at",
            when(col("ingested_at").isNotNull(), to_number(col("volume"))).alias(
                "volume"
            ),
            previous_close.alias("previous_close"),
            is_mismatch.alias("wrong"),
        )
        .agg(count("*").alias("copies"))
    )
    # Break timestamp ties by volume so that simultaneous quotes do not cause false volume drops.
    quotes = with_preceding_aggregates(
        quotes,
        group_keys,
        ["ingested_at", "volume"],
        [period_index("ingested_at", 10 * MINUTE)],
        peak=(F.max, col("volume")),
    )
    conditions = {
        "uncheckable": col("wrong").isNull(),
        "wrong_change": col("wrong"),
        "volume_drops": col("volume") < col("peak"),
    }
    daily_counts = quotes.groupBy(*group_keys).agg(
        F.sum("copies").alias("quotes"),
        count_distinct("previous_close").alias("previous_closes"),
        *[
            F.sum(when(cond, col("copies")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ],
    )
    return daily_counts.select(
        *group_keys,
        "quotes",
        "uncheckable",
        "wrong_change",
        "previous_closes",
        "volume_drops",
    )


def compute_cross_feed_divergence(
    trade_records: DataFrame, quote_records: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compare each quote of a traded symbol with the latest trade at most ``max_age`` before it.

    The as-of join avoids generating quote-trade pairs. Trades and quotes are unioned into one
    timeline per symbol, with at most one row per millisecond, and the latest trade is forward-filled.
    """
    has_positive_price = col("price") > 0
    trades = filter_timestamped_ticks(
        to_ticks(trade_records, TRADES, "trade_id")
    ).filter(has_positive_price)
    quotes = to_ticks(quote_records, QUOTES)
    common_symbols = (
        trades.select("symbol")
        .distinct()
        .join(quotes.select("symbol").distinct(), "symbol")
    )
    common_symbols = checkpoint_df(common_symbols)

    quotes = filter_timestamped_ticks(
        lookup_join(quotes, common_symbols, ["symbol"], "semi")
    ).filter(has_positive_price)
    quotes = quotes.select("symbol", "event_time", "price").distinct()
    quotes = checkpoint_df(quotes.toDF("symbol", "quoted_at", "quote_price"))
    quotes = quotes.withColumn("moment", floor_time("quoted_at", MILLISECOND))
    latest_trades = _get_trades_as_of_quotes(
        lookup_join(trades, common_symbols, ["symbol"], "semi"), quotes
    )

    is_recent = micros_between("trade.event_time", "quoted_at") <= to_micros(max_age)
    matched_trade = when(is_recent, col("trade"))
    return quotes.join(latest_trades, ["moment", "symbol"]).select(
        "symbol",
        "quoted_at",
        "quote_price",
        matched_trade["event_time"].alias("traded_at"),
        matched_trade["price"].alias("trade_price"),
        (col("quote_price") / matched_trade["price"]).alias("ratio"),
    )


def _get_trades_as_of_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest ``trade`` at or before each quote ``moment``."""
    trade_events = trades.select(
        "symbol",
        col("event_time").alias("moment"),
        struct("event_time", "trade_id", "price").alias("trade"),
    )
    timeline = (
        trade_events.unionByName(quotes, allowMissingColumns=True)
        .groupBy("moment", "symbol")
        .agg(F.max("trade").alias("trade"), count("quoted_at").alias("quotes"))
    )
    time_blocks = [period_index("moment", 10 * MINUTE)]
    timeline = with_preceding_aggregates(
        timeline, ["symbol"], ["moment"], time_blocks, past=(F.max, col("trade"))
    )
    quote_events = timeline.filter(col("quotes") > 0)
    return quote_events.select(
        "symbol", "moment", coalesce("trade", "past").alias("trade")
    )


def reconcile_bars(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile stored bars with their underlying ticks on dates where a source has both."""
    tick_rows = with_window_start(ticks).select(*BAR_KEY, lit(True).alias("is_tick"))
    bar_rows = bars.filter(all_not_null(*BAR_KEY)).select(*BAR_KEY, "tick_count")
    minute_counts = (
        tick_rows.unionByName(bar_rows, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            count("is_tick").alias("bronze_ticks"),
            count_if(col("is_tick").isNull()).alias("silver_rows"),
            F.max("tick_count").alias("silver_ticks"),
        )
    )
    minute_counts = checkpoint_df(minute_counts).withColumn(
        "date", utc_date("window_start")
    )
    bronze_ticks = col("bronze_ticks")
    silver_rows = col("silver_rows")
    common_dates = (
        minute_counts.groupBy("source", "date")
        .agg(((F.max(bronze_ticks) > 0) & (F.max(silver_rows) > 0)).alias("in_both"))
        .filter("in_both")
    )
    status = (
        when(silver_rows == 0, "missing")
        .when(bronze_ticks == 0, "extra")
        .when(silver_rows > 1, "doubled")
        .when(col("silver_ticks") == bronze_ticks, "match")
        .otherwise("differs")
    )
    comparable = lookup_join(
        minute_counts, checkpoint_df(common_dates), ["source", "date"], "semi"
    )
    return comparable.drop("date").withColumn("status", status)
