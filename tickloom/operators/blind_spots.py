"""Detect issues masked by pipeline rules: late trades, dropped quotes and symbol conflicts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lower,
    struct,
    trim,
    when,
)

from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.clock import MINUTE, floor_time, add_interval
from tickloom.functions.columns import all_not_null, with_pushdown_barrier
from tickloom.functions.market import (
    CRYPTO_CLASS,
    JUMP_THRESHOLD_PCT,
    asset_class,
    change_pct,
)
from tickloom.functions.text import to_number
from tickloom.operators.dedupe import QUOTE_DEDUPE_ORDER, first_per_key
from tickloom.operators.feed_health import REFRESH_INTERVAL
from tickloom.operators.records import unwrap_envelope
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.operators.ticks import to_ticks, with_window_start
from tickloom.session import checkpoint_df


def find_late_corrections(
    records: DataFrame,
    interval: timedelta = REFRESH_INTERVAL,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Return the trade bars that changed after the first refresh covering their full minute.

    Refreshes run at every multiple of ``interval``. ``published_ticks`` and ``published_price``
    are the values as of that refresh, and ``hid_jump`` flags the price jumps it missed. Trades
    without a valid ingestion timestamp are treated as on time.
    """
    if interval % MINUTE:
        raise ValueError(f"refreshes must be whole minutes apart, not {interval}")
    ticks = with_window_start(to_ticks(records, TRADES, "ingested_at"))
    refreshed_at = add_interval(floor_time("window_start", interval), interval)
    ticks = ticks.withColumn(
        "is_late", (col("ingested_at") > refreshed_at).eqNullSafe(True)
    )
    on_time_price = when(~col("is_late"), col("price"))
    has_jump, has_published_jump = (
        (change_pct(F.min(prices), F.max(prices)) > threshold_pct).eqNullSafe(True)
        for prices in (col("price"), on_time_price)
    )
    bars = ticks.groupBy(*ASSET_MINUTE_KEY).agg(
        count_if(~col("is_late")).alias("published_ticks"),
        count_if("is_late").alias("late_ticks"),
        avg(on_time_price).alias("published_price"),
        avg("price").alias("avg_price"),
        F.max("ingested_at").alias("settled_at"),
        (has_jump & ~has_published_jump).alias("hid_jump"),
    )
    return bars.filter(col("late_ticks") > 0)


def measure_quote_dedupe_loss(records: DataFrame) -> DataFrame:
    """Measure the data lost by deduplicating quotes on price, per symbol and trading day.

    Keeping only the first quote at each price drops recurring prices and volume-only updates, so
    the deduplicated last price and volume can differ from the true values. Quotes without a valid
    ingestion timestamp are excluded. Ties for the last price go to the greatest price string.
    """
    group_keys = ["symbol", "latest_trading_day"]
    quotes = with_pushdown_barrier(
        unwrap_envelope(records).drop("source"), "ingested_at"
    )
    deduplicated_quotes = first_per_key(
        quotes.filter(all_not_null(*group_keys, "ingested_at")),
        QUOTES.key,
        QUOTE_DEDUPE_ORDER,
        copies=count("*"),
        last_seen_at=F.max("ingested_at"),
        greatest_volume=F.max(to_number(col("volume"))),
    )
    return deduplicated_quotes.groupBy(*group_keys).agg(
        F.sum("copies").alias("quotes"),
        count("*").alias("kept_quotes"),
        F.max(struct("last_seen_at", "price"))["price"].alias("last_price"),
        F.max(struct("ingested_at", "price"))["price"].alias("kept_last_price"),
        F.max("greatest_volume").alias("volume"),
        F.max(to_number(col("volume"))).alias("kept_volume"),
    )


def find_symbol_conflicts(bars: DataFrame) -> DataFrame:
    """Return the symbols that the asset dimension misrepresents, with one row per ``conflict``.

    A symbol is ``in_both_feeds`` if its bars may collide on their key, ``misclassified`` if its
    only feed contradicts the asset class implied by its suffix, and ``respelled`` if a
    ``usual_symbol`` with more bars differs from it only in case or surrounding spaces.
    """
    symbol = col("symbol")
    symbol_stats = (
        bars.filter(symbol.isNotNull())
        .groupBy(symbol)
        .agg(
            count("*").alias("bars"),
            bool_or(col("source").eqNullSafe(TRADES.source)).alias("traded"),
            bool_or(col("source").eqNullSafe(QUOTES.source)).alias("quoted"),
        )
    )
    symbol_stats = checkpoint_df(
        symbol_stats.withColumn("spelling", lower(trim(symbol)))
    )
    most_frequent_symbol = F.min(struct(-col("bars"), symbol))["symbol"]
    canonical_symbols = symbol_stats.groupBy("spelling").agg(
        most_frequent_symbol.alias("usual_symbol")
    )

    has_trades = col("traded")
    has_quotes = col("quoted")
    is_crypto = asset_class(symbol) == CRYPTO_CLASS
    conflicts = array(
        when(has_trades & has_quotes, "in_both_feeds"),
        when((has_trades != has_quotes) & (has_trades != is_crypto), "misclassified"),
        when(symbol != col("usual_symbol"), "respelled"),
    )
    conflict = explode(array_compact(conflicts)).alias("conflict")
    return symbol_stats.join(canonical_symbols, "spelling").select(
        symbol, conflict, "usual_symbol", "bars"
    )
