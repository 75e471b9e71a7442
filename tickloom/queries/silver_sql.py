"""DuckDB SQL equivalents of the queries in :mod:`tickloom.queries.silver`."""

from tickloom.queries import shared_sql as shared
from tickloom.queries.shared_sql import (
    BARS,
    RANKED_TRADES,
    TICKS,
    aggregate_bars,
    parse_number,
)


def _replace_source_sql(source: str, new_bars: str) -> str:
    return f"""
    SELECT * FROM {new_bars} WHERE source = '{source}'
    UNION ALL BY NAME
    SELECT * FROM {BARS} WHERE source IS DISTINCT FROM '{source}'
    """


NORMALIZED_TICKS = f"SELECT source, event_time, symbol, price, quantity FROM {TICKS}"
TRADE_TICKS = f"{NORMALIZED_TICKS} WHERE source = 'binance'"
QUOTE_TICKS = f"{NORMALIZED_TICKS} WHERE source = 'alphavantage'"

SILVER_BARS = f"SELECT * FROM {aggregate_bars(TICKS)}"
TRADE_BARS = f"{SILVER_BARS} WHERE source = 'binance'"
QUOTE_BARS = f"{SILVER_BARS} WHERE source = 'alphavantage'"
SILVER_SCAN = SILVER_BARS

SILVER_REPLACE_SOURCE = _replace_source_sql("alphavantage", aggregate_bars(TICKS))
SILVER_MERGE_SCHEMA = _replace_source_sql(
    "binance", aggregate_bars(TICKS, "sum(price * quantity) AS notional")
)
BRONZE_TO_SILVER_TRADES = _replace_source_sql(
    "binance", aggregate_bars(shared.LINE_TICKS)
)
BRONZE_TO_SILVER_QUOTES = _replace_source_sql(
    "alphavantage", aggregate_bars(shared.LINE_TICKS)
)

SILVER_INCREMENTAL_REFRESH = f"""
SELECT bars.*, deliveries FROM {aggregate_bars(shared.TRADE_TICKS)} AS bars
JOIN (
    SELECT symbol, date_trunc('minute', epoch_ms(trade_time_ms)) AS window_start,
        count(DISTINCT coalesce(ingested_at::DATE::VARCHAR, 'undated')) AS deliveries
    FROM {shared.TRADE_RECORDS} GROUP BY ALL
) USING (symbol, window_start)
"""

SILVER_WAREHOUSE_SYNC = f"""
SELECT coalesce(fresh.source, held.source) AS source, coalesce(fresh.symbol, held.symbol) AS symbol,
    coalesce(fresh.window_start, held.window_start) AS window_start,
    CASE WHEN copies IS NULL THEN 'insert' WHEN tick_count IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    coalesce(copies, 0) AS rows_before, (tick_count IS NOT NULL)::BIGINT AS rows_after,
    avg_price, tick_count
FROM {aggregate_bars(TICKS)} AS fresh
FULL JOIN (SELECT source, symbol, window_start, count(*) AS copies FROM {BARS} GROUP BY ALL) AS held
    ON fresh.source = held.source AND fresh.symbol = held.symbol
        AND fresh.window_start = held.window_start
"""

LATEST_BARS = f"""
SELECT row_number() OVER (
    ORDER BY window_start DESC, symbol, source, tick_count, avg_price, price_volatility, min_price,
        max_price, total_volume, window_end
)::INT AS place, *
FROM {BARS} QUALIFY place <= 20
"""

HOURLY_BAR_ROLLUP = f"""
WITH usable AS (
    SELECT DISTINCT *, date_trunc('hour', window_start) AS hour_start FROM {shared.KEYED_BARS}
    WHERE avg_price IS NOT NULL AND tick_count > 0
), centred AS (
    SELECT *, sum(tick_count * avg_price) OVER same / sum(tick_count) OVER same AS mean
    FROM usable WINDOW same AS (PARTITION BY source, symbol, hour_start)
)
SELECT source, symbol, hour_start, count(*) AS bars, any_value(mean) AS avg_price,
    sqrt(
        sum((tick_count - 1) * coalesce(price_volatility, 0) ^ 2
            + tick_count * (avg_price - mean) ^ 2)
        / nullif(sum(tick_count) - 1, 0)
    ) AS price_volatility,
    min(min_price) AS min_price, max(max_price) AS max_price,
    CASE source WHEN 'alphavantage' THEN max(total_volume) ELSE sum(total_volume) END
        AS total_volume,
    sum(tick_count)::BIGINT AS tick_count
FROM centred GROUP BY source, symbol, hour_start
"""

_TYPED_TRADES = f"""(
    SELECT symbol, trade_id, kept, is_buyer_maker, epoch_ms(trade_time_ms) AS traded_at,
        {parse_number("price")} AS price, {parse_number("quantity")} AS quantity
    FROM {RANKED_TRADES} WHERE symbol IS NOT NULL AND trade_time_ms IS NOT NULL
)"""

DEDUPED_TRADE_BARS = f"""
SELECT symbol, date_trunc('minute', traded_at) AS window_start,
    avg(price) FILTER (kept) AS avg_price, stddev_samp(price) FILTER (kept) AS price_volatility,
    min(price) FILTER (kept) AS min_price, max(price) FILTER (kept) AS max_price,
    sum(quantity) FILTER (kept) AS total_volume, count(*) FILTER (kept) AS tick_count,
    count(*) FILTER (NOT kept) AS replayed_ticks,
    coalesce(sum(quantity) FILTER (NOT kept), 0) AS replayed_volume
FROM {_TYPED_TRADES} GROUP BY ALL HAVING tick_count > 0
"""

TRADE_CANDLES = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, traded_at) AS window_start,
    first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY traded_at, trade_id) AS close_price,
    count(*) AS trades, sum(quantity) AS volume, sum(price * quantity) / sum(quantity) AS vwap,
    coalesce(sum(quantity) FILTER (NOT is_buyer_maker), 0) AS buy_volume,
    coalesce(sum(quantity) FILTER (is_buyer_maker), 0) AS sell_volume
FROM {_TYPED_TRADES} WHERE kept AND trade_id IS NOT NULL AND price > 0 AND quantity > 0
GROUP BY ALL
"""

QUOTE_VOLUME_INCREMENTS = f"""
WITH running AS (
    SELECT DISTINCT symbol, latest_trading_day, date_trunc('minute', event_time) AS window_start,
        max(quantity) OVER (
            PARTITION BY symbol, latest_trading_day ORDER BY date_trunc('minute', event_time)
        ) AS running_volume
    FROM {shared.QUOTE_TICKS}
    WHERE latest_trading_day IS NOT NULL AND event_time IS NOT NULL AND quantity >= 0
)
SELECT *, running_volume - lag(running_volume, 1, 0) OVER (
    PARTITION BY symbol, latest_trading_day ORDER BY window_start
) AS minute_volume
FROM running
"""
