"""Exact DuckDB SQL equivalents of the queries in :mod:`tickloom.queries.streams`."""

from tickloom.queries.shared_sql import (
    ASSET_CLASS,
    BAR_ID,
    LINE_TICKS,
    MEASURES,
    PARSED_QUOTES,
    PARSED_TRADES,
    QUOTE_PAYLOAD,
    RANGE_PCT,
    TRADE_PAYLOAD,
    TRADE_RECORDS,
    WATCHED_SYMBOLS,
    aggregate_bars,
    parse_number,
    quote_ticks,
    trade_ticks,
    to_utc,
)

STREAM_INGEST_TRADES = f"""
SELECT 'binance' AS source, received_at::DATE AS ingest_date, hour(received_at)::INT AS ingest_hour,
    received_at AS ingested_at, {TRADE_PAYLOAD}
FROM {PARSED_TRADES}
WHERE lower(symbol) IN (SELECT symbol FROM {WATCHED_SYMBOLS} WHERE source = 'binance')
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at, message_id) = 1
"""

STREAM_INGEST_QUOTES = f"""
SELECT 'alphavantage' AS source, polled_at::DATE AS ingest_date,
    hour(polled_at)::INT AS ingest_hour, polled_at AS ingested_at, {QUOTE_PAYLOAD}
FROM {PARSED_QUOTES}
WHERE lower(trim(requested_symbol, ' ')) IN (
    SELECT symbol FROM {WATCHED_SYMBOLS} WHERE source = 'alphavantage'
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, latest_trading_day, price ORDER BY polled_at, response_id
)
"""

_LANDED_TICKS = f"""(
    {trade_ticks(f"({STREAM_INGEST_TRADES})")}
    UNION ALL BY NAME {quote_ticks(f"({STREAM_INGEST_QUOTES})")}
)"""

FEEDS_TO_GOLD = f"""
SELECT {BAR_ID} AS price_tick_id, symbol, {ASSET_CLASS} AS classe_ativo, window_start, {MEASURES},
    {RANGE_PCT} AS price_range_pct
FROM {aggregate_bars(_LANDED_TICKS)}
"""

STREAM_DEDUPE = f"""
SELECT symbol, trade_id, count(*) AS arrivals,
    CASE WHEN symbol IS NULL OR trade_id IS NULL THEN count(*) ELSE 1 END AS passed
FROM {TRADE_RECORDS} GROUP BY symbol, trade_id
"""

STREAM_BRONZE_TO_SILVER = f"SELECT * FROM {aggregate_bars(LINE_TICKS)}"

_LIVE_TRADES = f"""(
    SELECT symbol, message_id, received_at, epoch_ms(trade_time_ms) AS traded_at,
        {parse_number("price")} AS price
    FROM {PARSED_TRADES}
)"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH arrivals AS (
    SELECT symbol, date_trunc('minute', traded_at) AS window_start, message_id,
        received_at AS alerted_at, min(price) OVER so_far AS min_price,
        max(price) OVER so_far AS max_price
    FROM {_LIVE_TRADES} WHERE price > 0
    WINDOW so_far AS (
        PARTITION BY symbol, date_trunc('minute', traded_at) ORDER BY received_at, message_id
    )
)
SELECT *, {RANGE_PCT} AS price_range_pct FROM arrivals WHERE price_range_pct > 10
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY alerted_at, message_id) = 1
"""

STREAM_LATEST_QUOTES = f"""
SELECT * FROM (
    SELECT symbol, response_id, polled_at, {parse_number("price")} AS price, {parse_number("volume")} AS volume,
        latest_trading_day
    FROM {PARSED_QUOTES}
)
WHERE symbol IS NOT NULL AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC, response_id DESC) = 1
"""

STREAM_MOVING_STATS = f"""
WITH placed AS (
    SELECT symbol, price,
        date_trunc('minute', traded_at) - to_minutes(unnest(range(5))) AS window_start
    FROM {_LIVE_TRADES}
    WHERE price IS NOT NULL
        AND traded_at BETWEEN received_at - INTERVAL 10 MINUTE AND received_at + INTERVAL 10 MINUTE
)
SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS tick_count,
    avg(price) AS avg_price, stddev_samp(price) AS price_volatility
FROM placed GROUP BY ALL
"""

STREAM_FEED_UPTIME = f"""
WITH traffic AS (
    SELECT stream_name, session_id, {to_utc("received_at")} AS arrival,
        lag(arrival) OVER (PARTITION BY stream_name ORDER BY received_at, message_id) AS previous
    FROM trade_messages WHERE stream_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (arrival > previous + INTERVAL 60 SECOND) OVER (
        PARTITION BY stream_name ORDER BY arrival
    ) AS stretch
    FROM traffic
)
SELECT stream_name, min(arrival) AS first_at, max(arrival) AS last_at, count(*) AS messages,
    count(DISTINCT session_id) AS sessions
FROM numbered GROUP BY stream_name, stretch
"""
