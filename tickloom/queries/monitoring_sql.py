"""DuckDB SQL equivalents of the exact queries in :mod:`tickloom.queries.monitoring`."""

from tickloom.queries.shared_sql import (
    ASSET_CLASS,
    BARS,
    COMPLETE_TRADE,
    FRAMES,
    KEYED_BARS,
    LINE_TICKS,
    QUOTE_RECORDS,
    QUOTE_TICKS,
    RANGE_PCT,
    RESPONSES,
    TICKS,
    TRADE_RECORDS,
    TRADE_TICKS,
    WATCHED_SYMBOLS,
    parse_number,
)

TRADE_INGEST_FUNNEL = f"""
WITH screened AS (
    SELECT *, CASE
        WHEN NOT is_object THEN 'malformed'
        WHEN NOT is_trade_event THEN 'ignored'
        WHEN NOT {COMPLETE_TRADE} THEN 'incomplete'
        WHEN lower(symbol) NOT IN (SELECT symbol FROM {WATCHED_SYMBOLS} WHERE source = 'binance')
            THEN 'unwatched'
    END AS refusal
    FROM {FRAMES}
), judged AS (
    SELECT session_id, date_trunc('hour', received_at) AS hour_start, CASE
        WHEN refusal IS NOT NULL THEN refusal
        WHEN 1 = row_number() OVER (
            PARTITION BY refusal, symbol, trade_id ORDER BY received_at, message_id
        ) THEN 'landed'
        WHEN 1 = row_number() OVER (
            PARTITION BY refusal, symbol, trade_id, session_id ORDER BY received_at, message_id
        ) THEN 'resent_across_sessions'
        ELSE 'resent_in_session'
    END AS outcome
    FROM screened
)
SELECT *, count(*) AS messages FROM judged GROUP BY ALL
"""

TRADE_ID_GAPS = f"""
WITH ids AS (
    SELECT symbol, trade_id::HUGEINT AS id, epoch_ms(min(trade_time_ms)) AS traded_at
    FROM {TRADE_RECORDS} WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL
), neighbours AS (
    SELECT *, lag(id) OVER ordered AS below, lag(traded_at) OVER ordered AS before_at
    FROM ids WINDOW ordered AS (PARTITION BY symbol ORDER BY id)
)
SELECT symbol, (below + 1)::BIGINT AS first_missing_id, (id - 1)::BIGINT AS last_missing_id,
    try_cast(id - below - 1 AS BIGINT) AS missing_trades, before_at, traded_at AS after_at
FROM neighbours WHERE id - below > 1
"""

FEED_OUTAGES = f"""
WITH present AS (
    SELECT DISTINCT source, symbol, window_start FROM {KEYED_BARS} WHERE source IS NOT NULL
), gaps AS (
    SELECT source, symbol,
        lag(window_start) OVER (PARTITION BY source, symbol ORDER BY window_start)
            + INTERVAL 1 MINUTE AS gap_start,
        window_start AS gap_end, date_diff('minute', gap_start, gap_end) AS missing_minutes
    FROM present
)
SELECT *, missing_minutes - (
    SELECT count(*) FROM (SELECT DISTINCT source, window_start FROM present) AS live
    WHERE live.source = gaps.source AND window_start >= gap_start AND window_start < gap_end
) AS feed_down_minutes
FROM gaps WHERE missing_minutes >= 5
"""

SYMBOL_FRESHNESS = f"""
WITH symbols AS (
    SELECT source, symbol, count(*) AS records, max(ingested_at) AS last_ingested_at
    FROM (
        SELECT 'binance' AS source, symbol, ingested_at FROM {TRADE_RECORDS}
        UNION ALL SELECT 'alphavantage', symbol, ingested_at FROM {QUOTE_RECORDS}
    )
    WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT *,
    (epoch_us(max(last_ingested_at) OVER ()) - epoch_us(last_ingested_at)) // 1000000
        AS seconds_behind,
    coalesce(seconds_behind > 900, true) AS stale
FROM symbols
"""

POLL_RATE_AUDIT = f"""
WITH requests AS (
    SELECT *, lag(polled_at) OVER ordered AS previous, lag(polled_at, 5) OVER ordered AS fifth
    FROM {RESPONSES} WINDOW ordered AS (PARTITION BY poller_id ORDER BY polled_at, response_id)
)
SELECT poller_id, polled_at::DATE AS poll_date, count(*) AS requests,
    count(*) FILTER (polled_at < previous + INTERVAL 12 SECOND) AS too_soon,
    count(*) FILTER (polled_at < fifth + INTERVAL 60 SECOND) AS over_minute_limit,
    greatest(count(*) - 25, 0) AS over_daily_limit,
    count(*) FILTER (status = 'throttled') AS throttled
FROM requests GROUP BY ALL
"""

QUOTE_CONSISTENCY = f"""
WITH quotes AS (
    SELECT symbol, latest_trading_day, epoch_us(ingested_at) AS arrival,
        CASE WHEN ingested_at IS NOT NULL THEN {parse_number("volume")} END AS volume,
        {parse_number("price")} AS price, {parse_number("previous_close")} AS base,
        {parse_number("regexp_replace(change_percent, '%$', '')")} AS stated
    FROM {QUOTE_RECORDS} WHERE symbol IS NOT NULL AND latest_trading_day IS NOT NULL
), judged AS (
    SELECT *, abs(stated - (price - base) / nullif(base, 0) * 100) AS mismatch,
        max(volume) OVER (
            PARTITION BY symbol, latest_trading_day ORDER BY arrival
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS peak
    FROM quotes
)
SELECT symbol, latest_trading_day, count(*) AS quotes, count(*) - count(mismatch) AS uncheckable,
    count(*) FILTER (mismatch > 0.01) AS wrong_change, count(DISTINCT base) AS previous_closes,
    count(*) FILTER (volume < peak) AS volume_drops
FROM judged GROUP BY ALL
"""

CROSS_FEED_DIVERGENCE = f"""
WITH trades AS (
    SELECT * FROM {TRADE_TICKS} WHERE event_time IS NOT NULL AND price > 0
), quotes AS (
    SELECT DISTINCT symbol, event_time AS quoted_at, price AS quote_price FROM {QUOTE_TICKS}
    WHERE event_time IS NOT NULL AND price > 0 AND symbol IN (SELECT symbol FROM trades)
)
SELECT quotes.*, event_time AS traded_at, price AS trade_price, quote_price / price AS ratio
FROM quotes LEFT JOIN trades ON quotes.symbol = trades.symbol
    AND event_time BETWEEN quoted_at - INTERVAL 5 MINUTE AND quoted_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY quotes.symbol, quoted_at, quote_price
    ORDER BY event_time DESC, trade_id DESC, price DESC
)
"""

SILVER_RECONCILIATION = f"""
WITH bronze AS (
    SELECT source, symbol, date_trunc('minute', event_time) AS window_start,
        event_time::DATE AS bar_date, count(*) AS ticks
    FROM {TICKS} WHERE event_time IS NOT NULL GROUP BY ALL
), silver AS (
    SELECT source, symbol, window_start, window_start::DATE AS bar_date, count(*) AS copies,
        max(tick_count) AS silver_ticks
    FROM {KEYED_BARS} WHERE source IS NOT NULL GROUP BY ALL
)
SELECT source, symbol, window_start, coalesce(ticks, 0) AS bronze_ticks,
    coalesce(copies, 0) AS silver_rows, silver_ticks,
    CASE
        WHEN copies IS NULL THEN 'missing'
        WHEN ticks IS NULL THEN 'extra'
        WHEN copies > 1 THEN 'doubled'
        WHEN silver_ticks = ticks THEN 'match'
        ELSE 'differs'
    END AS status
FROM (SELECT * FROM bronze FULL JOIN silver USING (source, symbol, window_start, bar_date))
JOIN (SELECT source, bar_date FROM bronze INTERSECT SELECT source, bar_date FROM silver)
    USING (source, bar_date)
"""

LATE_TRADE_CORRECTIONS = f"""
WITH ticks AS (
    SELECT symbol, date_trunc('minute', epoch_ms(trade_time_ms)) AS window_start, ingested_at,
        time_bucket(INTERVAL 15 MINUTE, window_start) + INTERVAL 15 MINUTE AS refreshed_at,
        coalesce(ingested_at > refreshed_at, false) AS is_late, {parse_number("price")} AS final,
        CASE WHEN NOT is_late THEN final END AS published
    FROM {TRADE_RECORDS} WHERE symbol IS NOT NULL AND trade_time_ms IS NOT NULL
)
SELECT symbol, window_start, count(*) FILTER (NOT is_late) AS published_ticks,
    count(*) FILTER (is_late) AS late_ticks, avg(published) AS published_price,
    avg(final) AS avg_price, max(ingested_at) AS settled_at,
    ((max(final) - min(final)) / nullif(min(final), 0) * 100 > 10) IS TRUE
        AND ((max(published) - min(published)) / nullif(min(published), 0) * 100 > 10) IS NOT TRUE
        AS hid_jump
FROM ticks GROUP BY symbol, window_start HAVING late_ticks > 0
"""

QUOTE_DEDUPE_LOSS = f"""
WITH marked AS (
    SELECT *, {parse_number("volume")} AS total, 1 = row_number() OVER (
        PARTITION BY symbol, latest_trading_day, price ORDER BY ingested_at, volume
    ) AS kept
    FROM {QUOTE_RECORDS}
    WHERE symbol IS NOT NULL AND latest_trading_day IS NOT NULL AND ingested_at IS NOT NULL
)
SELECT symbol, latest_trading_day, count(*) AS quotes, count(*) FILTER (kept) AS kept_quotes,
    first(price ORDER BY ingested_at DESC, price DESC) AS last_price,
    first(price ORDER BY ingested_at DESC, price DESC) FILTER (kept) AS kept_last_price,
    max(total) AS volume, max(total) FILTER (kept) AS kept_volume
FROM marked GROUP BY symbol, latest_trading_day
"""

SYMBOL_CONFLICTS = f"""
WITH symbols AS (
    SELECT symbol, count(*) AS bars, {ASSET_CLASS} AS class,
        count(*) FILTER (source = 'binance') > 0 AS traded,
        count(*) FILTER (source = 'alphavantage') > 0 AS quoted,
        first(symbol) OVER (PARTITION BY lower(trim(symbol, ' ')) ORDER BY count(*) DESC, symbol)
            AS usual_symbol
    FROM price_aggregates WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, 'in_both_feeds' AS conflict, usual_symbol, bars FROM symbols WHERE traded AND quoted
UNION ALL
SELECT symbol, 'misclassified', usual_symbol, bars FROM symbols
WHERE (traded AND NOT quoted AND class = 'acao') OR (quoted AND NOT traded AND class = 'cripto')
UNION ALL
SELECT symbol, 'respelled', usual_symbol, bars FROM symbols WHERE symbol <> usual_symbol
"""

FAILED_CHECK_LINEAGE = f"""
WITH ticks AS (
    SELECT *, date_trunc('minute', event_time) AS window_start
    FROM {LINE_TICKS} WHERE event_time IS NOT NULL
), judged AS (
    SELECT *, min(price) OVER bar AS min_price, max(price) OVER bar AS max_price,
        count(DISTINCT source) OVER (PARTITION BY symbol, window_start) AS sources
    FROM ticks WINDOW bar AS (PARTITION BY source, symbol, window_start)
), failed AS (
    SELECT 'price_jump' AS check_name, * FROM judged WHERE {RANGE_PCT} > 10
    UNION ALL SELECT 'not_null', * FROM judged WHERE min_price IS NULL
    UNION ALL SELECT 'unique', * FROM judged WHERE sources > 1
)
SELECT check_name, source, symbol, window_start, file_path, line_no, price,
    coalesce(price IN (min_price, max_price), false) AS is_extreme
FROM failed
"""

SILVER_DRIFT_MONITOR = f"""
WITH cells AS (
    SELECT source, window_start::DATE AS day,
        unnest(['avg_price', 'price_volatility', 'total_volume', 'tick_count', 'price_range_pct'])
            AS measure,
        unnest([avg_price, price_volatility, total_volume, tick_count, {RANGE_PCT}]) AS value
    FROM {BARS} WHERE source IS NOT NULL AND window_start IS NOT NULL
), pooled AS (
    SELECT source, bar_date, measure, value, day = bar_date AS own
    FROM cells JOIN (SELECT DISTINCT source, day AS bar_date FROM cells) USING (source)
    WHERE bar_date - day BETWEEN 0 AND 7
), gaps AS (
    SELECT *, abs(
        count(value) FILTER (own) OVER so_far / nullif(count(value) FILTER (own) OVER whole, 0)
        - count(value) FILTER (NOT own) OVER so_far
            / nullif(count(value) FILTER (NOT own) OVER whole, 0)
    ) AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY source, bar_date, measure), so_far AS (whole ORDER BY value)
)
SELECT source, bar_date, measure, count(*) FILTER (own) AS bars,
    avg((value IS NULL)::INT) FILTER (own) AS null_share,
    count(*) FILTER (NOT own) AS baseline_bars,
    avg((value IS NULL)::INT) FILTER (NOT own) AS baseline_null_share, max(gap) AS drift
FROM gaps GROUP BY ALL
"""

WATERMARK_DELAY_COSTS = f"""
WITH ticks AS (
    SELECT symbol, date_trunc('minute', epoch_ms(trade_time_ms)) AS window_start,
        {parse_number("price")} AS price,
        max(trade_time_ms) OVER (
            ORDER BY epoch_us(ingested_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS clock_ms
    FROM {TRADE_RECORDS}
    WHERE symbol IS NOT NULL AND trade_time_ms IS NOT NULL AND ingested_at IS NOT NULL
), delays AS (SELECT unnest([0, 1, 5, 15, 60, 360, 1440, 2880]) AS delay_minutes),
judged AS (
    SELECT *,
        coalesce(clock_ms - epoch_ms(window_start) < (delay_minutes + 1) * 60000, true) AS kept
    FROM ticks, delays
), bars AS (
    SELECT delay_minutes, count(*) AS total, count(*) FILTER (kept) AS remaining,
        (max(price) - min(price)) / nullif(min(price), 0) * 100 > 10 AS jump,
        (max(price) FILTER (kept) - min(price) FILTER (kept))
            / nullif(min(price) FILTER (kept), 0) * 100 > 10 AS still_jump
    FROM judged GROUP BY delay_minutes, symbol, window_start
)
SELECT delay_minutes, coalesce(sum(total), 0)::BIGINT AS ticks,
    coalesce(sum(total - remaining), 0)::BIGINT AS dropped_ticks, count(total) AS bars,
    count(*) FILTER (remaining > 0 AND remaining < total) AS changed_bars,
    count(*) FILTER (remaining = 0) AS lost_bars, count(*) FILTER (jump) AS jumps,
    count(*) FILTER (jump AND still_jump IS NOT true) AS missed_jumps
FROM delays LEFT JOIN bars USING (delay_minutes) GROUP BY ALL
"""
