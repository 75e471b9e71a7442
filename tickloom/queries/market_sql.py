"""DuckDB SQL equivalents of the exact queries in :mod:`tickloom.queries.market`."""

from tickloom.queries.shared_sql import (
    ASSET_CLASS,
    KEYED_BARS,
    MINUTE_PRICES,
    MINUTE_RANGES,
    TRADE_TICKS,
)

_SERIES = "series AS (PARTITION BY symbol ORDER BY window_start)"

MOVING_AVERAGES = f"""
SELECT *, avg(price) OVER (series RANGE INTERVAL 4 MINUTE PRECEDING) AS ma_5,
    avg(price) OVER (series RANGE INTERVAL 14 MINUTE PRECEDING) AS ma_15,
    avg(price) OVER (series RANGE INTERVAL 59 MINUTE PRECEDING) AS ma_60,
    count(*) OVER (series RANGE INTERVAL 59 MINUTE PRECEDING) AS minutes_60
FROM {MINUTE_PRICES} WINDOW {_SERIES}
"""

GAP_FILLED_PRICES = f"""
WITH prices AS {MINUTE_PRICES}, grid AS (
    SELECT symbol,
        unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS slot
    FROM prices GROUP BY symbol
)
SELECT grid.symbol, slot AS window_start, price,
    date_diff('minute', prices.window_start, slot)::INT AS age_minutes
FROM grid ASOF JOIN prices ON grid.symbol = prices.symbol AND slot >= prices.window_start
WHERE age_minutes <= 15
"""

BETWEEN_BAR_JUMPS = f"""
SELECT symbol, window_start, lag(window_start) OVER series AS previous_start,
    date_diff('minute', previous_start, window_start) AS gap_minutes,
    lag(price) OVER series AS previous_price, price,
    (price - previous_price) / previous_price * 100 AS change_pct
FROM {MINUTE_PRICES} WINDOW {_SERIES} QUALIFY abs(change_pct) > 10
"""

DAILY_TOP_MOVERS = f"""
WITH days AS (
    SELECT window_start::DATE AS trade_date, {ASSET_CLASS} AS classe_ativo, symbol,
        arg_min(price, window_start) AS first_price, arg_max(price, window_start) AS last_price,
        (last_price - first_price) / first_price * 100 AS change_pct
    FROM {MINUTE_PRICES} GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT trade_date, classe_ativo,
    row_number() OVER (
        PARTITION BY trade_date, classe_ativo ORDER BY abs(change_pct) DESC, symbol
    )::INT AS place,
    symbol, first_price, last_price, change_pct
FROM days QUALIFY place <= 5
"""

DAILY_REALIZED_VOLATILITY = f"""
WITH minutes AS (
    SELECT *, window_start::DATE AS trade_date,
        CASE WHEN lag(window_start) OVER series = window_start - INTERVAL 1 MINUTE
            THEN ln(price / lag(price) OVER series) END AS log_return,
        max(price) OVER (PARTITION BY symbol, window_start::DATE ORDER BY window_start) AS peak
    FROM {MINUTE_PRICES} WINDOW {_SERIES}
)
SELECT symbol, trade_date, count(*) AS priced_minutes, count(log_return) AS return_count,
    sqrt(sum(log_return ^ 2)) AS realized_volatility,
    max((peak - price) / peak * 100) AS max_drawdown_pct
FROM minutes GROUP BY ALL
"""

EWMA_VOLATILITY = f"""
WITH moves AS (
    SELECT symbol, window_start, ln(price / lag(price) OVER series) AS move
    FROM {MINUTE_PRICES} WINDOW {_SERIES} QUALIFY move IS NOT NULL
), volatilities AS (
    SELECT symbol, window_start, CASE WHEN abs(move) > 1e-12 THEN move ELSE 0 END AS log_return,
        sqrt(list_reduce(
            list(log_return ^ 2) OVER series,
            lambda variance, square: 0.94 * variance + 0.06 * square
        )) AS volatility
    FROM moves WINDOW {_SERIES}
)
SELECT *, log_return / nullif(lag(volatility) OVER series, 0) AS surprise
FROM volatilities WINDOW {_SERIES}
"""

OUTLIER_CLIPPED_PRICES = f"""
WITH RECURSIVE remaining AS (
    SELECT symbol, date_trunc('hour', event_time) AS hour_start, price, 0 AS attempt
    FROM {TRADE_TICKS} WHERE event_time IS NOT NULL AND price IS NOT NULL
    UNION ALL
    SELECT symbol, hour_start, price, attempt + 1 FROM remaining WHERE attempt < 10
    WINDOW same AS (PARTITION BY symbol, hour_start)
    QUALIFY min(price) OVER same = max(price) OVER same
        OR abs(price - avg(price) OVER same) <= 3 * stddev_samp(price) OVER same
), attempts AS (
    SELECT symbol, hour_start, attempt, count(*) AS kept, avg(price) AS mean, min(price) AS low,
        max(price) AS high
    FROM remaining GROUP BY ALL
)
SELECT symbol, hour_start, max(kept) AS ticks, min(kept) AS kept_ticks,
    (count(DISTINCT kept) - 1)::INT AS rounds, arg_max(mean, attempt) AS avg_price,
    max(low) AS min_price, min(high) AS max_price
FROM attempts GROUP BY ALL
"""

_CORRELATIONS = f"""
    closes AS (
        SELECT symbol, time_bucket(INTERVAL 15 MINUTE, window_start) AS slot,
            arg_max(price, window_start) AS price
        FROM {MINUTE_PRICES} GROUP BY ALL
    ), moves AS (
        SELECT later.symbol, later.slot, ln(later.price / earlier.price) AS move
        FROM closes AS later JOIN closes AS earlier
            ON later.symbol = earlier.symbol AND later.slot = earlier.slot + INTERVAL 15 MINUTE
    ), pairs AS (
        SELECT own.symbol, other.symbol AS peer, corr(own.move, other.move) AS correlation,
            count(*) AS common_periods
        FROM moves AS own
        JOIN moves AS other ON own.slot = other.slot AND own.symbol <> other.symbol
        GROUP BY ALL
        HAVING count(*) >= 10
            AND min(own.move) < max(own.move) AND min(other.move) < max(other.move)
    )
"""

CORRELATED_PEERS = f"""
WITH {_CORRELATIONS}
SELECT symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer)::INT AS place,
    peer, correlation, common_periods
FROM pairs QUALIFY place <= 3
"""

CORRELATED_ASSET_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS}, reachable AS (
    SELECT symbol, symbol AS member FROM closes
    UNION
    SELECT reachable.symbol, peer FROM reachable JOIN pairs ON member = pairs.symbol
    WHERE correlation >= 0.6
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY ALL
"""

ANOMALY_EPISODES = f"""
WITH anomalies AS (
    SELECT *, date_diff('minute', lag(window_start) OVER series, window_start) AS pause
    FROM {MINUTE_RANGES} WHERE range_pct > 10 WINDOW {_SERIES}
), numbered AS (
    SELECT *, count(*) FILTER (pause > 5) OVER series AS episode FROM anomalies WINDOW {_SERIES}
)
SELECT symbol, min(window_start) AS first_minute, max(window_start) AS last_minute,
    count(*) AS anomalous_minutes, max(range_pct) AS peak_range_pct,
    first(window_start ORDER BY range_pct DESC, window_start) AS peak_minute
FROM numbered GROUP BY symbol, episode
"""

ANOMALY_BREADTH = f"""
SELECT {ASSET_CLASS} AS classe_ativo, window_start, count(*) AS active_assets,
    count(*) FILTER (range_pct > 10) AS anomalous_assets,
    anomalous_assets / active_assets AS breadth,
    first(symbol ORDER BY range_pct DESC, symbol) AS worst_symbol, max(range_pct) AS worst_range_pct
FROM {MINUTE_RANGES} GROUP BY 1, 2 HAVING anomalous_assets > 0
"""

ANOMALY_INCIDENTS = f"""
WITH RECURSIVE anomalies AS (
    SELECT symbol, window_start FROM {MINUTE_RANGES} WHERE range_pct > 10
), links AS (
    SELECT DISTINCT own.window_start AS here, other.window_start AS there
    FROM anomalies AS own JOIN anomalies AS other USING (symbol)
    WHERE abs(date_diff('minute', own.window_start, other.window_start)) <= 30
), reachable AS (
    SELECT window_start, window_start AS here FROM anomalies
    UNION SELECT window_start, there FROM reachable JOIN links USING (here)
), members AS (
    SELECT symbol, window_start, min(here) AS incident_start, max(here) AS incident_end
    FROM anomalies JOIN reachable USING (window_start) GROUP BY ALL
)
SELECT *, count(*) OVER incident AS incident_anomalies,
    count(DISTINCT symbol) OVER incident AS incident_assets
FROM members WINDOW incident AS (PARTITION BY incident_start)
"""

ANOMALY_TICK_EVIDENCE = f"""
WITH bars AS (
    SELECT symbol, date_trunc('minute', event_time) AS window_start,
        (max(price) - min(price)) / nullif(min(price), 0) * 100 AS price_range_pct,
        count(*) AS priced_ticks, median(price) AS median_price,
        first(trade_id ORDER BY price, trade_id) AS low_trade_id,
        first(trade_id ORDER BY price DESC, trade_id) AS high_trade_id,
        list(price ORDER BY price) AS prices
    FROM {TRADE_TICKS} WHERE event_time IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (prices),
    CASE WHEN priced_ticks >= 4 THEN (prices[-2] - prices[2]) / nullif(prices[2], 0) * 100 END
        AS trimmed_range_pct
FROM bars WHERE price_range_pct > 10
"""

VOLATILITY_SPIKES = f"""
WITH minutes AS (
    SELECT symbol, window_start, max(price_volatility) AS volatility,
        coalesce(max(range_pct) > 10, false) AS price_jump
    FROM {KEYED_BARS} GROUP BY ALL HAVING volatility IS NOT NULL
)
SELECT symbol, window_start, volatility, avg(volatility) OVER recent AS baseline,
    count(*) OVER recent AS baseline_minutes, volatility / baseline AS ratio, price_jump
FROM minutes
WINDOW recent AS (
    PARTITION BY symbol ORDER BY window_start
    RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY baseline_minutes >= 5 AND baseline > 0 AND ratio > 3 + 1e-9
"""
