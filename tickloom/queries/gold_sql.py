"""DuckDB SQL equivalents of the queries in :mod:`tickloom.queries.gold`."""

from tickloom.queries.shared_sql import (
    ASSET_CLASS,
    BAR_ID,
    BARS,
    KEYED_BARS,
    MEASURES,
    MINUTE_TEXT,
    RANGE_PCT,
    SYMBOL_TEXT,
    to_utc,
)

STG_PRICE_TICKS = f"""
SELECT {BAR_ID} AS price_tick_id, symbol, window_start, window_end, {MEASURES} FROM {BARS}
"""

DIM_ATIVO = f"""
SELECT DISTINCT md5({SYMBOL_TEXT}) AS ativo_id, symbol, {ASSET_CLASS} AS classe_ativo FROM {BARS}
"""

DIM_TEMPO = f"""
SELECT DISTINCT md5({MINUTE_TEXT}) AS tempo_id, window_start, window_start::DATE AS data,
    hour(window_start) AS hora, minute(window_start) AS minuto,
    dayofweek(window_start) + 1 AS dia_semana
FROM {BARS}
"""

FCT_PRICE_TICKS = f"""
SELECT {BAR_ID} AS price_tick_id, ativo_id, tempo_id, {MEASURES}, {RANGE_PCT} AS price_range_pct
FROM {BARS} LEFT JOIN ({DIM_ATIVO}) USING (symbol) LEFT JOIN ({DIM_TEMPO}) USING (window_start)
"""
GOLD_STAR_BUILD = FCT_PRICE_TICKS

PRICE_JUMP_ANOMALIES = f"""
SELECT price_tick_id, ativo_id, tempo_id, price_range_pct FROM ({FCT_PRICE_TICKS})
WHERE price_range_pct > 10
"""

_STAR = f"""
    stg_price_ticks AS ({STG_PRICE_TICKS}), dim_ativo AS ({DIM_ATIVO}),
    dim_tempo AS ({DIM_TEMPO}), fct_price_ticks AS ({FCT_PRICE_TICKS})
"""

GOLD_MATERIALIZE = f"""
WITH {_STAR}
SELECT 'stg_price_ticks' AS table_name, 'view' AS kind, count(*) AS row_count FROM stg_price_ticks
UNION ALL SELECT 'dim_ativo', 'table', count(*) FROM dim_ativo
UNION ALL SELECT 'dim_tempo', 'table', count(*) FROM dim_tempo
UNION ALL SELECT 'fct_price_ticks', 'table', count(*) FROM fct_price_ticks
"""

GOLD_INCREMENTAL_MERGE = f"""
{FCT_PRICE_TICKS}
WHERE symbol IS NOT NULL AND window_start IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, window_start ORDER BY tick_count DESC, source, {MEASURES}
)
"""

PRICE_WINDOW = f"""
SELECT lookup_id,
    dense_rank() OVER (PARTITION BY lookup_id ORDER BY window_start)::INT AS minute_no,
    window_start, avg_price, price_volatility, range_pct AS price_range_pct
FROM price_lookups JOIN {KEYED_BARS} USING (symbol)
WHERE window_start BETWEEN {to_utc("start_at")} AND {to_utc("end_at")}
"""

CALENDAR_ACTIVITY = f"""
SELECT {ASSET_CLASS} AS classe_ativo, dayofweek(window_start) + 1 AS dia_semana,
    hour(window_start) AS hora, count(*) AS bars, count(DISTINCT symbol) AS assets,
    sum(tick_count)::BIGINT AS ticks, avg(range_pct) AS avg_range_pct,
    count(*) FILTER (range_pct > 10) AS anomalies
FROM {KEYED_BARS} GROUP BY ROLLUP (classe_ativo, dia_semana, hora)
"""

_UNIQUE_COLUMNS = {
    "stg_price_ticks": ["price_tick_id"],
    "dim_ativo": ["ativo_id", "symbol"],
    "dim_tempo": ["tempo_id"],
    "fct_price_ticks": ["price_tick_id"],
}
_REQUIRED_COLUMNS = {
    "stg_price_ticks": ["price_tick_id", "symbol", "window_start", "avg_price"],
    "dim_ativo": ["ativo_id", "symbol"],
    "dim_tempo": ["tempo_id"],
    "fct_price_ticks": ["price_tick_id", "ativo_id", "tempo_id", "avg_price"],
}


def _union_per_column(columns_by_table: dict[str, list[str]], template: str) -> str:
    return " UNION ALL ".join(
        template.format(table=table, column=column, key=columns[0])
        for table, columns in columns_by_table.items()
        for column in columns
    )


CHECK_UNIQUE = f"WITH {_STAR}" + _union_per_column(
    _UNIQUE_COLUMNS,
    """
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
        count(*) AS occurrences
    FROM {table} GROUP BY {column} HAVING count({column}) > 1
    """,
)

CHECK_NOT_NULL = f"WITH {_STAR}" + _union_per_column(
    _REQUIRED_COLUMNS,
    """
    SELECT '{table}' AS table_name, '{column}' AS column_name, {key} AS row_key
    FROM {table} WHERE {column} IS NULL
    """,
)

_UNIQUE_FAILURES = """
    SELECT '{table}', '{column}', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM {table} GROUP BY {column} HAVING count({column}) > 1)
"""
_NULL_FAILURES = """
    SELECT '{table}', '{column}', 'not_null', 'error', count(*) - count({column}) FROM {table}
"""
_ORPHAN_FAILURES = """
    SELECT 'fct_price_ticks', '{column}', 'relationships', 'error', count({column})
    FROM fct_price_ticks ANTI JOIN {table} USING ({column})
"""

GOLD_CHECK_SUITE = f"""
WITH {_STAR}
SELECT 'fct_price_ticks' AS table_name, 'price_range_pct' AS column_name,
    'price_jump' AS check_name, 'signal' AS severity, count(*) AS failures
FROM fct_price_ticks WHERE price_range_pct > 10
UNION ALL {_union_per_column(_UNIQUE_COLUMNS, _UNIQUE_FAILURES)}
UNION ALL {_union_per_column(_REQUIRED_COLUMNS, _NULL_FAILURES)}
UNION ALL {_union_per_column({"dim_ativo": ["ativo_id"], "dim_tempo": ["tempo_id"]}, _ORPHAN_FAILURES)}
"""

_AUDIT = f"""(
    SELECT DISTINCT dataset, run_id, {to_utc("run_at")} AS run_at, check_name, table_name, column_name,
        severity, failures
    FROM check_results
)"""

FAILED_CHECKS = f"""
SELECT * FROM {_AUDIT}
QUALIFY failures > 0
    AND run_id = first(run_id) OVER (PARTITION BY dataset ORDER BY run_at DESC, run_id DESC)
"""

CHECK_FAILURE_STREAKS = f"""
WITH runs AS (
    SELECT *, count(*) FILTER (failures <= 0) OVER history AS passes,
        lead(run_at) OVER history AS next_at
    FROM {_AUDIT} WHERE failures IS NOT NULL
    WINDOW history AS (
        PARTITION BY dataset, check_name, table_name, column_name ORDER BY run_at, run_id
    )
)
SELECT dataset, check_name, table_name, column_name,
    first(run_id ORDER BY run_at, run_id) AS first_run_id, min(run_at) AS started_at,
    max(run_at) AS last_failed_at, count(*) AS runs, max(failures) AS peak_failures,
    last(next_at ORDER BY run_at, run_id) AS recovered_at
FROM runs WHERE failures > 0 GROUP BY dataset, check_name, table_name, column_name, passes
"""

ANOMALY_CONTEXT = f"""
WITH anomalies AS (
    SELECT symbol, window_start, max(range_pct) AS price_range_pct,
        max(price_volatility) AS price_volatility
    FROM {KEYED_BARS} GROUP BY ALL HAVING max(range_pct) > 10
), contexts AS (
    SELECT own.*, count(near.symbol) AS context_bars, avg(near.avg_price) AS context_avg_price,
        avg(near.price_volatility) AS context_volatility,
        max(near.range_pct) AS context_max_range_pct,
        avg(near.avg_price) FILTER (near.window_start < own.window_start) AS price_before,
        avg(near.avg_price) FILTER (near.window_start > own.window_start) AS price_after
    FROM anomalies AS own
    LEFT JOIN {KEYED_BARS} AS near ON own.symbol = near.symbol
        AND abs(date_diff('minute', own.window_start, near.window_start)) BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT * EXCLUDE (price_before, price_after),
    price_volatility / nullif(context_volatility, 0) AS volatility_ratio,
    (price_after - price_before) / nullif(price_before, 0) * 100 AS price_shift_pct
FROM contexts
"""

DIAGNOSE_FAILURES = f"SELECT * EXCLUDE (price_shift_pct) FROM ({ANOMALY_CONTEXT})"
