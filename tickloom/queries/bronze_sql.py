"""DuckDB SQL equivalents of the queries in :mod:`tickloom.queries.bronze`."""

from tickloom.queries.shared_sql import (
    LINE_RECORDS,
    LINES,
    PARSED_QUOTES,
    PARSED_TRADES,
    QUOTE_PAYLOAD,
    QUOTE_RECORDS,
    RANKED_TRADES,
    RESPONSES,
    TICKS,
    TRADE_PAYLOAD,
    TRADE_RECORDS,
    WATCHED_SYMBOLS,
)

PARSE_TRADES = f"""
SELECT message_id, {TRADE_PAYLOAD}, symbol || ':' || trade_id AS dedupe_key FROM {PARSED_TRADES}
"""

QUOTE_RESPONSE_STATUS = f"SELECT response_id, requested_symbol, status FROM {RESPONSES}"

PARSE_QUOTES = f"SELECT response_id, {QUOTE_PAYLOAD} FROM {PARSED_QUOTES}"

BRONZE_ENVELOPE = f"""
SELECT replace(polled_at::VARCHAR, ' ', 'T') || '+00:00' AS ingested_at, 'alphavantage' AS source,
    {QUOTE_PAYLOAD}
FROM {PARSED_QUOTES}
"""

SYMBOL_WATCHLIST = f"""
SELECT source, symbol, coalesce(watched, false) AS watched, coalesce(records, 0) AS records
FROM (SELECT *, true AS watched FROM {WATCHED_SYMBOLS})
FULL JOIN (
    SELECT source, lower(symbol) AS symbol, count(*) AS records FROM {TICKS} GROUP BY 1, 2
) USING (source, symbol)
"""

DEDUPE_TRADES = f"SELECT ingested_at, {TRADE_PAYLOAD} FROM {RANKED_TRADES} WHERE kept"

DEDUPE_QUOTES = f"""
SELECT ingested_at, {QUOTE_PAYLOAD}, count(*) OVER same_key AS copies
FROM {QUOTE_RECORDS}
WINDOW same_key AS (PARTITION BY symbol, latest_trading_day, price)
QUALIFY 1 = row_number() OVER (
    same_key ORDER BY ingested_at, volume, previous_close, change_percent
)
"""

BRONZE_WRITE = f"""
SELECT 'binance' AS source, received_at::DATE AS ingest_date, hour(received_at)::INT AS ingest_hour,
    received_at AS ingested_at, {TRADE_PAYLOAD}
FROM {PARSED_TRADES}
QUALIFY 1 = row_number() OVER (
    PARTITION BY session_id, symbol, trade_id ORDER BY received_at, message_id
)
"""

BRONZE_SCAN = f"SELECT * FROM {LINE_RECORDS}"

BRONZE_RESUME_MERGE = f"""
SELECT 'binance' AS source, received_at AS ingested_at, {TRADE_PAYLOAD}
FROM {PARSED_TRADES} ANTI JOIN {TRADE_RECORDS} USING (symbol, trade_id)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY received_at, message_id) = 1
"""

BRONZE_COMPACTION = f"""
SELECT file_path, folder AS source, ingest_date, count(*) AS total_lines,
    count(*) FILTER (outcome = 'blank') AS blank_lines,
    count(*) FILTER (outcome = 'broken') AS broken_lines,
    count(*) FILTER (outcome = 'misfiled') AS misfiled_lines,
    count(*) FILTER (outcome = 'no_symbol') AS no_symbol_lines,
    count(*) FILTER (outcome = 'repeated') AS repeated_lines,
    count(*) FILTER (outcome = 'stored') AS stored_lines
FROM (
    SELECT *, CASE
        WHEN is_blank THEN 'blank'
        WHEN doc IS NULL THEN 'broken'
        WHEN (doc ->> '$.source') <> folder THEN 'misfiled'
        WHEN (doc ->> '$.payload.symbol') IS NULL THEN 'no_symbol'
        WHEN line_id > min(line_id) OVER (PARTITION BY file_path, line) THEN 'repeated'
        ELSE 'stored'
    END AS outcome
    FROM {LINES}
)
GROUP BY ALL
"""

BRONZE_SCHEMA_DRIFT = f"""
WITH usable AS (
    SELECT folder AS source, ingest_date, (doc -> '$.payload')::MAP(VARCHAR, VARCHAR) AS payload,
        string_split(
            CASE folder WHEN 'binance' THEN '{TRADE_PAYLOAD}' ELSE '{QUOTE_PAYLOAD}' END, ', '
        ) AS schema_fields
    FROM {LINES} WHERE json_type(doc, '$.payload') = 'OBJECT'
), fields AS (
    SELECT DISTINCT source, ingest_date, unnest(map_keys(payload) || schema_fields) AS field_name
    FROM usable
)
SELECT source, ingest_date, field_name, list_contains(schema_fields, field_name) AS declared,
    count(payload[field_name]) AS filled_lines,
    count(*) FILTER (map_contains(payload, field_name) AND payload[field_name] IS NULL)
        AS null_lines,
    count(*) FILTER (NOT map_contains(payload, field_name)) AS absent_lines
FROM usable JOIN fields USING (source, ingest_date)
GROUP BY ALL
"""
