"""Shared SQL fragments for the DuckDB queries. All timestamps are timezone-naive UTC."""


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_number(expr: str) -> str:
    number_pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    is_number = f"regexp_full_match({expr}, '{number_pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_number} THEN {value} END"


def parse_timestamp(expr: str) -> str:
    naive_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?"
    with_seconds = rf"regexp_replace({expr}, '(T\d\d:\d\d)([Z+-])', '\1:00\2')"
    return rf"""CASE
        WHEN regexp_full_match({expr}, '{naive_pattern}') THEN try_cast({expr} AS TIMESTAMP)
        WHEN regexp_full_match({expr}, '{naive_pattern}(Z|[+-]\d\d(:?\d\d)?)')
            THEN {to_utc(f"try_cast({with_seconds} AS TIMESTAMPTZ)")}
    END"""


def parse_json_object(expr: str) -> str:
    value = f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"
    return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {value} END"


def json_field(path: str, sql_type: str) -> str:
    """Build SQL to extract ``path`` from ``doc`` as ``sql_type``; NULL on a JSON type mismatch."""
    json_types = "'BIGINT', 'UBIGINT'" if sql_type == "BIGINT" else f"'{sql_type}'"
    value = f"try_cast(doc ->> '{path}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{path}') IN ({json_types}) THEN {value} END"


ASSET_CLASS = "CASE WHEN symbol LIKE '%USDT' THEN 'cripto' ELSE 'acao' END"
RANGE_PCT = "(max_price - min_price) / nullif(min_price, 0) * 100"

FRAMES = f"""(
    SELECT message_id, {to_utc("received_at")} AS received_at, session_id,
        doc IS NOT NULL AS is_object,
        coalesce((doc ->> '$.data.e') = 'trade', false) AS is_trade_event,
        {json_field("$.data.s", "VARCHAR")} AS symbol,
        {json_field("$.data.t", "BIGINT")} AS trade_id,
        {json_field("$.data.p", "VARCHAR")} AS price,
        {json_field("$.data.q", "VARCHAR")} AS quantity,
        {json_field("$.data.T", "BIGINT")} AS trade_time_ms,
        {json_field("$.data.m", "BOOLEAN")} AS is_buyer_maker
    FROM (SELECT *, {parse_json_object("message")} AS doc FROM trade_messages)
)"""
COMPLETE_TRADE = """(
    symbol IS NOT NULL AND trade_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
    AND trade_time_ms IS NOT NULL AND is_buyer_maker IS NOT NULL
)"""
PARSED_TRADES = f"(SELECT * FROM {FRAMES} WHERE is_trade_event AND {COMPLETE_TRADE})"
TRADE_PAYLOAD = "symbol, trade_id, price, quantity, trade_time_ms, is_buyer_maker"

RESPONSES = f"""(
    SELECT response_id, {to_utc("polled_at")} AS polled_at, poller_id, requested_symbol,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'failed'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_has_any(json_keys(doc), ['Note', 'Information']) THEN 'throttled'
            WHEN len(json_keys(doc, '$."Global Quote"')) > 0 THEN 'ok'
            ELSE 'missing'
        END AS status,
        doc ->> '$."Global Quote"."01. symbol"' AS symbol,
        doc ->> '$."Global Quote"."05. price"' AS price,
        doc ->> '$."Global Quote"."06. volume"' AS volume,
        doc ->> '$."Global Quote"."07. latest trading day"' AS latest_trading_day,
        doc ->> '$."Global Quote"."08. previous close"' AS previous_close,
        doc ->> '$."Global Quote"."10. change percent"' AS change_percent
    FROM (SELECT *, {parse_json_object("body")} AS doc FROM quote_responses)
)"""
PARSED_QUOTES = f"(SELECT * FROM {RESPONSES} WHERE status = 'ok')"
QUOTE_PAYLOAD = (
    "symbol, price, volume, latest_trading_day, previous_close, change_percent"
)

WATCHED_SYMBOLS = """(
    SELECT DISTINCT source, lower(trim(entry, ' ')) AS symbol
    FROM (SELECT source, unnest(string_split(symbols, ',')) AS entry FROM watchlists)
    WHERE trim(entry, ' ') <> ''
)"""

LINES = rf"""(
    SELECT *, split_part(file_path, '/', 1) AS folder,
        row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no,
        split_part(file_path, '/', 2)::DATE AS ingest_date,
        regexp_full_match(line, '\s*') AS is_blank, {parse_json_object("line")} AS doc
    FROM bronze_lines
)"""
_NUMBERED_RECORDS = f"""(
    SELECT file_path, line_no,
        folder, doc ->> '$.ingested_at' AS ingested_at, doc ->> '$.source' AS source,
        doc ->> '$.payload.symbol' AS symbol, doc ->> '$.payload.price' AS price,
        doc ->> '$.payload.quantity' AS quantity,
        {json_field("$.payload.trade_id", "BIGINT")} AS trade_id,
        {json_field("$.payload.trade_time_ms", "BIGINT")} AS trade_time_ms,
        {json_field("$.payload.is_buyer_maker", "BOOLEAN")} AS is_buyer_maker
    FROM {LINES} WHERE folder = 'binance' AND NOT is_blank
    UNION ALL BY NAME
    SELECT file_path, line_no,
        folder, doc ->> '$.ingested_at' AS ingested_at, doc ->> '$.source' AS source,
        doc ->> '$.payload.symbol' AS symbol, doc ->> '$.payload.price' AS price,
        doc ->> '$.payload.volume' AS volume,
        doc ->> '$.payload.latest_trading_day' AS latest_trading_day,
        doc ->> '$.payload.previous_close' AS previous_close,
        doc ->> '$.payload.change_percent' AS change_percent
    FROM {LINES} WHERE folder = 'alphavantage' AND NOT is_blank
)"""
LINE_RECORDS = f"(SELECT * EXCLUDE (file_path, line_no) FROM {_NUMBERED_RECORDS})"
LINE_TICKS = f"""(
    SELECT file_path, line_no, folder AS source,
        CASE folder WHEN 'binance' THEN epoch_ms(trade_time_ms) ELSE {parse_timestamp("ingested_at")} END
            AS event_time,
        symbol, {parse_number("price")} AS price, {parse_number("coalesce(quantity, volume)")} AS quantity
    FROM {_NUMBERED_RECORDS} WHERE symbol IS NOT NULL
)"""

TRADE_RECORDS = f"(SELECT {parse_timestamp('ingested_at')} AS ingested_at, payload.* FROM bronze_trades)"
QUOTE_RECORDS = f"(SELECT {parse_timestamp('ingested_at')} AS ingested_at, payload.* FROM bronze_quotes)"
RANKED_TRADES = f"""(
    SELECT *, symbol IS NULL OR trade_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY symbol, trade_id
        ORDER BY ingested_at, trade_time_ms, price, quantity, is_buyer_maker
    ) AS kept
    FROM {TRADE_RECORDS}
)"""


def trade_ticks(records: str) -> str:
    return f"""(
        SELECT 'binance' AS source, epoch_ms(trade_time_ms) AS event_time, symbol,
            {parse_number("price")} AS price, {parse_number("quantity")} AS quantity, trade_id
        FROM {records} WHERE symbol IS NOT NULL
    )"""


def quote_ticks(records: str) -> str:
    return f"""(
        SELECT 'alphavantage' AS source, ingested_at AS event_time, symbol,
            {parse_number("price")} AS price, {parse_number("volume")} AS quantity, latest_trading_day
        FROM {records} WHERE symbol IS NOT NULL
    )"""


TRADE_TICKS = trade_ticks(TRADE_RECORDS)
QUOTE_TICKS = quote_ticks(QUOTE_RECORDS)
TICKS = f"({TRADE_TICKS} UNION ALL BY NAME {QUOTE_TICKS})"


def aggregate_bars(ticks: str, extra_measures: str = "") -> str:
    return f"""(
        SELECT date_trunc('minute', event_time) AS window_start,
            date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
            symbol, avg(price) AS avg_price, stddev_samp(price) AS price_volatility,
            min(price) AS min_price, max(price) AS max_price,
            CASE source WHEN 'binance' THEN sum(quantity) ELSE max(quantity) END AS total_volume,
            count(*) AS tick_count, source, {extra_measures}
        FROM {ticks} WHERE event_time IS NOT NULL
        GROUP BY source, symbol, date_trunc('minute', event_time)
    )"""


MEASURES = "avg_price, price_volatility, min_price, max_price, total_volume, tick_count"
BARS = f"""(
    SELECT {to_utc("window_start")} AS window_start, {to_utc("window_end")} AS window_end, symbol,
        {MEASURES}, source
    FROM price_aggregates
)"""
KEYED_BARS = f"""(
    SELECT *, {RANGE_PCT} AS range_pct FROM {BARS}
    WHERE symbol IS NOT NULL AND window_start IS NOT NULL
)"""
MINUTE_PRICES = f"""(
    SELECT symbol, window_start, avg(avg_price) AS price FROM {KEYED_BARS}
    WHERE avg_price > 0 GROUP BY ALL
)"""
MINUTE_RANGES = f"""(
    SELECT symbol, window_start, max(range_pct) AS range_pct FROM {KEYED_BARS}
    WHERE range_pct IS NOT NULL GROUP BY ALL
)"""

SYMBOL_TEXT = "coalesce(symbol, '_null_')"
MINUTE_TEXT = "coalesce(strftime(window_start, '%Y-%m-%d %H:%M:%S+00'), '_null_')"
BAR_ID = f"md5({SYMBOL_TEXT} || '-' || {MINUTE_TEXT})"
