"""Classify raw trade frames and quote responses and parse them into payload columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    json_object_keys,
    lit,
    size,
    when,
)

from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.columns import all_of, any_of, with_pushdown_barrier
from tickloom.functions.json_text import (
    is_json_string,
    object_pattern,
    value_pattern,
    with_parsed_json,
)

# The exchange's JSON keys for the payload fields, and the event type of a trade.
TRADE_KEYS = {
    "symbol": "s",
    "trade_id": "t",
    "price": "p",
    "quantity": "q",
    "trade_time_ms": "T",
    "is_buyer_maker": "m",
}
TRADE_EVENT = "trade"

# The quote provider's JSON keys for the quote object, its payload fields and throttling notices.
QUOTE_OBJECT = "Global Quote"
QUOTE_KEYS = {
    "symbol": "01. symbol",
    "price": "05. price",
    "volume": "06. volume",
    "latest_trading_day": "07. latest trading day",
    "previous_close": "08. previous close",
    "change_percent": "10. change percent",
}
THROTTLE_KEYS = ("Note", "Information")

MIN_HTTP_ERROR_STATUS = 400

# Sort keys that order each feed's raw rows by arrival.
MESSAGE_ORDER = ("received_at", "message_id")
RESPONSE_ORDER = ("polled_at", "response_id")

_FAST_PATH_TRADE_FIELDS = {
    "e": f'"{TRADE_EVENT}"',
    "E": value_pattern("bigint", captured=False),
    **{
        TRADE_KEYS[name]: value_pattern(sql_type)
        for name, sql_type in TRADES.payload.items()
    },
    "M": value_pattern("boolean", captured=False),
}
_FAST_PATH_FRAME_PATTERN = object_pattern(
    {
        "stream": value_pattern("string", captured=False),
        "data": object_pattern(_FAST_PATH_TRADE_FIELDS),
    }
)
_FAST_PATH_QUOTE_FIELDS = {
    QUOTE_KEYS[name]: value_pattern("string") for name in QUOTES.payload
}
_FAST_PATH_RESPONSE_PATTERN = object_pattern(
    {QUOTE_OBJECT: object_pattern(_FAST_PATH_QUOTE_FIELDS)}
)


def classify_frames(messages: DataFrame) -> DataFrame:
    """Replace ``message`` with the trade payload columns and a ``status``.

    The status is ``malformed`` if the frame is not a single JSON object, ``ignored`` if it is not a
    trade event, ``incomplete`` if a field is missing, null or of the wrong JSON type, and ``trade``
    otherwise.
    """
    string_fields = [
        name for name, sql_type in TRADES.payload.items() if sql_type == "string"
    ]
    # Parse strings as variants to preserve the JSON type; a string field would accept any value.
    types = {**TRADES.payload, **dict.fromkeys(string_fields, "variant")}
    raw_fields = ", ".join(f"{key} {types[name]}" for name, key in TRADE_KEYS.items())
    renamed_fields = ", ".join(f"{name} {types[name]}" for name in TRADE_KEYS)
    schema = f"data struct<e string, {raw_fields}>"
    frames = with_parsed_json(
        messages, col("message"), schema, _FAST_PATH_FRAME_PATTERN, TRADES.payload
    )
    # The field names t and T are ambiguous to Spark, so rename them by position with a cast.
    frames = frames.withColumn(
        "data", col("parsed.data").cast(f"struct<e string, {renamed_fields}>")
    )

    fast_path, data = col("usual"), col("data")
    is_complete = all_of(
        is_json_string(data[name]) if name in string_fields else data[name].isNotNull()
        for name in TRADES.payload
    )
    status = (
        when(fast_path.isNotNull(), "trade")
        .when(col("parsed").isNull(), "malformed")
        .when(~data["e"].eqNullSafe(TRADE_EVENT), "ignored")
        .when(~is_complete, "incomplete")
        .otherwise("trade")
    )
    payload = {
        name: coalesce(fast_path[name], data[name].cast(sql_type))
        for name, sql_type in TRADES.payload.items()
    }
    classified = frames.withColumns({"status": status, **payload})
    return with_pushdown_barrier(
        classified.drop("message", "usual", "parsed", "data"), "status", *payload
    )


def parse_trades(messages: DataFrame) -> DataFrame:
    """Return the complete trade frames, with payload columns in place of ``message``."""
    return classify_frames(messages).filter(col("status") == "trade").drop("status")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the quote payload columns and a ``status``.

    In order of precedence, the status is ``failed``, ``malformed``, ``throttled``, ``ok`` or
    ``missing``. A throttling key counts even if its value is null or a quote is also present.
    """
    schema = f"`{QUOTE_OBJECT}` map<string, string>"
    parsed_df = with_parsed_json(
        responses, col("body"), schema, _FAST_PATH_RESPONSE_PATTERN, QUOTES.payload
    )

    fast_path = col("usual")
    parsed_body = col("parsed")
    http_status = col("http_status")
    quote = parsed_body[QUOTE_OBJECT]
    status = (
        when(http_status.isNull() | (http_status >= MIN_HTTP_ERROR_STATUS), "failed")
        .when(fast_path.isNotNull(), "ok")
        .when(parsed_body.isNull(), "malformed")
        .when(
            arrays_overlap(json_object_keys("body"), lit(list(THROTTLE_KEYS))),
            "throttled",
        )
        .when(size(quote) > 0, "ok")
        .otherwise("missing")
    )
    payload = {
        name: coalesce(fast_path[name], quote[key]) for name, key in QUOTE_KEYS.items()
    }
    classified = parsed_df.withColumns({"status": status, **payload})
    return with_pushdown_barrier(
        classified.drop("body", "usual", "parsed"), "status", *payload
    )


def filter_throttled_responses(responses: DataFrame) -> DataFrame:
    """Return throttled responses, parsing only bodies with a throttling key or Unicode escape."""
    is_candidate = any_of(
        col("body").contains(text) for text in (*THROTTLE_KEYS, "\\u")
    )
    return classify_responses(responses.filter(is_candidate)).filter(
        col("status") == "throttled"
    )


def parse_quotes(responses: DataFrame) -> DataFrame:
    """Return the responses with a usable quote, with payload columns in place of ``body``."""
    return classify_responses(responses).filter(col("status") == "ok").drop("status")
