"""The frames and responses here are made up for the tests, and many are corrupted on purpose."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import to_sorted_tuples
from tests.odd_market import ESCAPED_NOTICE
from tests.rows import (
    START,
    make_df,
    message,
    to_epoch_millis,
    quote_body,
    response,
    trade_frame,
)
from tickloom.feeds import QUOTES, TRADES
from tickloom.operators import parsing

TRADE = trade_frame("BTCUSDT", 12345, "65000.10", q="0.01", m=True)
PAYLOAD = ("BTCUSDT", 12345, "65000.10", "0.01", to_epoch_millis(START), True)


def messages(spark, texts):
    return make_df(
        spark, "trade_messages", [message(n, 0, text) for n, text in enumerate(texts)]
    )


def responses(spark, status_body_pairs):
    rows = [
        response(n, 0, body, http_status=code)
        for n, (code, body) in enumerate(status_body_pairs)
    ]
    return make_df(spark, "quote_responses", rows)


def test_trade_parsing_ignores_json_formatting_and_extra_fields(spark):
    reordered = json.dumps(json.loads(TRADE), indent=2, sort_keys=True)
    escaped = TRADE.replace("BTC", "\\u0042TC")
    extended = TRADE.replace('"M":true', '"M":{"t":1,"data":[]}')
    trades_df = parsing.parse_trades(
        messages(spark, [TRADE, reordered, escaped, extended])
    )
    assert to_sorted_tuples(trades_df, *TRADES.payload) == [PAYLOAD] * 4


def test_rejected_frames_are_classified_by_reason(spark):
    malformed = [
        "",
        "null",
        "[]",
        "ping",
        TRADE[:-1],
        TRADE + TRADE,
        TRADE.replace('"', "'"),
    ]
    ignored = [
        '{"result": null, "id": 1}',
        '{"data": {"e": "depthUpdate"}}',
        '{"data": []}',
    ]
    ignored += [trade_frame("A", 1, e="Trade"), TRADE.replace('"data"', '"Data"')]
    incomplete = [trade_frame("A", trade_id) for trade_id in (None, "1", 1.0, 2**63)]
    incomplete += [trade_frame("A", 1, 100), trade_frame("A", 1, m="true")]
    incomplete += [TRADE.replace('"m":true,', "")]
    expected = {"malformed": malformed, "ignored": ignored, "incomplete": incomplete}
    frames_df = parsing.classify_frames(messages(spark, sum(expected.values(), [])))
    statuses = [
        status for _, status in to_sorted_tuples(frames_df, "message_id", "status")
    ]
    assert statuses == [status for status, texts in expected.items() for _ in texts]


def payload_by_standard_library(text: str) -> tuple | None:
    try:
        data = json.loads(text)["data"]
        values = tuple(data[key] for key in "estpqTm")
    except (ValueError, KeyError, TypeError):
        return None
    has_valid_types = tuple(map(type, values)) == (str, str, int, str, str, int, bool)
    return values[1:] if has_valid_types and values[0] == "trade" else None


EDITS = st.tuples(
    st.integers(0, len(TRADE)),
    st.integers(0, 2),
    st.text('"\\{}[],: \n\t-.0e9tT$é', max_size=2),
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(EDITS, min_size=200, max_size=200))
def test_corrupted_frame_parsing_matches_stdlib_json(spark, edits):
    texts = [
        TRADE[:start] + inserted + TRADE[start + delete_count :]
        for start, delete_count, inserted in edits
    ]
    expected_payloads = enumerate(map(payload_by_standard_library, texts))
    trades_df = parsing.parse_trades(messages(spark, texts))
    actual = to_sorted_tuples(trades_df, "message_id", *TRADES.payload)
    assert actual == [
        (message_id, *payload) for message_id, payload in expected_payloads if payload
    ]


def test_response_gets_first_matching_status(spark):
    quote = quote_body("IBM")
    expected = {
        (None, None): "failed",
        (400, quote): "failed",
        (200, None): "malformed",
        (200, "<html>Note</html>"): "malformed",
        (200, quote[:-1]): "malformed",
        (200, '{"Note": "slow down"}'): "throttled",
        (200, quote[:-1] + ', "Information": null}'): "throttled",
        (200, ESCAPED_NOTICE): "throttled",
        (200, "{}"): "missing",
        (200, '{"Global Quote": {}, "note": 1}'): "missing",
        (200, '{"Global Quote": "IBM"}'): "missing",
        (399, quote): "ok",
        (200, '{"Global Quote": {"Note": "nested"}}'): "ok",
    }
    responses_df = responses(spark, expected)
    statuses = to_sorted_tuples(
        parsing.classify_responses(responses_df), "response_id", "status"
    )
    assert statuses == list(enumerate(expected.values()))
    assert to_sorted_tuples(
        parsing.filter_throttled_responses(responses_df), "response_id"
    ) == [(5,), (6,), (7,)]


def test_quote_fields_are_parsed_as_nullable_strings(spark):
    full_body = quote_body(
        "IBM", "243.29", "4919572", previous_close="240.00", change_percent="1.37%"
    )
    partial_body = '{"Global Quote": {"05. price": "n/a", "06. volume": null}}'
    quotes_df = parsing.parse_quotes(
        responses(spark, [(200, full_body), (200, partial_body), (200, "{}")])
    )
    assert to_sorted_tuples(quotes_df, *QUOTES.payload) == [
        ("IBM", "243.29", "4919572", "2026-03-02", "240.00", "1.37%"),
        (None, "n/a", None, None, None, None),
    ]


def test_throttling_key_is_detected_regardless_of_value(spark):
    body = quote_body("IBM")[:-1] + ', "Note": {"a": 1, "a": 2}}'
    responses_df = make_df(spark, "quote_responses", [response(1, 0, body)])
    assert to_sorted_tuples(parsing.classify_responses(responses_df), "status") == [
        ("throttled",)
    ]
