from tests.compare import to_sorted_tuples
from tests.rows import (
    DAY_MINUTES,
    at,
    bar,
    make_bars_df,
    make_df,
    message,
    quote_record,
    response,
    trade_frame,
    trade_record,
)
from tickloom.feeds import TRADES
from tickloom.operators import consistency, feed_health
from tickloom.operators.ticks import to_ticks
from tickloom.operators.watchlists import build_watchlists


def test_ingest_funnel_assigns_one_outcome_per_frame(spark):
    trade = trade_frame("BTCUSDT", 1)
    frames_by_session = {
        1: [
            trade,
            trade,
            "{",
            "{}",
            trade_frame("BTCUSDT", None),
            trade_frame("XYZ", 1),
        ],
        2: [trade, trade, trade],
    }
    frames = [
        (session_id, text)
        for session_id, texts in frames_by_session.items()
        for text in texts
    ]
    rows = [
        message(message_id, 0, text, session_id)
        for message_id, (session_id, text) in enumerate(frames)
    ]
    messages_df = make_df(spark, "trade_messages", rows)
    funnel_df = feed_health.compute_ingest_funnel(messages_df, build_watchlists(spark))
    first_session_outcomes = [
        "ignored",
        "incomplete",
        "landed",
        "malformed",
        "resent_in_session",
        "unwatched",
    ]
    assert to_sorted_tuples(funnel_df, "session_id", "outcome", "messages") == [
        *[(1, outcome, 1) for outcome in first_session_outcomes],
        (2, "resent_across_sessions", 1),
        (2, "resent_in_session", 2),
    ]


def test_finds_very_large_trade_id_gap(spark):
    trades = [
        trade_record("A", 1),
        trade_record("A", 2, second=9),
        trade_record("A", 2, second=5),
    ]
    trades += [trade_record("A", 2**50, trade_time_ms=None), trade_record("B", 7)]
    gaps_df = feed_health.find_trade_id_gaps(make_df(spark, "bronze_trades", trades))
    assert to_sorted_tuples(gaps_df) == [("A", 3, 2**50 - 1, 2**50 - 3, at(0, 5), None)]


def test_outage_counts_minutes_with_no_data_from_entire_source(spark):
    rows = [bar("A", 50), bar("A", 55), bar("A", 65), bar("B", 59), bar("B", 60)]
    outages_df = feed_health.find_feed_outages(
        make_bars_df(spark, *rows, bar("A", 61, source="other"))
    )
    assert to_sorted_tuples(outages_df) == [("binance", "A", at(56), at(65), 9, 7)]


def test_staleness_is_relative_to_latest_ingestion_time(spark):
    arrival_seconds = {"NEWEST": 1000, "EDGE": 99.5, "STALE": 99}
    trades = [
        trade_record(symbol, 1, second=second)
        for symbol, second in arrival_seconds.items()
    ]
    trades_df = make_df(
        spark, "bronze_trades", [*trades, trade_record("UNKNOWN", 1, arrival="?")]
    )
    freshness_df = feed_health.check_symbol_freshness(
        to_ticks(trades_df, TRADES, "ingested_at")
    )
    assert to_sorted_tuples(freshness_df, "seconds_behind", "stale") == [
        (0, False),
        (900, False),
        (901, True),
        (None, True),
    ]


def test_poll_audit_checks_rate_limits_across_midnight(spark):
    seconds = [-48, -36, -24, -12, 0, 11.999999, 24, *[900] * 25]
    polls = [
        response(response_id, 3600 + second, "{}")
        for response_id, second in enumerate(seconds)
    ]
    audit_df = feed_health.audit_poll_rates(make_df(spark, "quote_responses", polls))
    assert to_sorted_tuples(audit_df) == [
        (1, at(0).date(), 4, 0, 0, 0, 0),
        (1, at(60).date(), 28, 25, 21, 3, 0),
    ]


def test_volume_drop_requires_strictly_earlier_quote(spark):
    quotes = [
        quote_record("IBM", "101", 0, "5", change_percent="1.005%"),
        quote_record("IBM", "101", 0, "9", change_percent="2%"),
        quote_record("IBM", "101", 7200, "8", previous_close="0"),
    ]
    daily_df = consistency.check_quote_consistency(
        make_df(spark, "bronze_quotes", quotes)
    )
    assert to_sorted_tuples(daily_df) == [("IBM", "2026-03-02", 3, 1, 1, 2, 1)]


def test_quote_joins_latest_trade_within_previous_five_minutes(spark):
    trades = [trade_record("A", None, "99", 590), trade_record("A", 1, "50", 590)]
    quotes = [
        quote_record("A", second=second)
        for second in (589.999999, 590, 890, 890.000001)
    ]
    divergence_df = consistency.compute_cross_feed_divergence(
        make_df(spark, "bronze_trades", trades),
        make_df(spark, "bronze_quotes", [*quotes, quote_record("UNTRADED")]),
    )
    assert [
        ratio for _, ratio in to_sorted_tuples(divergence_df, "quoted_at", "ratio")
    ] == [None, 2, 2, None]


def test_reconciliation_covers_only_dates_in_both_layers(spark):
    trades = [
        trade_record(symbol, 1) for symbol in ("differs", "doubled", "match", "missing")
    ]
    ticks_df = to_ticks(make_df(spark, "bronze_trades", trades), TRADES)
    rows = [bar(symbol, 0) for symbol in ("doubled", "doubled", "extra", "match")]
    rows += [bar("differs", 0, tick_count=2), bar("unjudged", DAY_MINUTES)]
    reconciled_df = consistency.reconcile_bars(ticks_df, make_bars_df(spark, *rows))
    statuses = ["differs", "doubled", "extra", "match", "missing"]
    assert to_sorted_tuples(reconciled_df, "symbol", "status") == list(
        zip(statuses, statuses)
    )
