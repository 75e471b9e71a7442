from tests.compare import to_sorted_tuples
from tests.rows import (
    at,
    bar,
    make_bars_df,
    make_df,
    to_iso_string,
    quote_record,
    trade_record,
)
from tickloom.operators import blind_spots


def test_detects_price_jump_missed_due_to_late_arriving_trade(spark):
    trades = [
        trade_record("A", 1, "100", 899, to_iso_string(at(15))),
        trade_record("A", 2, "150", 899, to_iso_string(at(15, 0.001))),
        trade_record("A", 3, "100", 900, to_iso_string(at(29))),
        trade_record("A", 4, "100", 900, "unknown"),
    ]
    corrections_df = blind_spots.find_late_corrections(
        make_df(spark, "bronze_trades", trades)
    )
    assert to_sorted_tuples(corrections_df) == [
        ("A", at(14), 1, 1, 100, 125, at(15, 0.001), True)
    ]


def test_deduplicating_recurring_price_leaves_stale_price_and_volume(spark):
    quotes = [
        quote_record("IBM", price, n, str(10 * n)) for n, price in enumerate("121")
    ]
    loss_df = blind_spots.measure_quote_dedupe_loss(
        make_df(spark, "bronze_quotes", quotes)
    )
    assert to_sorted_tuples(loss_df) == [("IBM", "2026-03-02", 3, 2, "1", "2", 20, 10)]


def test_conflicts_include_cross_feed_misclassified_and_non_canonical_symbols(spark):
    trade_bars = [
        bar(symbol, 0)
        for symbol in ("BTCUSDT", "BTCUSDT", "btcusdt ", "ETHBTC", "COIN")
    ]
    quote_bars = [bar(symbol, 0, source="alphavantage") for symbol in ("COIN", "IBM")]
    assert to_sorted_tuples(
        blind_spots.find_symbol_conflicts(make_bars_df(spark, *trade_bars, *quote_bars))
    ) == [
        ("COIN", "in_both_feeds", "COIN", 2),
        ("ETHBTC", "misclassified", "ETHBTC", 1),
        ("btcusdt ", "misclassified", "BTCUSDT", 1),
        ("btcusdt ", "respelled", "BTCUSDT", 1),
    ]
