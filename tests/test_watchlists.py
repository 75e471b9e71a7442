from pyspark.sql.functions import col

from tests.compare import to_sorted_tuples
from tests.rows import bar, make_bars_df
from tickloom.feeds import QUOTES, TRADES
from tickloom.operators.watchlists import (
    build_watchlists,
    filter_watched,
    compute_watchlist_coverage,
)


def test_watchlist_trims_entries_and_ignores_blanks_and_case(spark):
    watchlists_df = build_watchlists(
        spark, {"binance": "BTCUSDT, ethusdt ,,  ,btcusdt"}
    )
    bars_df = make_bars_df(
        spark, *[bar(symbol, 0) for symbol in ("BTCUSDT", "EthUsdt", "", "IBM")]
    )
    watched_df = filter_watched(bars_df, col("symbol"), watchlists_df, TRADES)
    assert to_sorted_tuples(watched_df, "symbol") == [("BTCUSDT",), ("EthUsdt",)]


def test_source_without_watchlist_uses_default_symbols(spark):
    bars_df = make_bars_df(
        spark, *[bar(symbol, 0) for symbol in ("BTCUSDT", "MSFT", "XYZ")]
    )
    watched_df = filter_watched(bars_df, col("symbol"), build_watchlists(spark), QUOTES)
    assert to_sorted_tuples(watched_df, "symbol") == [("MSFT",)]


def test_coverage_reports_watched_unwatched_and_zero_tick_symbols(spark):
    watchlists_df = build_watchlists(spark, {"binance": "A,B", "alphavantage": ""})
    ticks_df = make_bars_df(
        spark, bar("A", 0), bar("a", 0), bar("A", 0, source="alphavantage")
    )
    assert to_sorted_tuples(compute_watchlist_coverage(watchlists_df, ticks_df)) == [
        ("alphavantage", "a", False, 1),
        ("binance", "a", True, 2),
        ("binance", "b", True, 0),
    ]
