from pyspark.sql.functions import col
from pytest import approx

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.odd_market import generate_dirty_market_data
from tests.rows import (
    at,
    bar,
    make_bars_df,
    make_df,
    to_iso_string,
    quote_record,
    trade_record,
)
from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.clock import HOUR
from tickloom.operators import bars
from tickloom.operators.bars import BAR_COLUMNS, BAR_KEY, MEASURES
from tickloom.operators.ticks import to_ticks


def make_trade_ticks(spark, records, *extra_columns):
    return to_ticks(make_df(spark, "bronze_trades", records), TRADES, *extra_columns)


def test_aggregates_ticks_into_minute_bars(spark):
    trades = [
        trade_record("A", 1, "100", 0, quantity="1"),
        trade_record("A", 2, "106", 20, quantity="2"),
        trade_record("A", 3, "112", 59.999, quantity="3"),
        trade_record("A", 4, "111", 60, quantity="0.5"),
        trade_record("B", 1, "n/a", 7),
        trade_record("B", 2, trade_time_ms=None),
        trade_record(None, 1),
    ]
    assert to_sorted_tuples(bars.make_bars(make_trade_ticks(spark, trades))) == [
        (at(0), at(1), "A", 106, 6, 100, 112, 6, 3, "binance"),
        (at(0), at(1), "B", None, None, None, None, 1, 1, "binance"),
        (at(1), at(2), "A", 111, None, 111, 111, 0.5, 1, "binance"),
    ]


def test_quote_bars_use_max_cumulative_volume(spark):
    quotes = [
        quote_record("IBM", "240", 10, "1000"),
        quote_record("IBM", "243", 50, "1500"),
    ]
    bars_df = bars.make_bars(to_ticks(make_df(spark, "bronze_quotes", quotes), QUOTES))
    assert to_sorted_tuples(bars_df, *MEASURES) == [
        (241.5, approx(2.12132), 240, 243, 1500, 2)
    ]


def test_combined_partial_bars_match_full_aggregation(spark):
    ticks_df = make_trade_ticks(
        spark, generate_dirty_market_data()["bronze_trades"], "is_buyer_maker"
    )
    is_early = col("is_buyer_maker").isNull()
    early_df, late_df = (
        bars.make_mergeable_bars(ticks_df.filter(condition))
        for condition in (is_early, ~is_early)
    )
    assert_same_rows(
        bars.combine_bars(early_df, late_df).select(*BAR_COLUMNS),
        bars.make_bars(ticks_df),
    )


def test_rollup_matches_direct_hourly_aggregation(spark):
    ticks_df = make_trade_ticks(
        spark, generate_dirty_market_data()["bronze_trades"]
    ).dropna(subset="price")
    rollup_df = bars.roll_up(bars.make_bars(ticks_df))
    expected_df = bars.make_bars(ticks_df, HOUR)
    assert_same_rows(
        rollup_df.select(*BAR_KEY, *MEASURES), expected_df.select(*BAR_KEY, *MEASURES)
    )


def test_latest_bars_sort_nulls_last_and_rank_duplicates_separately(spark):
    rows = [bar("A", None), bar("A", 0), bar(None, 1), bar("B", 1), bar("B", 1)]
    latest_df = bars.get_latest_bars(make_bars_df(spark, *rows), count=4)
    assert to_sorted_tuples(latest_df, "place", "symbol") == [
        (1, "B"),
        (2, "B"),
        (3, None),
        (4, "A"),
    ]


def test_replayed_trades_are_counted_in_their_own_event_time_window(spark):
    replayed_at = to_iso_string(at(5))
    trades = [
        trade_record("A", 1, "100", 0),
        trade_record("A", 1, "500", 0, replayed_at, quantity="2"),
        trade_record("A", 1, "500", 60, replayed_at, quantity="4"),
        trade_record("A", 1, "500", 120, replayed_at),
        trade_record("A", None, "101", 60),
    ]
    bars_df = bars.make_deduplicated_bars(make_df(spark, "bronze_trades", trades))
    columns = (
        "window_start",
        "avg_price",
        "tick_count",
        "replayed_ticks",
        "replayed_volume",
    )
    assert to_sorted_tuples(bars_df, *columns) == [
        (at(0), 100, 1, 1, 2),
        (at(1), 101, 1, 1, 4),
    ]


def test_candles_order_by_time_and_id_and_split_volume_by_side(spark):
    trades = [
        trade_record("A", 2, "12", 0, quantity="1", is_buyer_maker=True),
        trade_record("A", 1, "10", 0, quantity="3"),
        trade_record("A", 1, "10", 0, quantity="3"),
        trade_record("A", 0, "11", 299, quantity="4", is_buyer_maker=None),
        trade_record("A", 3, "0", 5),
    ]
    candles_df = bars.make_trade_candles(make_df(spark, "bronze_trades", trades))
    assert to_sorted_tuples(candles_df) == [
        ("A", at(0), 10, 12, 10, 11, 3, 8, 10.75, 3, 1)
    ]


def test_volume_increments_ignore_stale_quotes_and_reset_each_trading_day(spark):
    quotes = [
        quote_record("IBM", second=0, volume="10"),
        quote_record("IBM", second=60, volume="7"),
        quote_record("IBM", second=3600, volume="25"),
        quote_record("IBM", second=3660, volume="4", latest_trading_day="2026-03-03"),
    ]
    increments_df = bars.compute_quote_volume_increments(
        make_df(spark, "bronze_quotes", quotes)
    )
    assert to_sorted_tuples(
        increments_df, "window_start", "running_volume", "minute_volume"
    ) == [
        (at(0), 10, 10),
        (at(1), 10, 0),
        (at(60), 25, 15),
        (at(61), 4, 4),
    ]
