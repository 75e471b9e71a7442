from math import log, sqrt

from pytest import approx

from tests.compare import to_sorted_tuples
from tests.rows import DAY_MINUTES, at, bar, make_bars_df
from tickloom.operators import prices


def series(spark, prices_by_minute: dict):
    return make_bars_df(
        spark, *[bar("A", minute, price) for minute, price in prices_by_minute.items()]
    )


def test_moving_averages_use_time_based_windows(spark):
    averages_df = prices.compute_moving_averages(
        series(spark, {0: 1, 55: 2, 56: 4, 60: 6, 61: -1})
    )
    assert to_sorted_tuples(averages_df)[-1] == ("A", at(60), 6, 5, 4, 4, 3)


def test_forward_fill_stops_at_max_age_and_last_price(spark):
    filled_df = prices.forward_fill_prices(
        series(spark, {58: 1, 70: 2, 72: 3}), max_age_minutes=2
    )
    expected = [(58, 1, 0), (59, 1, 1), (60, 1, 2), (70, 2, 0), (71, 2, 1), (72, 3, 0)]
    assert to_sorted_tuples(filled_df) == [
        ("A", at(minute), price, age) for minute, price, age in expected
    ]


def test_detects_inter_bar_jump_across_multi_day_gap(spark):
    minute_after_gap = 1 + 9 * DAY_MINUTES
    jumps_df = prices.detect_inter_bar_jumps(
        series(spark, {0: 100, 1: 110, minute_after_gap: 55})
    )
    assert to_sorted_tuples(jumps_df) == [
        ("A", at(minute_after_gap), at(1), 9 * DAY_MINUTES, 110, 55, -50)
    ]


def test_returns_span_midnight_but_drawdown_peak_resets_daily(spark):
    daily_df = prices.compute_daily_realized_volatility(
        series(spark, {59: 200, 60: 100, 62: 75})
    )
    assert to_sorted_tuples(daily_df.drop("symbol")) == [
        (at(59).date(), 1, 0, None, 0),
        (at(60).date(), 2, 1, approx(log(2)), 25),
    ]


def test_top_movers_are_ranked_by_absolute_change(spark):
    closes = {"A": 110, "B": 50, "C": 150}
    rows = [bar(symbol, 0) for symbol in "ABCD"] + [
        bar(symbol, 9, close) for symbol, close in closes.items()
    ]
    movers_df = prices.rank_daily_top_movers(make_bars_df(spark, *rows), places=2)
    assert to_sorted_tuples(movers_df, "place", "symbol", "change_pct") == [
        (1, "B", -50),
        (2, "C", 50),
    ]


def test_ewma_surprise_is_null_when_prior_volatility_is_missing_or_zero(spark):
    volatility_df = prices.compute_ewma_volatility(
        series(spark, {0: 1, 1: 1, 2: 2, 900: 1})
    )
    first_volatility = sqrt(0.06) * log(2)
    second_volatility = sqrt(0.06 * 1.94) * log(2)
    assert to_sorted_tuples(
        volatility_df, "window_start", "volatility", "surprise"
    ) == [
        (at(1), 0, None),
        (at(2), approx(first_volatility), None),
        (at(900), approx(second_volatility), approx(-log(2) / first_volatility)),
    ]
