"""Compare sketch estimates with exact results, on enough rows to cause approximation error."""

import math

import numpy as np

from tests.compare import to_sorted_tuples
from tests.rows import (
    START,
    at,
    bar,
    make_bars_df,
    make_df,
    to_epoch_millis,
    trade_record,
)
from tickloom.operators import sketches
from tickloom.plans.bronze import summarise_trades


def assert_within_rank_error(estimates, values, tolerance: float) -> None:
    sorted_values = sorted(values)
    for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
        min_rank = max(1, math.floor((quantile - tolerance) * len(sorted_values)))
        assert (
            estimate
            in sorted_values[
                min_rank - 1 : math.ceil((quantile + tolerance) * len(sorted_values))
            ]
        )


def test_lag_percentiles_are_observed_values_within_rank_error(spark):
    lags = (np.random.default_rng(1).lognormal(8, 2, 60_000) - 500).astype(int).tolist()
    trades = [
        trade_record("A", 1, trade_time_ms=to_epoch_millis(START) - lag) for lag in lags
    ]
    trades += [
        trade_record("A", 1, arrival="unknown"),
        trade_record("A", 1, trade_time_ms=None),
    ]
    [row] = to_sorted_tuples(
        sketches.compute_ingest_lag(make_df(spark, "bronze_trades", trades))
    )
    assert row[:5] == (
        "A",
        START.date(),
        len(lags),
        sum(lag > 60_000 for lag in lags),
        max(lags),
    )
    assert_within_rank_error(row[5:], lags, 0.005)


def test_range_percentiles_count_each_minute_once(spark):
    highs = (100 + np.random.default_rng(1).normal(2, 4, 30_000)).tolist()
    rows = [bar("A", minute, max_price=high) for minute, high in enumerate(highs)]
    rows += [*rows[:5000], bar("A", -1, 0.0), bar("LONE", 0, range_pct=25)]
    ranges = [(high - 100) / 100 * 100 for high in highs]
    multi_bar_row, single_bar_row = to_sorted_tuples(
        sketches.profile_range_thresholds(make_bars_df(spark, *rows))
    )
    assert multi_bar_row[:3] == ("A", len(ranges), sum(value > 10 for value in ranges))
    assert_within_rank_error(multi_bar_row[3:], ranges, 0.002)
    assert single_bar_row == ("LONE", 1, 1, 25, 25, 25)


def test_stored_sketches_count_duplicate_trades_once_per_rollup_level(spark, lake):
    def make_trades(minute: int, trade_ids: range) -> list[dict]:
        return [
            trade_record(symbol, n, second=60 * minute)
            for n in trade_ids
            for symbol in "AB"
        ]

    first_day = make_trades(0, range(10_000)) + [
        trade_record("A", None),
        trade_record(None, 1),
    ]
    second_day = make_trades(60, range(5000, 15_000)) + make_trades(
        120, range(10_000, 20_000)
    )
    for daily_trades in (first_day, second_day, second_day):
        sketches_df = summarise_trades(
            make_df(spark, "bronze_trades", daily_trades), lake
        )
    exact_counts = {
        (at(0).date(), 23, 20_000): 20_000,
        (at(0).date(), None, 20_000): 20_000,
        (at(60).date(), 0, 20_000): 20_000,
        (at(60).date(), 1, 20_000): 20_000,
        (at(60).date(), None, 40_000): 30_000,
        (None, None, 60_000): 40_000,
    }
    estimates = {
        row[:3]: row[3]
        for row in to_sorted_tuples(sketches.distinct_trades(sketches_df))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[level] - count) <= 0.05 * count
        for level, count in exact_counts.items()
    )
