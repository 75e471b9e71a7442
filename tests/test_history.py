from datetime import timedelta, timezone

import pytest

from tests.compare import records, to_sorted_tuples
from tests.rows import DAY_MINUTES, at, bar, make_bars_df, make_df
from tickloom.operators.history import lookup_price_histories, get_price_history
from tickloom.operators.star import Star

MINUTES = [0, 59, 59, 60, 3 * DAY_MINUTES]


@pytest.fixture
def star(spark) -> Star:
    return Star.of(
        make_bars_df(spark, *[bar("A", minute) for minute in MINUTES], bar("a", 1))
    )


def run_lookups(spark, star, *requests) -> list[tuple]:
    columns = ("lookup_id", "symbol", "start_at", "end_at")
    rows = [
        dict(zip(columns, (lookup_id, *request)))
        for lookup_id, request in enumerate(requests)
    ]
    histories = lookup_price_histories(star, make_df(spark, "price_lookups", rows))
    return to_sorted_tuples(histories, "lookup_id", "minute_no", "window_start")


def test_price_history_has_inclusive_bounds_and_is_sorted_by_time(star):
    end = at(120).replace(tzinfo=timezone(timedelta(hours=1)))
    history = records(get_price_history(star, "A", at(0), end))
    assert [row["window_start"] for row in history] == [at(0), at(59), at(59), at(60)]


def test_bounds_are_not_rounded_and_duplicate_bars_share_a_rank(spark, star):
    actual = run_lookups(
        spark, star, ("A", at(0, 0.001), at(60, 59)), ("A", at(0), at(0))
    )
    assert actual == [(0, 1, at(59)), (0, 1, at(59)), (0, 2, at(60)), (1, 1, at(0))]


def test_very_wide_time_range_returns_all_bars(spark, star):
    actual = run_lookups(spark, star, ("A", at(-1e8), at(1e8)))
    assert actual == [
        (0, minute_no, at(minute))
        for minute_no, minute in zip([1, 2, 2, 3, 4], MINUTES)
    ]


def test_unmatched_lookups_return_no_rows(spark, star):
    time_ranges = [
        (at(60), at(0)),
        (None, at(60)),
        (at(0, 1), at(0, 2)),
        (at(200), at(900)),
    ]
    unknown_symbol_lookups = [(symbol, at(0), at(60)) for symbol in (None, "B")]
    assert (
        run_lookups(
            spark,
            star,
            *[("A", *bounds) for bounds in time_ranges],
            *unknown_symbol_lookups
        )
        == []
    )
