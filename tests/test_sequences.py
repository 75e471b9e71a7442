"""Test that time-bucketed calculations match a single pass over the whole series."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.compare import to_sorted_tuples
from tests.rows import DAY_MINUTES, at, bar, make_bars_df
from tickloom.functions.clock import DAY, HOUR, MINUTE, period_index
from tickloom.operators import sequences

MINUTES = sorted(
    {*Random(1).sample(range(9 * DAY_MINUTES), 150), *range(50, 70), 10**6}
)
VALUES = [float(Random(minute).randint(1, 99)) for minute in MINUTES]
BUCKET_CONFIGS = [[], [MINUTE], [DAY], [HOUR, DAY]]


@pytest.fixture
def series(spark):
    """Return bars for symbol A, plus bars for symbol B that must not affect A's results."""
    symbol_a_bars = [bar("A", minute, value) for minute, value in zip(MINUTES, VALUES)]
    return make_bars_df(
        spark, *symbol_a_bars, *[bar("B", minute - 1, 1e6) for minute in MINUTES]
    )


def collect_symbol_a_values(df, column: str) -> list:
    return [
        value
        for _, value in to_sorted_tuples(
            df.filter("symbol = 'A'"), "window_start", column
        )
    ]


@pytest.mark.parametrize("lengths", BUCKET_CONFIGS)
def test_finds_previous_row_across_gaps_of_any_length(series, lengths):
    buckets = [period_index("window_start", length) for length in lengths]
    sparse_df = series.withColumn("high", when(col("avg_price") > 50, col("avg_price")))
    result_df = sequences.with_previous(
        sparse_df, ["symbol"], "window_start", buckets, before="high"
    )
    highs = [value if value > 50 else None for value in VALUES]
    assert collect_symbol_a_values(result_df, "before") == [None, *highs[:-1]]


@pytest.mark.parametrize("lengths", BUCKET_CONFIGS)
def test_running_totals_carry_across_buckets(series, lengths):
    buckets = [period_index("window_start", length) for length in lengths]
    total = (F.sum, col("avg_price"))
    result_df = sequences.with_preceding_aggregates(
        series, ["symbol"], ["window_start"], buckets, total=total
    )
    assert collect_symbol_a_values(result_df, "total") == [
        None,
        *accumulate(VALUES[:-1]),
    ]


def test_long_interval_keeps_session_open_across_days(spark):
    end_by_start = {0: 5000, 10: 11, 5001: 5002, 5004: 5005}
    intervals_df = make_bars_df(
        spark,
        *[bar("A", start, window_end=at(end)) for start, end in end_by_start.items()]
    )
    sessions_df = sequences.with_session_start(
        intervals_df, ["symbol"], "window_start", "window_end", MINUTE
    )
    assert collect_symbol_a_values(sessions_df, "run_start") == [
        at(0),
        at(0),
        at(0),
        at(5004),
    ]


@pytest.mark.parametrize("before, after", [(5, 3), (2 * DAY_MINUTES, 0)])
def test_day_overlap_completes_window_frames_across_midnight(series, before, after):
    total = F.sum("avg_price").over(sequences.minute_range_window(-before, after))
    result_df = sequences.with_day_overlap(series, before, after).withColumn(
        "total", total
    )
    assert collect_symbol_a_values(sequences.drop_day_overlap(result_df), "total") == [
        sum(
            value
            for other_minute, value in zip(MINUTES, VALUES)
            if -before <= other_minute - minute <= after
        )
        for minute in MINUTES
    ]


@pytest.mark.parametrize("decay", [0.65, 0.94])
def test_exponential_average_matches_recurrence_across_full_days(spark, decay):
    minutes = sorted({*MINUTES, *range(2 * DAY_MINUTES)})
    values = [Random(minute).random() for minute in minutes]
    bars_df = make_bars_df(
        spark, *[bar("A", minute, value) for minute, value in zip(minutes, values)]
    )
    result_df = sequences.with_exponential_average(
        sequences.with_day(bars_df), col("avg_price"), decay
    )
    expected = list(accumulate(values, lambda acc, x: decay * acc + (1 - decay) * x))
    assert collect_symbol_a_values(result_df, "average") == pytest.approx(
        expected, rel=1e-11
    )
    first, *rest = collect_symbol_a_values(result_df, "previous_average")
    assert first is None
    assert rest == pytest.approx(expected[:-1], rel=1e-11)


def test_rejects_decay_that_would_overflow(series):
    with pytest.raises(ValueError, match="decay"):
        sequences.with_exponential_average(series, col("avg_price"), 0.5)
