"""Shared helpers for the forecasting models: rolling features and the train/test split."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions.clock import DAY, floor_time, add_interval
from tickloom.operators.sequences import minute_range_window

# Trailing window sizes for the rolling mean features. Each includes the current minute.
WINDOW_MINUTES = (1, 5, 15, 60)
FEATURES = [f"mean_{size}" for size in WINDOW_MINUTES]
LOOKBACK_MINUTES = max(WINDOW_MINUTES) - 1

TEST_DAYS = 2


def clamp(column: str, upper_bound: float) -> Column:
    """Clamp ``column`` between 0 and ``upper_bound``."""
    return least(greatest(column, lit(0.0)), lit(upper_bound))


def trailing_means(value: Column) -> dict[str, Column]:
    """Build the ``FEATURES`` for ``value``. Requires a day overlap of ``LOOKBACK_MINUTES``."""

    def trailing_total(aggregate: Column, size: int) -> Column:
        # Subtracting running totals is O(1) per row; a sliding frame is recomputed for every row.
        running_totals = [
            aggregate.over(minute_range_window(Window.unboundedPreceding, end))
            for end in (0, -size)
        ]
        return running_totals[0] - coalesce(running_totals[1], lit(0))

    means = (
        trailing_total(F.sum(value), size) / trailing_total(count("*"), size)
        for size in WINDOW_MINUTES
    )
    return dict(zip(FEATURES, means))


def holdout_start(minutes: DataFrame, test_days: int) -> Column:
    """Return the start timestamp of the holdout set, the latest ``test_days`` UTC dates."""
    start = add_interval(floor_time(F.max("window_start"), DAY), DAY, 1 - test_days)
    return timestamp_micros(
        lit(minutes.select(unix_micros(start)).first()[0]).cast("bigint")
    )


def linear_score(intercept: float, coefficients) -> Column:
    """Convert a fitted linear model over ``FEATURES`` to a column expression."""
    terms = (col(name) * float(weight) for name, weight in zip(FEATURES, coefficients))
    return sum(terms, lit(float(intercept)))
