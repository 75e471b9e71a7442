"""Skew-resistant window calculations over series of any length.

A window partitioned only by the series key would sort a high-volume symbol's entire history in one
task. Instead, each series is split into blocks that are processed in parallel. A block gets its
context from either a single carry-in row or a small overlap with the adjacent blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    add_interval,
)

# An aggregate function that can merge its own partial results (e.g. sum), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    blocks: Sequence[Column],
    **columns: str,
) -> DataFrame:
    """Add each ``name=column`` lagged by one row within the series, regardless of gap size.

    ``blocks`` split ``order_col`` into nested ranges, from finest to coarsest.
    """
    seeded = df.withColumns({name: col(column) for name, column in columns.items()})
    block_aggs = {name: max_by(name, order_col) for name in columns}
    return _prefix_scan(
        seeded,
        keys,
        [order_col],
        blocks,
        block_aggs,
        {name: last(name) for name in columns},
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    blocks: Sequence[Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add each ``name=(aggregate, value)`` over a series' preceding rows; null for its first row.

    ``blocks`` split the first of ``order_cols`` into ranges, as in :func:`with_previous`.
    """
    seeded = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    agg_exprs = {name: aggregate(name) for name, (aggregate, _) in aggregates.items()}
    return _prefix_scan(seeded, keys, order_cols, blocks, agg_exprs, agg_exprs)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    blocks: Sequence[Column],
    block_aggs: Mapping[str, Column],
    window_aggs: Mapping[str, Column],
) -> DataFrame:
    """Run an exclusive prefix scan, recursing on block aggregates for each block's carry-in row."""

    def aggregate_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: agg.over(preceding_window) for name, agg in window_aggs.items()}
        )

    if not blocks:
        return aggregate_preceding(df, Window.partitionBy(*keys).orderBy(*order_cols))
    # Keep every column in the summaries so both branches read the same input and reuse its shuffle.
    non_key_cols = [name for name in df.columns if name not in keys]
    block_summaries = df.groupBy(*keys, blocks[0].alias("_block")).agg(
        *[block_aggs.get(name, first(name)).alias(name) for name in non_key_cols]
    )
    carry_rows = _prefix_scan(
        block_summaries.drop("_block"),
        keys,
        order_cols,
        blocks[1:],
        block_aggs,
        window_aggs,
    )
    combined = df.withColumn("_real", lit(True)).unionByName(
        carry_rows.withColumn("_real", lit(False))
    )
    window = Window.partitionBy(*keys, blocks[0]).orderBy("_real", *order_cols)
    return aggregate_preceding(combined, window).filter("_real").select(df.columns)


def with_session_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Sessionize intervals at most ``max_gap`` apart and add the session start as ``run_start``."""
    order_cols = list(dict.fromkeys([start_col, end_col]))
    day_blocks = [period_index(start_col, DAY)]
    with_max_end = with_preceding_aggregates(
        intervals, keys, order_cols, day_blocks, _reach=(F.max, col(end_col))
    )
    continues_session = coalesce(
        micros_between("_reach", start_col) <= to_micros(max_gap), lit(False)
    )
    flagged = with_max_end.withColumn("_continues", continues_session)
    new_start = when(~col("_continues"), col(start_col))
    sessions = with_preceding_aggregates(
        flagged,
        keys,
        [start_col, "_continues"],
        day_blocks,
        run_start=(F.max, new_start),
    )
    return sessions.select(
        *intervals.columns, coalesce(new_start, "run_start").alias("run_start")
    )


def with_day(df: DataFrame) -> DataFrame:
    """Add the UTC ``day`` index. Steps that partition by this same column share a shuffle."""
    return df.withColumn("day", period_index("window_start", DAY))


def with_exponential_average(df: DataFrame, value: Column, decay: float) -> DataFrame:
    """Add the per-symbol EWMA of ``value`` as ``average``, and its lag as ``previous_average``.

    The average is seeded with the first value, and each row weights the previous average by
    ``decay``. Within a day this recurrence is a running sum of scaled values; folding the daily
    summaries gives each day's initial average. Requires the ``day`` column from :func:`with_day`.
    """
    # A day's last value is scaled by decay ** -1440, which must not overflow a double.
    if not 0.65 <= decay < 1:
        raise ValueError(f"decay must lie from 0.65 to below 1, not {decay}")
    cumulative_decay = F.pow(lit(decay), "_step")
    day_window = Window.partitionBy("symbol", "day").orderBy("window_start")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    intraday = (
        df.withColumn("_step", row_number().over(day_window))
        .withColumn("_scaled", (1 - decay) * value / cumulative_decay)
        .withColumn(
            "_earlier", coalesce(F.sum("_scaled").over(preceding_window), lit(0.0))
        )
    )
    summary = struct(
        min_by(value, "_step").alias("first"),
        F.sum("_scaled").alias("scaled"),
        F.min(cumulative_decay).alias("kept"),
    )
    # A day's weight underflows to zero in any day that ends this many steps after it.
    lookback_steps = (
        math.ceil(math.log(math.ulp(0.0)) / math.log(decay)) + DAY // MINUTE
    )
    lookback_window = (
        Window.partitionBy("symbol").orderBy("steps").rangeBetween(-lookback_steps, -1)
    )
    daily = intraday.groupBy("symbol", "day").agg(
        summary.alias("today"), count("*").alias("steps")
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("day")
    daily = daily.withColumn("steps", F.sum("steps").over(cumulative_window))
    daily = daily.withColumn("past", collect_list("today").over(lookback_window))
    initial_average = F.aggregate(
        "past",
        coalesce(get("past", 0), "today")["first"],
        lambda acc, day: (acc + day["scaled"]) * day["kept"],
    )
    daily_seeds = daily.select(
        "symbol", "day", initial_average.alias("_start"), size("past").alias("_past")
    )

    prefix_sum = col("_start") + col("_earlier")
    has_previous = (col("_step") > 1) | (col("_past") > 0)
    # An inner join would add a null filter to only one branch, so the input would be scanned twice.
    return intraday.join(daily_seeds, ["symbol", "day"], "left").select(
        *df.columns,
        ((prefix_sum + col("_scaled")) * cumulative_decay).alias("average"),
        when(has_previous, prefix_sum * cumulative_decay / decay).alias(
            "previous_average"
        ),
    )


def with_day_overlap(df: DataFrame, before: int, after: int = 0) -> DataFrame:
    """Assign per-minute rows to their UTC ``day`` and copy them to days whose windows need them.

    This completes :func:`minute_range_window` frames of up to ``before`` minutes back and ``after``
    minutes ahead. Remove the copies afterwards with :func:`drop_day_overlap`.
    """
    first_day = period_index(add_interval("window_start", -after * MINUTE), DAY)
    last_day = period_index(add_interval("window_start", before * MINUTE), DAY)
    indexed = df.withColumn("minute", period_index("window_start", MINUTE))
    return indexed.withColumn("day", explode(sequence(first_day, last_day)))


def minute_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window per symbol and day between two inclusive clock-minute offsets."""
    return (
        Window.partitionBy("symbol", "day")
        .orderBy("minute")
        .rangeBetween(start_offset, end_offset)
    )


def in_own_day() -> Column:
    return col("day") == period_index("window_start", DAY)


def drop_day_overlap(df: DataFrame) -> DataFrame:
    return df.filter(in_own_day()).drop("minute", "day")
