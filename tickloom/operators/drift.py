"""Detect distribution drift that row-level checks miss by comparing each day with the prior week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    nvl2,
    sequence,
    signum,
    try_divide,
    when,
)

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import range_pct
from tickloom.operators.joins import lookup_join
from tickloom.session import checkpoint_df

BASELINE_DAYS = 7

_STORED_MEASURES = ("avg_price", "price_volatility", "total_volume", "tick_count")
_COMPARISON_KEY = ["source", "bar_date", "measure"]
_DAILY_KEY = ["source", "day", "measure"]
_COMPARISON_SIDES = ("own", "baseline")

# Histogram resolutions, in blocks per doubling of the value.
_COARSE, _FINE = 64, 64 * 64


def compute_daily_drift(
    bars: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare bar counts and null rates with a trailing baseline per source, UTC date and measure.

    ``drift`` is the exact Kolmogorov-Smirnov distance between the date's values and the baseline's.
    It is 0 for identical distributions, 1 for non-overlapping ones, and null if either has no values.

    Values are counted in histogram bins (blocks), whose counts bound the distance within each block.
    Only blocks that could exceed the current maximum are split: into finer blocks, then into values.
    """
    measures = _unpivot_measures(bars)
    value = col("value")
    daily_counts = checkpoint_df(
        measures.groupBy(*_DAILY_KEY, _block(_COARSE).alias("part")).count()
    )
    counts = _with_lags(daily_counts, baseline_days).withColumn(
        "bar_date", date_add("day", "lag")
    )
    counts = counts.groupBy(*_COMPARISON_KEY, "part").agg(*_counts_per_side())
    totals = counts.groupBy(_COMPARISON_KEY).agg(
        *[F.sum(side).alias(f"{side}_bars") for side in _COMPARISON_SIDES],
        *[
            F.sum(nvl2("part", side, lit(0))).alias(f"{side}_values")
            for side in _COMPARISON_SIDES
        ],
    )
    totals = checkpoint_df(totals.filter("own_bars > 0"))

    root_blocks = totals.filter("own_values > 0 AND baseline_values > 0").drop(
        "own_bars", "baseline_bars"
    )
    root_blocks = root_blocks.withColumns(
        dict.fromkeys(["block", "own_below", "baseline_below", "drift"], lit(0))
    )
    sub_blocks = lookup_join(
        counts.filter("part IS NOT NULL"), root_blocks, _COMPARISON_KEY
    )
    distances = []
    for block, sub_block in ((_block(_COARSE), _block(_FINE)), (_block(_FINE), value)):
        blocks = checkpoint_df(_compute_drift_bounds(sub_blocks))
        distances.append(_get_max_drift(blocks))
        candidates = (
            blocks.drop("drift")
            .join(distances[-1], _COMPARISON_KEY)
            .filter("bound > drift")
        )
        values = measures.filter(value.isNotNull()).withColumns(
            {"block": block, "part": sub_block}
        )
        sub_blocks = _split_blocks(
            checkpoint_df(candidates.drop("bound")), values, baseline_days
        )
    coarse_drift, fine_drift = distances
    drifts = _get_max_drift(
        _get_max_drift(_compute_drift_bounds(sub_blocks))
        .union(coarse_drift)
        .union(fine_drift)
    )

    null_share, baseline_null_share = (
        try_divide(col(f"{side}_bars") - col(f"{side}_values"), f"{side}_bars")
        for side in _COMPARISON_SIDES
    )
    return totals.join(drifts, _COMPARISON_KEY, "left").select(
        *_COMPARISON_KEY,
        col("own_bars").alias("bars"),
        null_share.alias("null_share"),
        "baseline_bars",
        baseline_null_share.alias("baseline_null_share"),
        "drift",
    )


def _unpivot_measures(bars: DataFrame) -> DataFrame:
    """Unpivot bars into rows of ``source``, ``day``, ``measure`` and ``value``."""
    measures = {name: col(name).cast("double") for name in _STORED_MEASURES}
    measures["price_range_pct"] = range_pct()
    return (
        bars.filter(all_not_null("source", "window_start"))
        .withColumns({"day": utc_date("window_start"), **measures})
        .unpivot(["source", "day"], list(measures), "measure", "value")
    )


def _block(blocks_per_doubling: int) -> Column:
    """Return the order-preserving, log-scale block index of ``value``, or null if it is null."""
    value = col("value")
    index = floor((log2(F.abs(value)) + 1100) * blocks_per_doubling)
    return when(value == 0, 0.0).otherwise(signum(value) * index)


def _with_lags(df: DataFrame, baseline_days: int) -> DataFrame:
    return df.withColumn("lag", explode(sequence(lit(0), lit(baseline_days))))


def _counts_per_side() -> list[Column]:
    """Sum ``count`` separately for the compared date (``own``) and its ``baseline``."""
    sides = zip(_COMPARISON_SIDES, (col("lag") == 0, col("lag") > 0))
    return [
        F.sum(when(cond, col("count")).otherwise(0)).alias(side) for side, cond in sides
    ]


def _split_blocks(
    blocks: DataFrame, values: DataFrame, baseline_days: int
) -> DataFrame:
    """Split ``blocks`` into one row per sub-block (``part``), counting ``values`` on both sides."""
    join_keys = [*_DAILY_KEY, "block"]
    block_days = _with_lags(blocks, baseline_days).withColumn(
        "day", date_sub("bar_date", "lag")
    )
    matched_values = lookup_join(
        values, block_days.select(join_keys).distinct(), join_keys, "left_semi"
    )
    counts = lookup_join(
        checkpoint_df(matched_values.groupBy(*join_keys, "part").count()),
        block_days,
        join_keys,
    )
    return counts.groupBy(*blocks.columns, "part").agg(*_counts_per_side())


def _compute_drift_bounds(sub_blocks: DataFrame) -> DataFrame:
    """Promote sub-blocks to blocks, with the observed ``drift`` and an upper ``bound`` within each."""
    cumulative_window = Window.partitionBy(*_COMPARISON_KEY, "block").orderBy("part")
    counts_below = {
        f"{side}_below": col(f"{side}_below")
        + F.sum(side).over(cumulative_window)
        - col(side)
        for side in _COMPARISON_SIDES
    }
    own_cdf_before, baseline_cdf_before = (
        expr(f"{side}_below / {side}_values") for side in _COMPARISON_SIDES
    )
    own_cdf, baseline_cdf = (
        expr(f"({side}_below + {side}) / {side}_values") for side in _COMPARISON_SIDES
    )
    block_columns = {
        "block": col("part"),
        "drift": greatest("drift", F.abs(own_cdf - baseline_cdf)),
        "bound": greatest(own_cdf - baseline_cdf_before, baseline_cdf - own_cdf_before),
    }
    return (
        sub_blocks.withColumns(counts_below)
        .withColumns(block_columns)
        .drop("part", *_COMPARISON_SIDES)
    )


def _get_max_drift(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(_COMPARISON_KEY).agg(F.max("drift").alias("drift"))
