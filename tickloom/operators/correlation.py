"""Correlated assets, based on the exact pairwise correlation of 15-minute returns.

The full set of symbol pairs is never materialised as rows. Symbols are hashed into blocks of bounded
size, and each task multiplies the return matrices of two blocks over one span of days. The partial
sums are aggregated per tile (a pair of blocks), which emits only a few rows per symbol. More symbols
or a longer history add tasks without increasing the memory needed per task.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.functions.clock import MINUTE, floor_time
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.operators.kernels import (
    TILE_KEY,
    best_peers,
    pairwise_sums,
    spanning_links,
)
from tickloom.operators.prices import compute_minute_prices
from tickloom.operators.sequences import (
    in_own_day,
    minute_range_window,
    with_day_overlap,
)
from tickloom.session import checkpoint_df

PERIOD_MINUTES = 15
MIN_COMMON_PERIODS = 10

# Approximate block size; each task holds the returns of two blocks.
SYMBOLS_PER_BLOCK = 1024

# A span covers one day per this many symbols in a block, keeping its sums smaller than its returns.
_SYMBOLS_PER_DAY = 32

_PAIRWISE_SUMS_SCHEMA = (
    "low_block bigint, high_block bigint, symbols array<string>, peers array<string>, "
    "sums array<double>"
)


def correlated_peers(
    bars: DataFrame,
    places: int = 3,
    min_periods: int = MIN_COMMON_PERIODS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's ``places`` most correlated peers sharing at least ``min_periods``."""
    candidates = _build_pairwise_tiles(
        _compute_returns_by_day(bars), block_symbols
    ).mapInPandas(
        partial(best_peers, min_periods=min_periods, places=places),
        "symbol string, peer string, correlation double, common_periods bigint",
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    ranked = candidates.withColumn("place", row_number().over(rank_window))
    return ranked.where(col("place") <= places).select(
        "symbol", "place", "peer", "correlation", "common_periods"
    )


def correlated_groups(
    bars: DataFrame,
    min_correlation: float = 0.6,
    min_periods: int = MIN_COMMON_PERIODS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Assign each priced symbol to its connected component in the graph of strong correlations."""
    returns = _compute_returns_by_day(bars)
    edges = _build_pairwise_tiles(returns, block_symbols).mapInPandas(
        partial(
            spanning_links, min_periods=min_periods, min_correlation=min_correlation
        ),
        "symbol string, peer string",
    )
    components = connected_components(edges, "symbol", "peer").toDF(
        "symbol", "group_symbol"
    )
    group_sizes = components.groupBy("group_symbol").agg(count("*").alias("group_size"))
    members = lookup_join(components, checkpoint_df(group_sizes), ["group_symbol"])
    symbols = returns.select("symbol").distinct()
    return symbols.join(members, "symbol", "left").select(
        "symbol",
        coalesce("group_symbol", "symbol").alias("group_symbol"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _compute_returns_by_day(bars: DataFrame) -> DataFrame:
    """Collect up to 96 log ``returns`` and their ``periods`` per priced symbol and day."""
    period = floor_time("window_start", PERIOD_MINUTES * MINUTE)
    closes = (
        compute_minute_prices(bars)
        .groupBy("symbol", period.alias("period"))
        .agg(max_by("price", "window_start").alias("close"))
        .withColumnRenamed("period", "window_start")
    )
    previous_close = F.max("close").over(
        minute_range_window(-PERIOD_MINUTES, -PERIOD_MINUTES)
    )
    returns = with_day_overlap(closes, before=PERIOD_MINUTES).withColumn(
        "log_return", log(col("close") / previous_close)
    )
    entry = when(col("log_return").isNotNull(), struct("minute", "log_return"))
    entries = collect_list(entry)
    by_symbol_day = returns.where(in_own_day()).groupBy("symbol", "day")
    return checkpoint_df(
        by_symbol_day.agg(
            entries["minute"].alias("periods"), entries["log_return"].alias("returns")
        )
    )


def _build_pairwise_tiles(returns: DataFrame, block_symbols: int) -> DataFrame:
    """Compute pairwise sums per span, partitioned and sorted by tile. Each pair maps to one tile."""
    returns = returns.where(size("returns") > 0)
    # Centre returns on a median to avoid catastrophic cancellation in the variance under steady drift.
    daily_median = get(sort_array("returns"), expr("size(returns) div 2").cast("int"))
    centres = checkpoint_df(
        returns.groupBy("symbol").agg(min_by(daily_median, "day").alias("centre"))
    )
    num_symbols = centres.count()
    num_blocks = max(1, math.ceil(num_symbols / block_symbols))
    span_days = max(1, num_symbols // num_blocks // _SYMBOLS_PER_DAY)

    partial_sums = (
        lookup_join(returns, centres, ["symbol"])
        .withColumn(
            "returns", transform("returns", lambda value: value - col("centre"))
        )
        .withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .withColumn("span", floor(col("day") / span_days))
        .groupBy(*TILE_KEY, "span")
        .applyInPandas(pairwise_sums, _PAIRWISE_SUMS_SCHEMA)
    )
    return partial_sums.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)
