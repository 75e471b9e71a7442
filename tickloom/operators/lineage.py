"""Row-level lineage from bars to their source lines in Bronze."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    shiftright,
    size,
    when,
    zeroifnull,
)

from tickloom.feeds import FEEDS
from tickloom.functions.market import JUMP_THRESHOLD_PCT, range_pct
from tickloom.operators.bars import BAR_KEY, make_bars
from tickloom.operators.checks import NOT_NULL, PRICE_JUMP, UNIQUE
from tickloom.operators.joins import lookup_join
from tickloom.operators.records import parse_records
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.operators.ticks import to_ticks, with_window_start
from tickloom.session import checkpoint_df

LINEAGE_SCHEMA = (
    "check_name string, source string, symbol string, window_start timestamp, file_path string, "
    "line_no bigint, price double, is_extreme boolean"
)


def parse_line_ticks(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each ``line`` that contains a tick, inferring its feed from ``file_path``."""
    ticks = []
    for feed in FEEDS:
        feed_lines = lines.filter(col("file_path").startswith(f"{feed.source}/"))
        ticks.append(to_ticks(parse_records(feed_lines, feed), feed, *passthrough_cols))
    return reduce(DataFrame.unionByName, ticks)


def trace_failed_check_lineage(
    lines: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """For each check that a bar fails, return every source line that contributed a tick to the bar.

    ``line_no`` is the 1-based position in the file, ordered by ``line_id``. ``is_extreme`` flags
    prices equal to the bar's low or high. Lines are parsed once and their text is not shuffled.
    """
    ticks = checkpoint_df(parse_line_ticks(lines, "file_path", "line_id"))
    failure_conditions = {
        PRICE_JUMP: range_pct() > threshold_pct,
        NOT_NULL: col("avg_price").isNull(),
        UNIQUE: count("*").over(Window.partitionBy(*ASSET_MINUTE_KEY)) > 1,
    }
    failures = array_compact(
        array(*[when(cond, name) for name, cond in failure_conditions.items()])
    )
    bars = make_bars(ticks).select(
        *BAR_KEY, "min_price", "max_price", failures.alias("checks")
    )
    failed_bars = checkpoint_df(bars.filter(size("checks") > 0))
    traced_ticks = lookup_join(with_window_start(ticks), failed_bars, BAR_KEY)

    blocks = [shiftright("line_id", 21), shiftright("line_id", 42)]
    positions = lines.select("file_path", "line_id")
    positions = with_preceding_aggregates(
        positions, ["file_path"], ["line_id"], blocks, earlier=(F.sum, lit(1))
    )
    price = col("price")
    return traced_ticks.join(positions, ["file_path", "line_id"]).select(
        explode("checks").alias("check_name"),
        *BAR_KEY,
        "file_path",
        (zeroifnull("earlier") + 1).alias("line_no"),
        price,
        price.isin(col("min_price"), col("max_price"))
        .eqNullSafe(True)
        .alias("is_extreme"),
    )
