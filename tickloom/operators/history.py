"""Single and batch price history lookups against the Gold star schema."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    xxhash64,
)

from tickloom.functions.clock import MINUTE, floor_time, period_index, utc_date
from tickloom.functions.keys import asset_key
from tickloom.operators.joins import lookup_join
from tickloom.operators.star import Star
from tickloom.session import checkpoint_df

HISTORY_COLUMNS = ("window_start", "avg_price", "price_volatility", "price_range_pct")

_ASSET_HOUR_KEY = ["hour", "ativo_id"]
_SPAN_KEY = ["ativo_id", "first_minute", "last_minute"]

# Number of hash buckets (bundles) for identical lookups. Each gets its own copy of the result.
_BUNDLES = 1024


def get_price_history(
    star: Star, symbol: str, start: datetime, end: datetime
) -> DataFrame:
    """Return one symbol's bars from ``start`` to ``end`` inclusive, ordered by time.

    Naive datetimes are treated as UTC. Only fact partitions in the date range are read.
    """
    start_ts, end_ts = (
        lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC)) for dt in (start, end)
    )
    bars = star.timed_facts().filter(
        (col("ativo_id") == asset_key(lit(symbol)))
        & col("bar_date").between(utc_date(start_ts), utc_date(end_ts))
        & col("window_start").between(start_ts, end_ts)
    )
    return bars.select(*HISTORY_COLUMNS).orderBy("window_start")


def lookup_price_histories(star: Star, lookups: DataFrame) -> DataFrame:
    """Return the bars for each lookup's ``symbol`` from ``start_at`` to ``end_at`` inclusive.

    ``minute_no`` numbers a lookup's distinct minutes from 1.

    Identical lookups are resolved once, and only the requested assets and dates are read. An index
    of the hours in which each asset has bars turns the range join into an equi-join on those hours.
    Cost therefore scales with the number of bars rather than the length of the span, hot symbols
    are distributed by hour, and the results need no sorting.
    """
    start, end = col("start_at"), col("end_at")
    is_mid_minute = floor_time(start, MINUTE) < start
    valid_lookups = lookups.filter(col("symbol").isNotNull() & (start <= end)).select(
        "lookup_id",
        asset_key(col("symbol")).alias("ativo_id"),
        (period_index(start, MINUTE) + is_mid_minute.cast("int")).alias("first_minute"),
        period_index(end, MINUTE).alias("last_minute"),
    )
    bundle_id = pmod(xxhash64("lookup_id"), _BUNDLES).alias("bundle")
    lookup_ids = collect_list("lookup_id").alias("lookup_ids")
    bundles = checkpoint_df(
        valid_lookups.groupBy(*_SPAN_KEY, bundle_id).agg(lookup_ids)
    )

    bars = _get_requested_bars(star, bundles)
    span_hours = _join_spans_to_hour_index(bundles.select(_SPAN_KEY).distinct(), bars)
    requested_hours = checkpoint_df(
        span_hours.join(bundles.drop("lookup_ids"), _SPAN_KEY)
    )
    minute_no = (
        (_minute_offset() - col("first_position") + 1).cast("int").alias("minute_no")
    )
    matched_bars = (
        lookup_join(bars, requested_hours, _ASSET_HOUR_KEY)
        .filter("minute BETWEEN first_minute AND last_minute")
        .select(*_SPAN_KEY, "bundle", minute_no, *HISTORY_COLUMNS)
    )
    return lookup_join(matched_bars, bundles, [*_SPAN_KEY, "bundle"]).select(
        explode("lookup_ids").alias("lookup_id"), "minute_no", *HISTORY_COLUMNS
    )


def _get_requested_bars(star: Star, spans: DataFrame) -> DataFrame:
    """Read each asset's bars from its first to last requested minute in one fact table scan."""
    start, end = (
        timestamp_seconds(col(f"{bound}_minute") * 60) for bound in ("first", "last")
    )
    bounds = spans.groupBy("ativo_id").agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    facts = lookup_join(
        star.within(spans, start, end).timed_facts(), bounds, ["ativo_id"]
    )
    bars = facts.filter("window_start BETWEEN start AND end").select(
        "ativo_id", *HISTORY_COLUMNS
    )
    return _with_hour(checkpoint_df(bars), period_index("window_start", MINUTE))


def _join_spans_to_hour_index(spans: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each span to the index entries of its non-empty hours and add ``first_position``."""
    bounds = _with_hour(spans, explode(array("first_minute", "last_minute")))
    index = _build_hour_index(bars, bounds)
    has_bars = col("minute_bits") != 0
    index_ranges = (
        bounds.join(index, _ASSET_HOUR_KEY)
        .groupBy(*spans.columns)
        .agg(
            F.min(_minute_offset()).alias("first_position"),
            F.min("earlier_hours").alias("low"),
            F.max(col("earlier_hours") - (~has_bars).cast("int")).alias("high"),
        )
    )
    hour_offsets = explode(sequence("low", "high"))
    hours = index_ranges.filter("low <= high").withColumn("earlier_hours", hour_offsets)
    return hours.join(index.filter(has_bars), ["earlier_hours", "ativo_id"]).drop(
        "low", "high"
    )


def _build_hour_index(bars: DataFrame, bounds: DataFrame) -> DataFrame:
    """Build an index with one entry per asset and hour in ``bars`` or ``bounds``.

    Each entry has a bitmap of minutes with bars and counts of earlier minutes and hours with bars.
    """
    hours = (
        bars.select(*_ASSET_HOUR_KEY, _minute_bit().alias("bit"))
        .unionByName(bounds.select(*_ASSET_HOUR_KEY, lit(0).alias("bit")))
        .groupBy(*_ASSET_HOUR_KEY)
        .agg(bit_or("bit").alias("minute_bits"))
    )
    # Each window partition has at most one row per calendar hour, regardless of the asset's volume.
    running_window = Window.partitionBy("ativo_id").orderBy("hour")
    counts = {
        "earlier_minutes": bit_count("minute_bits"),
        "earlier_hours": (col("minute_bits") != 0).cast("int"),
    }
    offsets = {
        name: F.sum(count).over(running_window) - count
        for name, count in counts.items()
    }
    return checkpoint_df(hours.withColumns(offsets))


def _with_hour(df: DataFrame, minute: Column) -> DataFrame:
    return df.withColumn("minute", minute).withColumn("hour", floor(col("minute") / 60))


def _minute_bit() -> Column:
    return expr("shiftleft(1L, int(pmod(minute, 60)))")


def _minute_offset() -> Column:
    """Count the asset's minutes with bars before ``minute``, using its hour index entry."""
    preceding_bits = col("minute_bits").bitwiseAND(_minute_bit() - 1)
    return col("earlier_minutes") + bit_count(preceding_bits)
