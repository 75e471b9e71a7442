"""Group price anomalies across time and assets, and trace them back to their ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    log,
    signum,
    struct,
    try_divide,
    when,
)

from tickloom.feeds import TRADES
from tickloom.functions.clock import MINUTE, period_index
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import (
    JUMP_THRESHOLD_PCT,
    asset_class,
    change_pct,
    range_pct,
)
from tickloom.operators.graph import connected_components
from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import (
    in_own_day,
    minute_range_window,
    with_preceding_aggregates,
    with_day_overlap,
    with_session_start,
    drop_day_overlap,
)
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.operators.ticks import to_ticks, with_window_start
from tickloom.session import checkpoint_df

# Floating-point tolerance, so that a ratio equal to the spike factor is not flagged as above it.
_RATIO_MARGIN = 1e-9


def compute_minute_ranges(bars: DataFrame) -> DataFrame:
    """Return the maximum bar range per symbol and minute as ``range_pct``."""
    valid_bars = bars.filter(all_not_null(*ASSET_MINUTE_KEY) & range_pct().isNotNull())
    return valid_bars.groupBy(*ASSET_MINUTE_KEY).agg(
        F.max(range_pct()).alias("range_pct")
    )


def anomalous_minutes(
    bars: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Return the minute ranges above the threshold, filtering bars before the shuffle."""
    return compute_minute_ranges(bars.filter(range_pct() > threshold_pct))


def sessionize_anomalies(
    bars: DataFrame,
    gap: timedelta = 5 * MINUTE,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Group each symbol's anomalous minutes into sessions, splitting on gaps above ``gap``."""
    anomalies = anomalous_minutes(bars, threshold_pct)
    sessions = with_session_start(
        anomalies, ["symbol"], "window_start", "window_start", gap
    )
    return sessions.groupBy("symbol", col("run_start").alias("first_minute")).agg(
        F.max("window_start").alias("last_minute"),
        count("*").alias("anomalous_minutes"),
        F.max("range_pct").alias("peak_range_pct"),
        _value_at_peak_range("window_start").alias("peak_minute"),
    )


def compute_anomaly_breadth(
    bars: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Compute the share of active symbols that jumped, per asset class and anomalous minute."""
    anomaly_count = count_if(col("range_pct") > threshold_pct)
    class_stats = (
        compute_minute_ranges(bars)
        .groupBy(asset_class(col("symbol")).alias("classe_ativo"), "window_start")
        .agg(
            count("*").alias("active_assets"),
            anomaly_count.alias("anomalous_assets"),
            (anomaly_count / count("*")).alias("breadth"),
            _value_at_peak_range("symbol").alias("worst_symbol"),
            F.max("range_pct").alias("worst_range_pct"),
        )
    )
    return class_stats.filter(col("anomalous_assets") > 0)


def _value_at_peak_range(column: str) -> Column:
    return F.min(struct(-col("range_pct"), column))[column]


def group_anomaly_incidents(
    bars: DataFrame,
    max_gap_minutes: int = 30,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Annotate each anomaly with the time span and size of its incident.

    Anomalies are linked if they share a minute, or share a symbol within ``max_gap_minutes``. All
    anomalies in a minute belong to the same incident, so the graph uses minutes as nodes and needs
    only one edge per anomaly, to the previous anomaly for that symbol.
    """
    anomalies = checkpoint_df(
        anomalous_minutes(bars, threshold_pct).select(*ASSET_MINUTE_KEY)
    )
    edges = with_day_overlap(anomalies, before=max_gap_minutes).withColumn(
        "previous", F.max("minute").over(minute_range_window(-max_gap_minutes, -1))
    )
    components = connected_components(edges.filter(in_own_day()), "previous", "minute")
    nodes = anomalies.withColumn("node", period_index("window_start", MINUTE))
    members = lookup_join(nodes, components, ["node"], "left").select(
        *ASSET_MINUTE_KEY, coalesce("component", "node").alias("incident")
    )
    incidents = members.groupBy("incident").agg(
        F.min("window_start").alias("incident_start"),
        F.max("window_start").alias("incident_end"),
        count("*").alias("incident_anomalies"),
        count_distinct("symbol").alias("incident_assets"),
    )
    return lookup_join(members, checkpoint_df(incidents), ["incident"]).drop("incident")


def detect_volatility_spikes(
    bars: DataFrame,
    factor: float = 3.0,
    lookback_minutes: int = 30,
    min_baseline_minutes: int = 5,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Return the minutes whose volatility exceeds ``factor`` times the symbol's trailing mean."""
    minute_volatility = (
        bars.filter(all_not_null(*ASSET_MINUTE_KEY))
        .groupBy(*ASSET_MINUTE_KEY)
        .agg(
            F.max("price_volatility").alias("volatility"),
            (count_if(range_pct() > threshold_pct) > 0).alias("price_jump"),
        )
        .filter(col("volatility").isNotNull())
    )
    lookback_window = minute_range_window(-lookback_minutes, -1)
    baseline_df = (
        with_day_overlap(minute_volatility, before=lookback_minutes)
        .withColumn("baseline", avg("volatility").over(lookback_window))
        .withColumn("baseline_minutes", count("*").over(lookback_window))
    )
    return (
        drop_day_overlap(baseline_df)
        .withColumn("ratio", try_divide("volatility", "baseline"))
        .filter(
            (col("baseline_minutes") >= min_baseline_minutes) & (col("baseline") > 0)
        )
        .filter(col("ratio") > factor + _RATIO_MARGIN)
        .select(
            *ASSET_MINUTE_KEY,
            "volatility",
            "baseline",
            "baseline_minutes",
            "ratio",
            "price_jump"
        )
    )


def summarise_anomaly_ticks(
    records: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Return each anomalous trade bar's median price, low and high trades, and trimmed range.

    The trimmed range excludes those two trades, so a value near zero means that one bad tick
    caused the anomaly. The order statistics are exact and computed from counts per price, so they
    scale to any number of ticks per bar.
    """
    price = col("price")
    tick_count = col("priced_ticks")
    ticks = with_window_start(to_ticks(records, TRADES, "trade_id")).filter(
        price.isNotNull()
    )
    bars = ticks.groupBy(*ASSET_MINUTE_KEY).agg(
        change_pct(F.min(price), F.max(price)).alias("price_range_pct"),
        count("*").alias("priced_ticks"),
    )
    anomalies = checkpoint_df(bars.filter(col("price_range_pct") > threshold_pct))
    price_levels = (
        lookup_join(ticks, anomalies, ASSET_MINUTE_KEY)
        .groupBy(*bars.columns, price)
        .agg(count("*").alias("ticks"), F.min("trade_id").alias("trade_id"))
    )
    buckets = [_price_bucket(price)]
    price_levels = with_preceding_aggregates(
        price_levels,
        ASSET_MINUTE_KEY,
        ["price"],
        buckets,
        cheaper=(F.sum, col("ticks")),
    )

    def value_at_rank(rank: Column, column: str = "price") -> Column:
        ticks_below = coalesce("cheaper", lit(0))
        return F.max(
            when(rank.between(ticks_below + 1, ticks_below + col("ticks")), col(column))
        )

    median_rank = (tick_count + 1) / 2
    trimmed_range = change_pct(value_at_rank(lit(2)), value_at_rank(tick_count - 1))
    return price_levels.groupBy(*bars.columns).agg(
        (
            (value_at_rank(floor(median_rank)) + value_at_rank(ceil(median_rank))) / 2
        ).alias("median_price"),
        value_at_rank(lit(1), "trade_id").alias("low_trade_id"),
        value_at_rank(tick_count, "trade_id").alias("high_trade_id"),
        when(tick_count >= 4, trimmed_range).alias("trimmed_range_pct"),
    )


def _price_bucket(price: Column) -> Column:
    """Map a price to a signed logarithmic bucket about 0.01% wide."""
    # The log of a double is never below -745, so the offset keeps the two signs' buckets disjoint.
    return signum(price) * floor((log(F.abs(price)) + 1000) / 0.0001)
