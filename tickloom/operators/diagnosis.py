"""Build findings by enriching price anomalies with the asset's surrounding prices and volatility."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, sequence, try_divide, when

from tickloom.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    add_interval,
)
from tickloom.functions.keys import minute_key
from tickloom.functions.market import JUMP_THRESHOLD_PCT, asset_class, change_pct
from tickloom.operators.checks import find_price_jumps
from tickloom.operators.joins import fits_broadcast, lookup_join
from tickloom.operators.star import ASSET_MINUTE_KEY, Star
from tickloom.session import checkpoint_df

FINDING_COLUMNS = (
    *ASSET_MINUTE_KEY,
    "price_range_pct",
    "price_volatility",
    "context_bars",
    "context_avg_price",
    "context_volatility",
    "context_max_range_pct",
    "volatility_ratio",
)

_ASSET_BLOCK_KEY = ["block", "ativo_id"]


def find_price_jump_minutes(
    star: Star, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Return the distinct (asset, minute) pairs that fail the price-jump check."""
    keys = (
        find_price_jumps(star.fact, threshold_pct)
        .select("ativo_id", "tempo_id")
        .distinct()
    )
    return star.with_dimensions(keys).select("ativo_id", *ASSET_MINUTE_KEY)


def anomaly_context(
    star: Star, anomalies: DataFrame, radius: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return one finding per row of ``anomalies``, the output of :func:`find_price_jump_minutes`.

    The context is the asset's other bars within ``radius``. The result has ``FINDING_COLUMNS`` plus
    ``price_shift_pct``, the change in mean price from before the anomaly to after it.

    Bars are pre-aggregated per minute and joined on time blocks, which bounds the join fan-out per
    anomaly regardless of history length or duplicates. Only dates within ``radius`` of an anomaly
    are read.
    """
    block_size = max(radius, MINUTE)
    first_block, last_block = (
        period_index(add_interval("anomaly", delta), block_size)
        for delta in (-radius, radius)
    )
    anomalies = anomalies.withColumnRenamed("window_start", "anomaly")
    anomaly_blocks = checkpoint_df(
        anomalies.withColumn("block", explode(sequence(first_block, last_block)))
    )
    star = star.within(
        anomaly_blocks,
        add_interval("anomaly", -radius),
        add_interval("anomaly", radius),
    )
    bars = star.timed_facts().withColumn(
        "block", period_index("window_start", block_size)
    )
    if fits_broadcast(anomaly_blocks):
        # Anomalies are usually rare, so a broadcast semi join drops most bars before the shuffle.
        anomaly_blocks = broadcast(anomaly_blocks)
        bars = bars.join(anomaly_blocks, _ASSET_BLOCK_KEY, "semi")

    offset = micros_between("anomaly", "window_start")
    is_anomaly, is_context = offset == 0, offset != 0
    price_shift = change_pct(
        _conditional_mean("price", offset < 0), _conditional_mean("price", offset > 0)
    )
    findings = (
        _aggregate_by_minute(bars)
        .join(anomaly_blocks, _ASSET_BLOCK_KEY)
        .filter(F.abs(offset) <= to_micros(radius))
        .groupBy("anomaly", "symbol")
        .agg(
            F.max(when(is_anomaly, col("max_range"))).alias("price_range_pct"),
            F.max(when(is_anomaly, col("max_volatility"))).alias("price_volatility"),
            F.sum(when(is_context, col("bars")).otherwise(0)).alias("context_bars"),
            _conditional_mean("price", is_context).alias("context_avg_price"),
            _conditional_mean("volatility", is_context).alias("context_volatility"),
            F.max(when(is_context, col("max_range"))).alias("context_max_range_pct"),
            price_shift.alias("price_shift_pct"),
        )
        .withColumnRenamed("anomaly", "window_start")
        .withColumn(
            "volatility_ratio", try_divide("price_volatility", "context_volatility")
        )
    )
    return findings.select(*FINDING_COLUMNS, "price_shift_pct")


def with_active_assets(findings: DataFrame, star: Star) -> DataFrame:
    """Add ``active_assets``, the number of assets in a finding's class with a bar in that minute."""
    window_start = col("window_start")
    market_keys = ["classe_ativo", "window_start"]
    findings = checkpoint_df(
        findings.withColumn("classe_ativo", asset_class(col("symbol")))
    )
    minutes = findings.select(
        minute_key(window_start).alias("tempo_id"), window_start
    ).distinct()
    facts = star.within(findings, window_start, window_start).fact.select(
        "tempo_id", "ativo_id"
    )
    active_assets = (
        lookup_join(facts, minutes, ["tempo_id"])
        .distinct()
        .join(star.assets, "ativo_id")
    )
    active_counts = active_assets.groupBy(market_keys).agg(
        F.count("*").alias("active_assets")
    )
    return lookup_join(findings, checkpoint_df(active_counts), market_keys).drop(
        "classe_ativo"
    )


def _aggregate_by_minute(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*_ASSET_BLOCK_KEY, "window_start").agg(
        F.count("*").alias("bars"),
        F.sum("avg_price").alias("price_sum"),
        F.count("avg_price").alias("price_count"),
        F.sum("price_volatility").alias("volatility_sum"),
        F.count("price_volatility").alias("volatility_count"),
        F.max("price_volatility").alias("max_volatility"),
        F.max("price_range_pct").alias("max_range"),
    )


def _conditional_mean(measure: str, condition: Column) -> Column:
    total, count = (
        F.sum(when(condition, col(f"{measure}_{suffix}")))
        for suffix in ("sum", "count")
    )
    return try_divide(total, count)
