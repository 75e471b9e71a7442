"""Approximate aggregates from fixed-size sketches that are built in parallel and merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    try_subtract,
    unix_millis,
    xxhash64,
)

from tickloom.feeds import TRADES
from tickloom.functions.clock import utc_date
from tickloom.functions.columns import all_not_null, with_pushdown_barrier
from tickloom.functions.market import JUMP_THRESHOLD_PCT
from tickloom.operators.anomalies import compute_minute_ranges
from tickloom.operators.records import INGEST_HOUR_COLUMNS, ingest_hour, unwrap_envelope

PERCENTILES = (50, 95, 99)
HOURLY_SKETCH_SCHEMA = (
    "ingest_date date, ingest_hour int, records bigint, sketch binary"
)

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000
# 2 ** 14 HyperLogLog registers take 8 kB and have a standard error of 0.8%.
_HLL_PRECISION = 14


def _percentiles(column: str, suffix: str) -> list[Column]:
    values = percentile_approx(
        column, [pct / 100 for pct in PERCENTILES], _PERCENTILE_ACCURACY
    )
    return [
        values[index].alias(f"p{pct}_{suffix}") for index, pct in enumerate(PERCENTILES)
    ]


def _unwrap_with_valid_ingest_time(records: DataFrame) -> DataFrame:
    return with_pushdown_barrier(unwrap_envelope(records), "ingested_at").filter(
        all_not_null("ingested_at")
    )


def compute_ingest_lag(records: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Compute trade-to-Bronze latency statistics per symbol and ingest date."""
    trades = _unwrap_with_valid_ingest_time(records).filter(
        all_not_null("symbol", "trade_time_ms")
    )
    lag_ms = try_subtract(unix_millis("ingested_at"), col("trade_time_ms"))
    return (
        trades.withColumn("lag", lag_ms)
        .groupBy("symbol", utc_date("ingested_at").alias("ingest_date"))
        .agg(
            count("*").alias("trades"),
            count_if(col("lag") > late_after_ms).alias("late_trades"),
            F.max("lag").alias("max_lag_ms"),
            *_percentiles("lag", "ms"),
        )
    )


def profile_range_thresholds(
    bars: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Compute each symbol's minute price range percentiles and count its threshold breaches."""
    return (
        compute_minute_ranges(bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("minutes"),
            count_if(col("range_pct") > threshold_pct).alias("anomalous_minutes"),
            *_percentiles("range_pct", "range_pct"),
        )
    )


def build_hourly_trade_sketches(records: DataFrame) -> DataFrame:
    """Count trades with non-null keys and build a mergeable HLL key sketch per ingest hour."""
    trades = _unwrap_with_valid_ingest_time(records).filter(all_not_null(*TRADES.key))
    hourly_groups = trades.withColumns(ingest_hour("ingested_at")).groupBy(
        *INGEST_HOUR_COLUMNS
    )
    return hourly_groups.agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64(*TRADES.key), _HLL_PRECISION).alias("sketch"),
    )


def distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades per hour, per date and overall by merging the hourly sketches."""
    agg_exprs = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
    ]
    subtotals = sketches.groupingSets(
        [INGEST_HOUR_COLUMNS, INGEST_HOUR_COLUMNS[:1]], *INGEST_HOUR_COLUMNS
    ).agg(*agg_exprs)
    return subtotals.unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
