"""Queries that monitor feed health and consistency across feeds and layers."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import FEEDS, TRADES
from tickloom.operators import (
    blind_spots,
    consistency,
    drift,
    feed_health,
    lateness,
    sketches,
)
from tickloom.plans.bronze import summarise_trades, trace_failures
from tickloom.session import new_scratch_dir
from tickloom.sources.inputs import read_bars, read_table, read_ticks


def trade_ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frames by ingestion outcome per listener session and hour.

    Every frame has exactly one outcome, so all dropped frames are accounted for.
    """
    messages = read_table(spark, data_dir, "trade_messages")
    return feed_health.compute_ingest_funnel(
        messages, read_table(spark, data_dir, "watchlists")
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trades from gaps in each symbol's trade ID sequence.

    The exchange assigns sequential IDs per symbol, so a disconnect leaves a gap.
    """
    return feed_health.find_trade_id_gaps(read_table(spark, data_dir, "bronze_trades"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of five minutes or more and measure the feed-wide downtime within each.

    This distinguishes an inactive symbol from a listener or poller failure.
    """
    return feed_health.find_feed_outages(read_bars(spark, data_dir))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest Bronze ingestion time and flag stale symbols.

    Staleness is relative to the latest ingestion overall, so it is independent of wall-clock time.
    """
    return feed_health.check_symbol_freshness(
        read_ticks(spark, data_dir, FEEDS, "ingested_at")
    )


def poll_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poller's daily violations of the provider's rate limits.

    The limits are 5 requests per minute and 25 per day; a 12-second interval satisfies the first.
    """
    return feed_health.audit_poll_rates(read_table(spark, data_dir, "quote_responses"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the Bronze ingestion lag for trades.

    The lag indicates how long a bar can still change after its window ends.
    """
    return sketches.compute_ingest_lag(read_table(spark, data_dir, "bronze_trades"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per ingest hour and estimate distinct trades at each rollup level.

    Distinct counts are not additive across hours, but sketches can be merged.
    """
    records = read_table(spark, data_dir, "bronze_trades")
    return sketches.distinct_trades(
        summarise_trades(records, new_scratch_dir(spark, "sketches"))
    )


def quote_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistent quotes per symbol and trading day.

    The reported change must match the prices, and cumulative volume must never decrease.
    """
    return consistency.check_quote_consistency(
        read_table(spark, data_dir, "bronze_quotes")
    )


def cross_feed_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each quote with the latest trade as of the quote time, for symbols in both feeds.

    A price ratio far from 1 means that one feed is wrong, or that two assets share a symbol.
    """
    trades = read_table(spark, data_dir, "bronze_trades")
    return consistency.compute_cross_feed_divergence(
        trades, read_table(spark, data_dir, "bronze_quotes")
    )


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the synced Silver bars against Bronze ticks.

    Each bar's status is ``missing``, ``extra``, ``doubled``, ``differs`` or ``match``.
    Only dates on which a source has data in both layers are compared.
    """
    return consistency.reconcile_bars(
        read_ticks(spark, data_dir), read_bars(spark, data_dir)
    )


def late_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade bars changed by late-arriving trades after a refresh published them.

    These show what a refresh misses, including price jumps.
    """
    return blind_spots.find_late_corrections(
        read_table(spark, data_dir, "bronze_trades")
    )


def quote_dedupe_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's final daily price and volume before and after deduplication."""
    return blind_spots.measure_quote_dedupe_loss(
        read_table(spark, data_dir, "bronze_quotes")
    )


def symbol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that appear in both feeds, are misclassified, or are case/whitespace variants.

    These conflicts explain failed uniqueness checks and asset histories split across symbols.
    """
    return blind_spots.find_symbol_conflicts(read_bars(spark, data_dir))


def failed_check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a lineage report tracing each bar that fails a check to its Bronze files and lines.

    The report locates the records to fix and flags those that set the bar's low and high.
    """
    lines = read_table(spark, data_dir, "bronze_lines")
    return trace_failures(lines, new_scratch_dir(spark, "reports"))


def silver_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's bar counts, null rates and distributions with the previous seven days.

    This detects unit changes and dropped fields in a feed, which the data quality checks miss.
    """
    return drift.compute_daily_drift(read_bars(spark, data_dir))


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trades, bars and price jumps a stream would lose at each watermark delay."""
    return lateness.estimate_watermark_loss(
        read_ticks(spark, data_dir, [TRADES], "ingested_at")
    )
