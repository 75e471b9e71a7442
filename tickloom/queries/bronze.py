"""Queries for raw feed ingestion and Bronze maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tickloom.feeds import FEEDS, QUOTES, TRADES
from tickloom.operators import bronze_audit, dedupe, parsing
from tickloom.operators.records import wrap_in_envelope, with_ingest_hour
from tickloom.operators.watchlists import compute_watchlist_coverage
from tickloom.plans.bronze import append_missing_trades, backfill_trades
from tickloom.plans.compaction import compact_bronze
from tickloom.session import new_scratch_dir
from tickloom.sources.bronze import Bronze
from tickloom.sources.inputs import read_table, read_ticks


def parse_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload and deduplication key of every raw frame that is a complete trade.

    Control frames, other events and malformed trades are dropped; resent trades are kept.
    """
    trades = parsing.parse_trades(read_table(spark, data_dir, "trade_messages"))
    key = concat_ws(":", *TRADES.key).alias("dedupe_key")
    return trades.select("message_id", *TRADES.payload, key)


def quote_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll response as failed, malformed, throttled, missing or ok.

    The provider reports throttling in successful responses, so the HTTP status is not enough.
    """
    responses = parsing.classify_responses(
        read_table(spark, data_dir, "quote_responses")
    )
    return responses.select("response_id", "requested_symbol", "status")


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload of every poll response that contains a quote.

    Values remain strings, as in Bronze, and missing fields are null.
    """
    quotes = parsing.parse_quotes(read_table(spark, data_dir, "quote_responses"))
    return quotes.select("response_id", *QUOTES.payload)


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each parsed quote in a Bronze envelope, with its ingest time as a string."""
    quotes = parsing.parse_quotes(read_table(spark, data_dir, "quote_responses"))
    return wrap_in_envelope(quotes, QUOTES, "polled_at").select(
        "ingested_at", "source", "payload.*"
    )


def symbol_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watchlist membership and record counts per feed and symbol, including zero counts.

    This reveals mistyped watchlist entries and symbols that arrive without being requested.
    """
    watchlists = read_table(spark, data_dir, "watchlists")
    return compute_watchlist_coverage(watchlists, read_ticks(spark, data_dir))


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest Bronze record for each trade, plus all records without a key.

    Bronze writes are at-least-once, so a restart can leave duplicate trades.
    """
    return dedupe.dedupe_trades(read_table(spark, data_dir, "bronze_trades"))


def dedupe_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest Bronze quote per symbol, trading day and price.

    Polling returns the same quote repeatedly while the market is closed.
    """
    return dedupe.dedupe_quotes(read_table(spark, data_dir, "bronze_quotes"))


def bronze_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty Bronze layer from the captured frames and return its records.

    Trades are deduplicated only within a listener session, matching the listener's behaviour.
    """
    bronze = Bronze(spark, new_scratch_dir(spark, "bronze"))
    backfill_trades(read_table(spark, data_dir, "trade_messages"), bronze.root)
    return bronze.read_unwrapped(TRADES)


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived Bronze files and read each source with its declared schema.

    Malformed lines become null rows and unknown fields are ignored, so no file fails the read.
    """
    bronze = Bronze(spark, new_scratch_dir(spark, "bronze"))
    bronze.import_lines(read_table(spark, data_dir, "bronze_lines"))
    trades, quotes = (
        bronze.read(feed).select(
            lit(feed.source).alias("folder"), "ingested_at", "source", "payload.*"
        )
        for feed in FEEDS
    )
    records = trades.unionByName(quotes, allowMissingColumns=True)
    leading_cols = ["folder", "ingested_at", "source", "symbol", "price", "quantity"]
    return records.select(*leading_cols, *records.drop(*leading_cols).columns)


def bronze_resume_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the existing Bronze trades, then append and return any missing captured trades.

    A restarted listener loses its deduplication state and would otherwise duplicate resent trades.
    """
    bronze = Bronze(spark, new_scratch_dir(spark, "bronze"))
    bronze.append(
        TRADES, with_ingest_hour(read_table(spark, data_dir, "bronze_trades"))
    )
    load_id = append_missing_trades(
        read_table(spark, data_dir, "trade_messages"), bronze.root
    )
    return bronze.read_unwrapped(TRADES, load_id).drop("ingest_date", "ingest_hour")


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the Bronze files into daily typed tables and return the ledger of line counts.

    Invalid lines are quarantined, and the ledger accounts for every input line.
    """
    lines = read_table(spark, data_dir, "bronze_lines")
    return compact_bronze(lines, new_scratch_dir(spark, "compacted")).ledger.read()


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's Bronze payload fields with the declared schema.

    Bronze accepts any field but is read with a fixed schema, so new fields would go unnoticed.
    """
    return bronze_audit.detect_schema_drift(read_table(spark, data_dir, "bronze_lines"))
