"""Continuous ingestion of both raw feeds into Bronze."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import QUOTES, TRADES, Feed, get_feed
from tickloom.operators.parsing import (
    MESSAGE_ORDER,
    RESPONSE_ORDER,
    parse_quotes,
    parse_trades,
)
from tickloom.operators.records import wrap_in_envelope
from tickloom.operators.watchlists import build_watchlists, filter_watched
from tickloom.session import cached
from tickloom.sources import files
from tickloom.sources.bronze import Bronze
from tickloom.sources.inputs import read_with_schema, read_stream_with_schema
from tickloom.streaming.dedupe import deduplicate_batch, with_new_key_markers
from tickloom.streaming.runtime import StreamRun

# The path to a watchlists table, or a mapping from source to comma-separated symbols.
Symbols = str | Mapping[str, str] | None


def start_ingest(
    spark: SparkSession,
    source: str,
    input_path: str,
    symbols: Symbols,
    bronze_root: str,
    run: StreamRun,
) -> StreamingQuery:
    """Ingest a source's raw files into Bronze, using its default symbols if none are given."""
    if isinstance(symbols, str):
        watchlists = read_with_schema(spark, symbols, "watchlists")
    else:
        watchlists = build_watchlists(spark, symbols)
    if get_feed(source) is TRADES:
        start_query = start_trade_ingest
        table_name = "trade_messages"
    else:
        start_query = start_quote_ingest
        table_name = "quote_responses"
    raw_stream = read_stream_with_schema(
        spark, input_path, table_name, run.max_batch_bytes
    )
    return start_query(raw_stream, watchlists, bronze_root, run)


def start_trade_ingest(
    messages: DataFrame, watchlists: DataFrame, bronze_root: str, run: StreamRun
) -> StreamingQuery:
    """Ingest watchlisted trades from raw messages, keeping the first occurrence of each."""
    trades = filter_watched(parse_trades(messages), col("symbol"), watchlists, TRADES)
    return _start_bronze_ingest(trades, TRADES, MESSAGE_ORDER, bronze_root, run)


def start_quote_ingest(
    responses: DataFrame, watchlists: DataFrame, bronze_root: str, run: StreamRun
) -> StreamingQuery:
    """Ingest the first quote per symbol, trading day and price from watchlisted requests."""
    quotes = filter_watched(
        parse_quotes(responses), trim("requested_symbol"), watchlists, QUOTES
    )
    return _start_bronze_ingest(quotes, QUOTES, RESPONSE_ORDER, bronze_root, run)


def _start_bronze_ingest(
    payloads: DataFrame,
    feed: Feed,
    order: Sequence[str],
    bronze_root: str,
    run: StreamRun,
) -> StreamingQuery:
    files.make_dir(payloads.sparkSession, bronze_root)
    bronze = Bronze(payloads.sparkSession, bronze_root)
    batch_counter = itertools.count()

    def write_batch(batch: DataFrame, load_id: str) -> None:
        records = wrap_in_envelope(
            deduplicate_batch(batch, feed.key, order), feed, arrived_at=order[0]
        )
        # The first batch after startup may be a replay whose files have already been consumed.
        if next(batch_counter) == 0 and bronze.holds(feed):
            with cached(records):
                bronze.append_batch(
                    feed, bronze.unwritten(feed, records, load_id), load_id
                )
        else:
            bronze.append_batch(feed, records, load_id)

    return run.start_loads(
        with_new_key_markers(payloads.select(*order, *feed.payload), feed.key),
        write_batch,
    )
