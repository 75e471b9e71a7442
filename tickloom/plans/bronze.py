"""Bronze batch jobs: backfill, catch-up after a restart, sketches and lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.feeds import TRADES
from tickloom.operators.dedupe import first_per_key
from tickloom.operators.joins import lookup_join
from tickloom.operators.lineage import LINEAGE_SCHEMA, trace_failed_check_lineage
from tickloom.operators.parsing import MESSAGE_ORDER, parse_trades
from tickloom.operators.records import wrap_in_envelope, unwrap_envelope
from tickloom.operators.sketches import (
    HOURLY_SKETCH_SCHEMA,
    build_hourly_trade_sketches,
)
from tickloom.session import checkpoint_df
from tickloom.sources.bronze import Bronze
from tickloom.sources.table import ParquetTable

_RANGE_SCHEMA = (
    "file_path string, file_bytes bigint, symbol string, low bigint, high bigint"
)


def backfill_trades(messages: DataFrame, bronze_root: str) -> str:
    """Append captured messages to Bronze as the live listeners would, and return the load id.

    A listener loses its deduplication state on restart, so trades are deduplicated per session.
    """
    deduped_trades = _parse_and_dedupe_trades(messages, "session_id")
    bronze = Bronze(messages.sparkSession, bronze_root)
    return bronze.append(
        TRADES, wrap_in_envelope(deduped_trades, TRADES, "received_at")
    )


def append_missing_trades(messages: DataFrame, bronze_root: str) -> str:
    """Append the first occurrence of each trade missing from Bronze, and return the load id.

    Only stored ids within a symbol's incoming id range can be duplicates. Ids are increasing, so
    the overlap is small, and a per-file min/max index limits the scan to the files that contain it.
    """
    bronze = Bronze(messages.sparkSession, bronze_root)
    incoming = checkpoint_df(_parse_and_dedupe_trades(messages))
    incoming_ranges = checkpoint_df(
        _compute_id_ranges(incoming).toDF("symbol", "first_new", "last_new")
    )
    joined_ranges = lookup_join(
        _get_file_id_ranges(bronze), incoming_ranges, ["symbol"]
    )
    overlapping_paths = _collect_file_paths(
        joined_ranges.filter("low <= last_new AND high >= first_new")
    )
    stored = lookup_join(
        unwrap_envelope(bronze.read_files(TRADES, overlapping_paths)),
        incoming_ranges,
        ["symbol"],
    )
    existing_keys = (
        stored.filter("trade_id BETWEEN first_new AND last_new")
        .select(*TRADES.key)
        .distinct()
    )
    missing = lookup_join(incoming, checkpoint_df(existing_keys), TRADES.key, "anti")
    return bronze.append(TRADES, wrap_in_envelope(missing, TRADES, "received_at"))


def _get_file_id_ranges(bronze: Bronze) -> DataFrame:
    """Return trade id ranges per file and symbol, updating the index for new or resized files."""
    index = ParquetTable(bronze.spark, bronze.root, "_trade_id_ranges", _RANGE_SCHEMA)
    listing = bronze.listing(TRADES)
    join_keys = ["file_path", "file_bytes"]
    unindexed = checkpoint_df(listing.join(index.read(), join_keys, "anti"))
    if paths := _collect_file_paths(unindexed):
        new_ranges = _compute_id_ranges(
            unwrap_envelope(bronze.read_files(TRADES, paths)), "file_path"
        )
        # Repartition so one task writes all of a file's ranges and no file is partially indexed.
        index.append(
            unindexed.join(new_ranges, "file_path", "left").repartition("file_path")
        )
    return index.read().join(listing, join_keys, "semi")


def _compute_id_ranges(trades: DataFrame, *extra_keys: str) -> DataFrame:
    bounds = F.min("trade_id").alias("low"), F.max("trade_id").alias("high")
    return trades.groupBy(*extra_keys, "symbol").agg(*bounds)


def _collect_file_paths(df: DataFrame) -> list[str]:
    return [path for (path,) in df.select("file_path").distinct().collect()]


def _parse_and_dedupe_trades(messages: DataFrame, *extra_keys: str) -> DataFrame:
    trades = parse_trades(messages).select(*extra_keys, *MESSAGE_ORDER, *TRADES.payload)
    return first_per_key(trades, [*TRADES.key, *extra_keys], MESSAGE_ORDER)


def summarise_trades(records: DataFrame, location: str) -> DataFrame:
    """Write hourly sketches for full days of trade ``records`` and return all stored sketches."""
    spark = records.sparkSession
    table = ParquetTable(
        spark, location, "trade_sketches", HOURLY_SKETCH_SCHEMA, ["ingest_date"]
    )
    table.replace_partitions(build_hourly_trade_sketches(records))
    return table.read()


def trace_failures(lines: DataFrame, location: str) -> DataFrame:
    """Overwrite the lineage report with the source lines of every failed check, and return it."""
    report = ParquetTable(
        lines.sparkSession, location, "failed_check_lines", LINEAGE_SCHEMA
    )
    report.replace(trace_failed_check_lineage(lines))
    return report.read()
