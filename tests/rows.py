"""Factories for test input rows. All symbols, prices and messages are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.sources.inputs import SCHEMAS, table_path

# A Monday, one hour before midnight. Naive datetimes are UTC throughout the tests.
START = datetime(2026, 3, 2, 23, 0)
DAY_MINUTES = 24 * 60


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(minutes=minutes, seconds=seconds)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def to_iso_string(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=UTC).isoformat()


def bar(symbol, minute, price=100.0, range_pct=0.0, **overrides) -> dict:
    """Build a Silver bar starting ``minute`` minutes after ``START``, with ``price`` as its low."""
    return {
        "window_start": None if minute is None else at(minute),
        "window_end": None if minute is None else at(minute + 1),
        "symbol": symbol,
        "avg_price": price,
        "price_volatility": None,
        "min_price": price,
        "max_price": None if price is None else price + price * range_pct / 100,
        "total_volume": 1.0,
        "tick_count": 1,
        "source": "binance",
    } | overrides


def trade_payload(symbol, trade_id, price="100", second=0.0, **overrides) -> dict:
    return {
        "symbol": symbol,
        "trade_id": trade_id,
        "price": price,
        "quantity": "1",
        "trade_time_ms": to_epoch_millis(at(0, second)),
        "is_buyer_maker": False,
    } | overrides


def trade_record(
    symbol, trade_id, price="100", second=0.0, arrival=None, **overrides
) -> dict:
    """Build a Bronze trade ``second`` seconds after ``START``, with no ingestion delay by default."""
    payload = trade_payload(symbol, trade_id, price, second, **overrides)
    return {
        "ingested_at": arrival or to_iso_string(at(0, second)),
        "source": "binance",
        "payload": payload,
    }


def quote_payload(symbol, price="100", volume="10", **overrides) -> dict:
    return {
        "symbol": symbol,
        "price": price,
        "volume": volume,
        "latest_trading_day": "2026-03-02",
        "previous_close": "100",
        "change_percent": "0%",
    } | overrides


def quote_record(
    symbol, price="100", second=0.0, volume="10", arrival=None, **overrides
) -> dict:
    return {
        "ingested_at": arrival or to_iso_string(at(0, second)),
        "source": "alphavantage",
        "payload": quote_payload(symbol, price, volume, **overrides),
    }


def trade_frame(symbol, trade_id, price="100", second=0.0, **wire_fields) -> str:
    """Serialize a trade as JSON in the exchange's wire format."""
    time_ms = to_epoch_millis(at(0, second))
    data = {
        "e": "trade",
        "E": time_ms,
        "s": symbol,
        "t": trade_id,
        "p": price,
        "q": "1",
        "T": time_ms,
    }
    data |= {"m": False, "M": True} | wire_fields
    return json.dumps(
        {"stream": "x@trade", "data": data}, separators=",:", ensure_ascii=False
    )


def message(message_id, second, text, session_id=1, stream_name="x@trade") -> dict:
    return {
        "message_id": message_id,
        "received_at": at(0, second),
        "session_id": session_id,
        "stream_name": stream_name,
        "message": text,
    }


def quote_body(symbol, price="100", volume="10", **overrides) -> str:
    """Serialize a quote as JSON in the provider's response format."""
    payload = quote_payload(symbol, price, volume, **overrides)
    prefixed_fields = zip(("01", "05", "06", "07", "08", "10"), payload.items())
    quote = {
        f"{prefix}. {name.replace('_', ' ')}": value
        for prefix, (name, value) in prefixed_fields
    }
    return json.dumps({"Global Quote": quote})


def response(response_id, second, body, requested_symbol="IBM", **overrides) -> dict:
    return {
        "response_id": response_id,
        "polled_at": at(0, second),
        "poller_id": 1,
        "requested_symbol": requested_symbol,
        "http_status": 200,
        "body": body,
    } | overrides


def outcome(run_id, minute, failures, check_name="unique", dataset="gold") -> dict:
    """Build a data quality check result for the audit table."""
    return {
        "run_id": run_id,
        "run_at": at(minute),
        "dataset": dataset,
        "check_name": check_name,
        "table_name": "fct_price_ticks",
        "column_name": "price_tick_id",
        "severity": "error",
        "failures": failures,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_bars_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "price_aggregates", list(rows))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def deliver(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append a part file with a later mtime than the existing ones and return the table directory."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(os.listdir(table_dir))
    temp_file = table_dir / ".draft"
    pq.write_table(make_arrow_table(table_name, rows), temp_file)
    os.utime(temp_file, (to_epoch_millis(START) // 1000 + part_number,) * 2)
    temp_file.rename(table_dir / f"part-{part_number:04d}.parquet")
    return str(table_dir)
