"""The lines here are made up for the tests, and some are corrupted on purpose."""

import json
from pathlib import Path

import pytest

from tests.compare import to_sorted_tuples
from tests.rows import (
    at,
    make_df,
    message,
    quote_record,
    trade_frame,
    trade_payload,
    trade_record,
)
from tickloom.feeds import QUOTES, TRADES
from tickloom.operators.records import (
    wrap_in_envelope,
    unwrap_envelope,
    with_ingest_hour,
)
from tickloom.plans.bronze import append_missing_trades, backfill_trades
from tickloom.plans.compaction import compact_bronze
from tickloom.sources.bronze import Bronze


def read_json_files(root: str) -> dict[Path, str]:
    return {
        path.relative_to(root): path.read_text("utf-8")
        for path in Path(root).rglob("*.json")
    }


def store_trades(spark, root: str, records: list[dict]) -> Bronze:
    bronze = Bronze(spark, root)
    bronze.append(TRADES, with_ingest_hour(make_df(spark, "bronze_trades", records)))
    return bronze


def test_records_are_written_as_json_lines_partitioned_by_ingest_time(spark, lake):
    trade_message = message(1, 3600.25, trade_frame("雾USDT", 7))
    load_id = backfill_trades(make_df(spark, "trade_messages", [trade_message]), lake)
    [(path, text)] = read_json_files(lake).items()
    assert path.parent == Path(
        f"binance/ingest_date=2026-03-03/ingest_hour=0/load_id={load_id}"
    )
    assert "雾" in text
    assert json.loads(text) == {
        "ingested_at": "2026-03-03T00:00:00.25+00:00",
        "source": "binance",
        "payload": trade_payload("雾USDT", 7),
    }


def test_null_fields_are_written_and_ingested_at_defaults_to_now(spark, lake):
    payloads = unwrap_envelope(
        make_df(spark, "bronze_quotes", [quote_record("IBM", price=None)])
    )
    bronze = Bronze(spark, lake)
    bronze.append(QUOTES, wrap_in_envelope(payloads, QUOTES))
    [text] = read_json_files(lake).values()
    assert json.loads(text)["payload"]["price"] is None
    assert (
        bronze.read_unwrapped(QUOTES)
        .filter("ingested_at > now() - interval 5 minutes")
        .count()
    )


def test_backfill_deduplicates_per_session_and_preserves_existing_files(spark, lake):
    store_trades(spark, lake, [trade_record("A", 1, "9")])
    files_before = read_json_files(lake)
    rows = [
        message(n, n, trade_frame("A", 1, str(n)), session_id=n // 2) for n in range(4)
    ]
    backfill_trades(make_df(spark, "trade_messages", rows), lake)
    assert to_sorted_tuples(Bronze(spark, lake).read_unwrapped(TRADES), "price") == [
        ("0",),
        ("2",),
        ("9",),
    ]
    assert files_before.items() < read_json_files(lake).items()


def test_append_missing_trades_writes_each_trade_once(spark, lake):
    bronze = store_trades(
        spark, lake, [trade_record("A", 1), trade_record(None, 2), {}]
    )
    frames = [
        trade_frame("A", 1, "5"),
        trade_frame("A", 2, "6"),
        trade_frame("A", 2, "7"),
    ]
    messages = make_df(
        spark,
        "trade_messages",
        [message(n, 0, frame) for n, frame in enumerate(frames)],
    )
    for expected in ([("6",)], []):
        load_id = append_missing_trades(messages, lake)
        assert (
            to_sorted_tuples(bronze.read_unwrapped(TRADES, load_id), "price")
            == expected
        )
    assert bronze.read(TRADES).count() == 4


def test_append_missing_trades_reads_only_new_or_overlapping_files(
    spark, lake, monkeypatch
):
    def append_trades(*trade_ids: int) -> None:
        rows = [
            message(trade_id, 0, trade_frame("A", trade_id)) for trade_id in trade_ids
        ]
        append_missing_trades(make_df(spark, "trade_messages", rows), lake)

    def spy_read_files(bronze, feed, paths):
        payloads_read.extend(
            json.loads(Path(lake, path).read_text())["payload"] for path in paths
        )
        return original_read_files(bronze, feed, paths)

    for trade_id in (1, 50):
        bronze = store_trades(spark, lake, [trade_record("A", trade_id)])
    append_trades(70)
    payloads_read = []
    original_read_files = Bronze.read_files
    monkeypatch.setattr(Bronze, "read_files", spy_read_files)
    append_trades(50, 51)
    assert [payload["trade_id"] for payload in payloads_read] == [70, 50]
    assert to_sorted_tuples(bronze.read_unwrapped(TRADES), "trade_id") == [
        (1,),
        (50,),
        (51,),
        (70,),
    ]


def test_reads_hourly_jsonl_files_alongside_partitioned_loads(spark, lake):
    bronze = store_trades(spark, lake, [trade_record("LOAD", 1)])
    wrong_type_record = trade_record("PLAIN", "1", venue="unknown field")
    hourly_file = Path(lake, "binance/2026-03-04/09.jsonl")
    hourly_file.parent.mkdir()
    hourly_file.write_text(
        f'{json.dumps(wrong_type_record)}\n\n \t\n{{"source": "cut off\n'
    )
    ingest_dates = [at(1600).date()]
    assert to_sorted_tuples(
        bronze.read(TRADES), "payload.symbol", "payload.trade_id", "ingest_hour"
    ) == [
        ("LOAD", 1, 23),
        ("PLAIN", None, 9),
        (None, None, 9),
    ]
    assert bronze.lines(TRADES, ingest_dates).inputFiles() == [hourly_file.as_uri()]
    assert bronze.read(QUOTES).isEmpty()


def test_rejects_path_traversal_in_load_id(spark, lake):
    records = with_ingest_hour(make_df(spark, "bronze_trades", []))
    with pytest.raises(ValueError, match="load id"):
        Bronze(spark, lake).append_batch(TRADES, records, "../elsewhere")


def make_bronze_lines_df(spark, file_path: str, lines: list[str]):
    rows = [
        {"line_id": n, "file_path": file_path, "line": line}
        for n, line in enumerate(lines)
    ]
    return make_df(spark, "bronze_lines", rows)


def test_compaction_reconciles_line_counts_and_is_idempotent_per_day(spark, lake):
    valid = json.dumps(trade_record("A", 1))
    misfiled = json.dumps(quote_record("IBM"))
    path = "binance/2026-03-02/23.jsonl"
    first_day = make_bronze_lines_df(
        spark, path, [valid, valid, valid, " ", "{", "{", misfiled, "{}"]
    )
    for lines in (
        first_day,
        make_bronze_lines_df(spark, "binance/2026-03-03/00.jsonl", [valid]),
        first_day,
    ):
        compacted = compact_bronze(lines, lake)

    assert to_sorted_tuples(compacted.ledger.read())[0] == (
        path,
        "binance",
        at().date(),
        8,
        1,
        2,
        1,
        1,
        2,
        1,
    )
    assert to_sorted_tuples(
        compacted.records["binance"].read(), "ingest_date", "payload.trade_id"
    ) == [
        (at(0).date(), 1),
        (at(60).date(), 1),
    ]
    assert to_sorted_tuples(
        compacted.quarantine.read(), "reason", "file_path", "line", "copies"
    ) == [
        ("broken", path, "{", 2),
        ("misfiled", path, misfiled, 1),
        ("no_symbol", path, "{}", 1),
    ]

    compacted.records["binance"].append(compacted.records["binance"].read())
    with pytest.raises(RuntimeError, match="differs from its ledger"):
        compacted.verify()


def test_recompacting_repaired_day_clears_quarantine(spark, lake):
    line = json.dumps(trade_record("A", 1))
    for text in (line[:30], line):
        compacted = compact_bronze(
            make_bronze_lines_df(spark, "binance/2026-03-02/23.jsonl", [text]), lake
        )
    assert compacted.quarantine.read().isEmpty()
    assert compacted.records["binance"].read().count() == 1
