"""Test that streaming output is independent of batch boundaries, restarts and replays."""

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.compare import assert_same_rows, records, run_sql, to_sorted_tuples
from tests.odd_market import generate_dirty_market_data
from tests.rows import (
    at,
    deliver,
    make_df,
    message,
    trade_frame,
    trade_record,
    write_tables,
)
from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.clock import MINUTE, SECOND
from tickloom.operators.bars import BAR_COLUMNS
from tickloom.operators.parsing import MESSAGE_ORDER, RESPONSE_ORDER
from tickloom.operators.watchlists import build_watchlists
from tickloom.queries import streams_sql
from tickloom.queries.shared_sql import PARSED_TRADES
from tickloom.sources.bronze import Bronze
from tickloom.sources.inputs import read_table, read_stream_with_schema
from tickloom.sources.silver import Silver
from tickloom.streaming import (
    alerts,
    dedupe,
    ingest,
    latest_quotes,
    moving_stats,
    uptime,
)
from tickloom.streaming.runtime import StreamRun
from tickloom.streaming.silver import start_silver_updates

MARKET = generate_dirty_market_data(3)


@dataclass
class RestartableStream:
    """A stream over the ``source`` table that restarts from a checkpoint in ``folder``."""

    spark: SparkSession
    folder: Path
    start: Callable
    source: str
    other_inputs: Sequence[DataFrame] = ()

    @property
    def output(self) -> str:
        return str(self.folder / "output")

    def take(self, *batches: list[dict]):
        """Run the stream with one micro-batch per list of rows and return the terminated query."""
        for rows in batches:
            path = deliver(self.folder, self.source, rows)
        stream_df = read_stream_with_schema(
            self.spark, path, self.source, max_batch_bytes=1
        )
        run = StreamRun(str(self.folder / "checkpoint"))
        query = self.start(stream_df, *self.other_inputs, self.output, run)
        query.awaitTermination()
        return query


def delete_last_commit(folder: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash right after writing that batch."""
    last_commit = max((folder / "checkpoint/commits").glob("[0-9]"))
    for file in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        file.unlink(missing_ok=True)


def get_rows_in_arrival_order(source: str) -> list[dict]:
    sort_keys = MESSAGE_ORDER if source == "trade_messages" else RESPONSE_ORDER
    return sorted(MARKET[source], key=itemgetter(*sort_keys))


STREAMS = {
    "STREAM_INGEST_TRADES": (
        ingest.start_trade_ingest,
        lambda spark, output: Bronze(spark, output).read_unwrapped(TRADES),
    ),
    "STREAM_INGEST_QUOTES": (
        ingest.start_quote_ingest,
        lambda spark, output: Bronze(spark, output).read_unwrapped(QUOTES),
    ),
    "STREAM_PRICE_JUMP_ALERTS": (alerts.start_price_jump_alerts, alerts.read_alerts),
    "STREAM_LATEST_QUOTES": (
        latest_quotes.start_latest_quotes,
        latest_quotes.read_latest_quotes,
    ),
    "STREAM_MOVING_STATS": (
        moving_stats.start_moving_stats,
        moving_stats.read_moving_stats,
    ),
    "STREAM_FEED_UPTIME": (uptime.start_feed_uptime, uptime.read_stretches),
}
ORDER_INDEPENDENT_STREAMS = {"STREAM_LATEST_QUOTES", "STREAM_FEED_UPTIME"}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_restart_and_replay(spark, tmp_path, name):
    data_dir, (start_stream, read_output) = (
        write_tables(tmp_path, **MARKET),
        STREAMS[name],
    )
    source = "quote_responses" if "QUOTES" in name else "trade_messages"
    rows = (
        MARKET[source]
        if name in ORDER_INDEPENDENT_STREAMS
        else get_rows_in_arrival_order(source)
    )
    first, second, third = batched(rows, len(rows) // 3)
    watchlists = [read_table(spark, data_dir, "watchlists")] if "INGEST" in name else []

    job = RestartableStream(spark, tmp_path / "run", start_stream, source, watchlists)
    job.take(first, second)
    delete_last_commit(job.folder)
    resumed_query = job.take(third)
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    assert_same_rows(
        read_output(spark, job.output), run_sql(getattr(streams_sql, name), data_dir)
    )


def test_silver_processes_out_of_order_hourly_files_exactly_once(spark, tmp_path, lake):
    def write_and_process_hour(hour: str) -> None:
        for row in MARKET["bronze_lines"]:
            if row["file_path"].endswith(f"{hour}.jsonl"):
                path = Path(lake, "bronze", row["file_path"])
                path.parent.mkdir(parents=True, exist_ok=True)
                with path.open("a", encoding="utf-8") as file:
                    print(row["line"], file=file)
        run = StreamRun(f"{lake}/checkpoint")
        start_silver_updates(
            spark, f"{lake}/bronze", f"{lake}/silver", run
        ).awaitTermination()

    write_and_process_hour("09")
    write_and_process_hour("23")
    delete_last_commit(Path(lake))
    write_and_process_hour("00")
    expected = run_sql(
        streams_sql.STREAM_BRONZE_TO_SILVER, write_tables(tmp_path, **MARKET)
    )
    assert_same_rows(
        Silver(spark, f"{lake}/silver").read().select(*BAR_COLUMNS), expected
    )


def test_replayed_load_appends_only_missing_data_without_double_counting(
    spark, tmp_path
):
    def make_trade_message(trade_id: int) -> dict:
        return message(trade_id, 3600 * trade_id, trade_frame("BTCUSDT", trade_id))

    def update_silver_and_get_tick_counts() -> list[tuple]:
        location = str(tmp_path / "silver")
        run = StreamRun(str(tmp_path / "follower"))
        start_silver_updates(spark, job.output, location, run).awaitTermination()
        return to_sorted_tuples(Silver(spark, location).read(), "tick_count")

    watchlists = [build_watchlists(spark)]
    job = RestartableStream(
        spark, tmp_path, ingest.start_trade_ingest, "trade_messages", watchlists
    )
    job.take([make_trade_message(0), make_trade_message(1)])
    delete_last_commit(tmp_path)
    for uncommitted_file in Path(job.output).glob("*/*/ingest_hour=0/*/*.json"):
        uncommitted_file.unlink()
    assert update_silver_and_get_tick_counts() == [(1,)]
    job.take([make_trade_message(2)])
    assert update_silver_and_get_tick_counts() == [(3,)]


def test_dedupe_keeps_first_record_unchanged_and_all_null_key_records(spark, tmp_path):
    original = trade_record("A", 1, arrival="unreadable")
    other = trade_record("a", 1)
    null_key_rows = [trade_record("A", None), {}]
    job = RestartableStream(
        spark, tmp_path, dedupe.start_record_dedupe, "bronze_trades"
    )
    job.take([original, original, *null_key_rows])
    delete_last_commit(tmp_path)
    job.take([trade_record("A", 1, "5"), other, *null_key_rows])

    deduped_df = dedupe.unique_records_table(spark, job.output).read().drop("load_id")
    expected_df = make_df(
        spark, "bronze_trades", [original, other, *null_key_rows, *null_key_rows]
    )
    assert sorted(deduped_df.toJSON().collect()) == sorted(
        expected_df.toJSON().collect()
    )


def test_dedupe_state_survives_restart_and_expires_after_ten_minutes(spark, tmp_path):
    def make_trade_message(trade_id: int, second: float) -> dict:
        return message(int(second), second, trade_frame("A", trade_id, second=-200_000))

    job = RestartableStream(
        spark, tmp_path, dedupe.start_bounded_dedupe, "trade_messages"
    )
    job.take([make_trade_message(1, 0), make_trade_message(1, 1)])
    job.take(
        [make_trade_message(1, 599.999), make_trade_message(2, 3000)],
        [make_trade_message(3, 3001)],
        [make_trade_message(1, 3002)],
    )
    deduped_df = dedupe.recent_trades_table(spark, job.output).read()
    assert to_sorted_tuples(deduped_df, "message_id", "trade_id") == [
        (0, 1),
        (3000, 2),
        (3001, 3),
        (3002, 1),
    ]


def test_bounded_dedupe_allows_duplicates_only_after_state_expires(spark, tmp_path):
    job = RestartableStream(
        spark, tmp_path / "run", dedupe.start_bounded_dedupe, "trade_messages"
    )
    job.take(*batched(get_rows_in_arrival_order("trade_messages"), 180))
    output_counts = Counter(
        to_sorted_tuples(
            dedupe.recent_trades_table(spark, job.output).read(), *TRADES.key
        )
    )

    arrival_times = defaultdict(list)
    for trade in records(run_sql(PARSED_TRADES, write_tables(tmp_path, **MARKET))):
        arrival_times[trade["symbol"], trade["trade_id"]].append(trade["received_at"])
    assert output_counts.keys() == arrival_times.keys()
    for key, times in arrival_times.items():
        assert output_counts[key] <= 1 + sum(
            time - min(times) >= 10 * MINUTE for time in times
        )


# The file containing the last trade arrives about 50 minutes late.
LATE_ARRIVAL_BATCHES = [
    [message(n, n, trade_frame("A", n, second=n))] for n in (0, 3000, 3001, 1)
]


def test_moving_stats_include_late_file_without_streaming_state(spark, tmp_path):
    job = RestartableStream(
        spark, tmp_path, moving_stats.start_moving_stats, "trade_messages"
    )
    assert job.take(*LATE_ARRIVAL_BATCHES).lastProgress.stateOperators == []
    assert (
        to_sorted_tuples(
            moving_stats.read_moving_stats(spark, job.output), "tick_count"
        )
        == [(2,)] * 10
    )


def test_bounded_dedupe_keeps_new_trade_from_late_file(spark, tmp_path):
    job = RestartableStream(
        spark, tmp_path, dedupe.start_bounded_dedupe, "trade_messages"
    )
    job.take(*LATE_ARRIVAL_BATCHES)
    delete_last_commit(tmp_path)
    job.take(LATE_ARRIVAL_BATCHES[0])
    deduped_df = dedupe.recent_trades_table(spark, job.output).read()
    assert to_sorted_tuples(deduped_df, "trade_id") == [(0,), (1,), (3000,), (3001,)]


def test_ingest_state_store_excludes_payload(spark, tmp_path):
    watchlists = [build_watchlists(spark)]
    job = RestartableStream(
        spark, tmp_path, ingest.start_trade_ingest, "trade_messages", watchlists
    )
    job.take([message(1, 0, trade_frame("BTCUSDT", 1, "98765.4321"))])
    [entry] = (
        spark.read.format("statestore")
        .load(str(tmp_path / "checkpoint"))
        .toJSON()
        .collect()
    )
    assert "BTCUSDT" in entry and "98765.4321" not in entry


def test_running_stream_emits_alert_immediately_and_exactly_once(spark, tmp_path, lake):
    def write_trade(trade_id: int, price: str) -> str:
        rows = [message(trade_id, trade_id, trade_frame("A", trade_id, price))]
        return deliver(tmp_path, "trade_messages", rows)

    messages_df = read_stream_with_schema(
        spark, write_trade(1, "100"), "trade_messages"
    )
    query = alerts.start_price_jump_alerts(
        messages_df, lake, StreamRun(f"{lake}/checkpoint", SECOND)
    )
    try:
        for trade_id, price in ((2, "125"), (3, "50")):
            write_trade(trade_id, price)
            query.processAllAvailable()
            alert_rows = to_sorted_tuples(alerts.read_alerts(spark, lake))
            assert alert_rows == [("A", at(0), 2, at(0, 2), 100, 125, 25)]
    finally:
        query.stop()


def test_starting_stream_preserves_session_config(spark, tmp_path):
    conf_before = dict(spark.conf.getAll)
    RestartableStream(
        spark, tmp_path, dedupe.start_record_dedupe, "bronze_trades"
    ).take([])
    assert dict(spark.conf.getAll) == conf_before
