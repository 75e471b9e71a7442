"""File tailing tests using synthetic JSON lines, some of which are intentionally truncated."""

import json
import time
from pathlib import Path

import pytest

from tests.compare import to_sorted_tuples
from tests.rows import trade_record
from tests.stops import stopped_at
from tickloom.functions.clock import SECOND
from tickloom.plans import follower
from tickloom.sources.silver import Silver
from tickloom.streaming.runtime import StreamRun
from tickloom.streaming.silver import start_silver_updates


def line(trade_id: int, second: float = 0) -> bytes:
    record = trade_record("雾", trade_id, second=second)
    return json.dumps(record, ensure_ascii=False).encode() + b"\n"


class ListenerHarness:
    """Test harness that appends to one hourly Bronze file and tails it into Silver."""

    def __init__(self, spark, lake: str):
        self.file = Path(lake, "bronze/binance/2026-03-02/23.jsonl")
        self.file.parent.mkdir(parents=True)
        self.silver = Silver(spark, f"{lake}/silver")
        self.layers = spark, f"{lake}/bronze", self.silver.location

    def append(self, data: bytes) -> None:
        with self.file.open("ab") as file:
            file.write(data)

    def follow(self) -> list[tuple]:
        follower.tail_hourly_files(*self.layers)
        return to_sorted_tuples(self.silver.read(), "tick_count")

    def lines(self, *columns: str) -> list[tuple]:
        lines_table = follower.followed_lines(self.silver.spark, self.silver.location)
        return to_sorted_tuples(lines_table.read(), *columns)


@pytest.fixture
def listener(spark, lake) -> ListenerHarness:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    return ListenerHarness(session, lake)


def test_partial_line_is_processed_exactly_once_after_newline_arrives(listener):
    mid_char_offset = line(2).index("雾".encode()) + 1
    listener.append(line(1) + b"\r\n" + line(2)[:mid_char_offset])
    assert listener.follow() == [(1,)]
    listener.append(line(2)[mid_char_offset:] + line(2) + line(3)[:-1])
    assert listener.follow() == listener.follow() == [(3,)]
    first_line, second_line = (line(trade_id)[:-1].decode() for trade_id in (1, 2))
    expected = [
        (1, 1, first_line),
        (2, 1, "\r"),
        (3, 2, second_line),
        (4, 2, second_line),
    ]
    assert listener.lines("line_no", "pass_no", "line") == expected


@pytest.mark.parametrize(
    "stop", [(Silver, "add_delivery"), (follower, "replace_atomically")]
)
def test_interrupted_pass_resumes_after_file_grows(listener, stop):
    listener.append(line(1))
    with stopped_at(*stop):
        listener.follow()
    listener.append(line(2))
    assert listener.follow() == [(2,)]
    assert listener.lines("line_no", "pass_no") == [(1, 1), (2, 2)]


def test_pass_rewrites_only_affected_partitions_and_rejects_truncated_file(listener):
    listener.append(line(1, -3600) + line(2))
    listener.follow()
    files_before = set(listener.silver.read().inputFiles())
    listener.append(line(3))
    assert listener.follow() == [(1,), (2,)]
    [unchanged_file] = files_before & set(listener.silver.read().inputFiles())
    assert "bar_hour=22" in unchanged_file

    listener.file.write_bytes(line(1))
    with pytest.raises(RuntimeError, match="shrunk"):
        listener.follow()


def test_stream_processes_lines_appended_between_and_during_runs(listener, lake):
    for trade_id in (1, 2):
        listener.append(line(trade_id))
        start_silver_updates(
            *listener.layers, StreamRun(f"{lake}/checkpoint")
        ).awaitTermination()
        assert to_sorted_tuples(listener.silver.read(), "tick_count") == [(trade_id,)]

    def await_batches(count: int) -> None:
        target_count = len(query.recentProgress) + count
        while query.isActive and len(query.recentProgress) < target_count:
            time.sleep(0.2)

    query = start_silver_updates(
        *listener.layers, StreamRun(f"{lake}/checkpoint", SECOND)
    )
    try:
        await_batches(1)
        listener.append(line(3))
        await_batches(2)
    finally:
        query.stop()
    assert to_sorted_tuples(listener.silver.read(), "tick_count") == [(3,)]
