from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import to_sorted_tuples
from tests.stops import stopped_at
from tickloom.operators.joins import null_safe_anti_join
from tickloom.sources import files
from tickloom.sources.merge import read_committed_rows, is_applied, merge
from tickloom.sources.table import ParquetTable

SCHEMA = "part bigint, key string, amount bigint"

FAILURE_POINTS = {
    "before the staged rows count": (files, "publish_text"),
    "before they are copied": (ParquetTable, "replace_partitions"),
    "before the load is recorded": (files, "touch"),
}


@pytest.fixture
def table(spark, lake) -> ParquetTable:
    return ParquetTable(spark, lake, "totals", SCHEMA, ["part"])


def rows(table: ParquetTable, *values: tuple):
    arrow_table = pa.table(list(zip(*values)), ["part", "key", "amount"])
    return table.spark.createDataFrame(arrow_table, SCHEMA)


def summed(stored, new):
    return (
        stored.unionByName(new)
        .groupBy("part", "key")
        .agg(F.sum("amount").alias("amount"))
    )


def test_upsert_is_null_safe_and_preserves_other_partitions(table):
    def upsert(stored, new):
        return null_safe_anti_join(stored, new, ["key"]).unionByName(new)

    merge(table, rows(table, (1, "a", 1), (None, "b", 2), (None, None, 3)), upsert)
    original_files = table.read(["part=1"]).inputFiles()
    merge(table, rows(table, (None, None, 30), (2, "c", 4)), upsert)
    assert to_sorted_tuples(table.read()) == [
        (1, "a", 1),
        (2, "c", 4),
        (None, "b", 2),
        (None, None, 30),
    ]
    assert table.read(["part=1"]).inputFiles() == original_files


def test_merge_is_idempotent_when_earlier_load_is_replayed(table):
    for load_id in ("first/1", "second", "first/1"):
        merge(table, rows(table, (1, "a", 1)), summed, load_id)
    assert to_sorted_tuples(table.read()) == [(1, "a", 2)]
    assert [is_applied(table, name) for name in ("first/1", "first")] == [True, False]


def test_merge_clears_partition_with_no_remaining_rows(table):
    table.append(rows(table, (1, "a", 1)))
    merge(
        table,
        rows(table, (2, "a", 2)),
        lambda _, new: new,
        partitions=["part=1", "part=2"],
    )
    assert to_sorted_tuples(table.read()) == [(2, "a", 2)]


@pytest.mark.parametrize("stop", FAILURE_POINTS)
def test_retrying_interrupted_merge_applies_changes_exactly_once(table, stop):
    for load_id, amount in (("first", 1), ("second", 10)):
        changes_df = rows(table, (1, "a", amount), (2, "b", amount))
        with stopped_at(*FAILURE_POINTS[stop]):
            merge(table, changes_df, summed, load_id)
        merge(table, changes_df, summed, load_id)
    assert to_sorted_tuples(table.read()) == [(1, "a", 11), (2, "b", 11)]


def test_merge_recovers_partition_lost_during_copy(table):
    merge(table, rows(table, (1, "a", 1)), summed, "first")
    with stopped_at(files, "touch"):
        merge(table, rows(table, (1, "a", 10)), summed, "second")
    for file in Path(table.path, "part=1").iterdir():
        file.unlink()
    assert to_sorted_tuples(read_committed_rows(table)) == [(1, "a", 11)]
    merge(table, rows(table, (2, "b", 5)), summed, "third")
    assert to_sorted_tuples(table.read()) == [(1, "a", 11), (2, "b", 5)]


def test_append_does_not_commit_files_left_by_failed_job(table):
    new = rows(table, (1, "a", 1))
    new.write.partitionBy("part").parquet(
        f"{table.path}/_temporary/0/task_of_a_dead_job"
    )
    table.append_missing(new, ["key"])
    assert to_sorted_tuples(table.read()) == [(1, "a", 1)]


def test_replace_preserves_unrelated_files_in_table_location(table):
    unrelated_file = Path(table.location, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("kept")
    for amount in (1, 2):
        table.replace(rows(table, (amount, "a", amount)))
    assert to_sorted_tuples(table.read()) == [(2, "a", 2)]
    assert unrelated_file.read_text() == "kept"
