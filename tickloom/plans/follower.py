"""Incrementally read a listener's hourly Bronze files while it is still appending to them."""

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from tickloom.feeds import FEEDS
from tickloom.operators.bars import make_mergeable_bars
from tickloom.operators.joins import lookup_join
from tickloom.operators.lineage import parse_line_ticks
from tickloom.operators.records import with_ingest_hour_from_path
from tickloom.sources import files
from tickloom.sources.bronze import Bronze
from tickloom.sources.merge import finish_interrupted_merge, replace_atomically
from tickloom.sources.silver import Silver
from tickloom.sources.table import ParquetTable

_LINE_SCHEMA = (
    "source string, file_path string, line_no bigint, pass_no int, line string"
)
_POSITION_SCHEMA = "file_path string, file_bytes bigint, pass_no int, ingest_date date"
_GROWTH = pa.schema(
    {"file_path": pa.string(), "known_bytes": pa.int64(), "file_bytes": pa.int64()}
)


def followed_lines(spark: SparkSession, location: str) -> ParquetTable:
    """Return the table of processed lines, with their file, line number and pass number."""
    return ParquetTable(spark, location, "followed_lines", _LINE_SCHEMA, ["pass_no"])


def tail_hourly_files(
    spark: SparkSession, bronze_root: str, location: str, keep_lines: bool = True
) -> None:
    """Merge the lines completed since the previous pass into Silver, exactly once.

    A line is complete once it ends in a line feed; partial lines are left for a later pass. Only
    files that have grown are read, and none is modified. A truncated file raises ``RuntimeError``.
    With ``keep_lines``, the lines are also written to ``followed_lines``.

    Each pass records its end offsets before reading. After an interruption, the next call replays
    the same byte ranges before looking for new data, even if the files have grown since.
    """
    bronze = Bronze(spark, bronze_root)
    silver = Silver(spark, location)
    offset_table = ParquetTable(
        spark, location, "followed_files", _POSITION_SCHEMA, ["ingest_date"]
    )
    sizes = {
        path: size for feed in FEEDS for path, size in bronze.hourly_files(feed).items()
    }
    if not sizes:
        return
    silver.keep_by_hour()
    finish_interrupted_merge(offset_table)
    # Safe to collect: one row per hourly file, like the file listing.
    offsets = offset_table.read().collect()
    pass_no = 1 + max((row.pass_no for row in offsets), default=0)
    plan_path = f"{offset_table.path}/_passes/{pass_no}.json"
    is_resuming = files.exists(spark, plan_path)
    if not is_resuming:
        if not (
            changed_files := _find_changed_files(
                {row.file_path: row.file_bytes for row in offsets}, sizes
            )
        ):
            return
        files.publish_text(spark, plan_path, json.dumps(changed_files))

    plan = pa.Table.from_pylist(json.loads(files.read_text(spark, plan_path)), _GROWTH)
    byte_ranges = spark.createDataFrame(plan).withColumn("pass_no", lit(pass_no))
    lines = _get_new_complete_lines(
        bronze.numbered_lines(plan["file_path"].to_pylist()), byte_ranges
    )
    if keep_lines:
        followed_lines(spark, location).replace_partitions(lines, clustered=True)
        lines = followed_lines(spark, location).read([f"pass_no={pass_no}"])
    silver.add_delivery(
        f"hourly-files-{pass_no}", make_mergeable_bars(parse_line_ticks(lines))
    )
    _commit_offsets(
        offset_table,
        with_ingest_hour_from_path(byte_ranges).select(offset_table.read([]).columns),
    )
    if is_resuming:
        tail_hourly_files(spark, bronze_root, location, keep_lines)


def _find_changed_files(offsets: dict[str, int], sizes: dict[str, int]) -> list[dict]:
    if truncated := [
        path for path, size in sizes.items() if size < offsets.get(path, 0)
    ]:
        raise RuntimeError(
            f"Bronze is append-only, but these files have shrunk: {truncated}"
        )
    return [
        {"file_path": path, "known_bytes": offsets.get(path, 0), "file_bytes": size}
        for path, size in sizes.items()
        if size != offsets.get(path)
    ]


def _get_new_complete_lines(lines: DataFrame, byte_ranges: DataFrame) -> DataFrame:
    joined = lookup_join(lines, byte_ranges, ["file_path"])
    return joined.filter("end_byte > known_bytes AND end_byte <= file_bytes").select(
        substring_index("file_path", "/", 1).alias("source"),
        "file_path",
        "line_no",
        "pass_no",
        "line",
    )


def _commit_offsets(offset_table: ParquetTable, new_offsets: DataFrame) -> None:
    """Commit a pass's offsets atomically, since any one of them marks the pass as complete."""
    partitions = offset_table.partitions_of(new_offsets)
    unchanged = offset_table.read(partitions).join(new_offsets, "file_path", "anti")
    replace_atomically(offset_table, partitions, unchanged.unionByName(new_offsets))
