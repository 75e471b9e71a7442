"""Bronze layer: an append-only JSON Lines log of both feeds.

Records are written to ``<root>/<source>/ingest_date=<date>/ingest_hour=<hour>/load_id=<id>/``.
Reads also support hourly files written by a standalone listener process to
``<root>/<source>/<date>/<hour>.jsonl``. The two layouts can coexist.
"""

import re
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    zeroifnull,
)

from tickloom.feeds import FEEDS, Feed
from tickloom.operators.joins import null_safe_anti_join
from tickloom.operators.records import (
    INGEST_HOUR_COLUMNS,
    RECORD_FIELDS,
    parse_records,
    unwrap_envelope,
    with_ingest_hour_from_path,
)
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.session import checkpoint_df, run_together
from tickloom.sources import files
from tickloom.sources.table import NULL_FOLDER, ParquetTable, configure_append, empty_df

_LOAD_ID = r"[A-Za-z0-9_.-]+"
_TEXT_SCHEMA = "value string, ingest_date date, ingest_hour int, load_id string"
_DATE_PREFIX = "ingest_date="

# Glob and regex matching a listener's hourly files, relative to the source directory.
_HOURLY_FILES = "[0-9]*/[0-9]*.jsonl"
_HOURLY_PATHS = r"[0-9][^/]*/[0-9][^/]*\.jsonl"


@dataclass(frozen=True)
class Bronze:
    """The Bronze log under ``root``. Each write is a load with its own partition directories."""

    spark: SparkSession
    root: str

    def append(self, feed: Feed, records: DataFrame) -> str:
        """Append ``records`` as a new load and return its ID. Existing files are not modified."""
        load_id = uuid.uuid4().hex
        configure_append(_record_writer(records, load_id)).save(self._folder(feed))
        return load_id

    def append_batch(self, feed: Feed, records: DataFrame, batch_name: str) -> None:
        """Write a micro-batch as a new load whose ID is prefixed with ``batch_name``.

        The load's partitions are new, so the dynamic overwrite replaces nothing. Unlike an append,
        it uses its own staging directory, so a backfill can run concurrently with the stream.
        """
        writer = _record_writer(records, f"{batch_name}.{uuid.uuid4().hex[:8]}").mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").save(self._folder(feed))

    def unwritten(self, feed: Feed, records: DataFrame, batch_name: str) -> DataFrame:
        """Return the ``records`` not already written by a previous attempt of the same batch.

        Only the records' own hourly partitions are listed. Finding those triggers a Spark job,
        so cache ``records`` first.
        """
        table = ParquetTable(
            self.spark, self.root, feed.source, _TEXT_SCHEMA, INGEST_HOUR_COLUMNS
        )
        written_paths = [
            path
            for partition in table.partitions_of(records)
            for path in self._sizes(feed, f"{partition}/load_id={batch_name}.*/part-*")
        ]
        return null_safe_anti_join(
            records, self.read_files(feed, written_paths), ["payload"]
        )

    def holds(self, feed: Feed) -> bool:
        """Return whether anything has been written for a feed."""
        return bool(files.list_dir(self.spark, self._folder(feed)))

    def hourly_files(self, feed: Feed) -> dict[str, int]:
        """Return hourly file sizes by ``file_path``. A listener may still be appending to them."""
        return self._sizes(feed, _HOURLY_FILES)

    def listing(self, feed: Feed) -> DataFrame:
        """List the ``file_path`` and ``file_bytes`` of a feed's files without opening them."""
        if not self.holds(feed):
            return empty_df(self.spark, "file_bytes bigint, file_path string")
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = _with_file_path(reader.load(self._folder(feed)), feed)
        return files_df.select(col("length").alias("file_bytes"), "file_path")

    def read_files(self, feed: Feed, file_paths: Collection[str]) -> DataFrame:
        """Read records from the given files, including each record's ``file_path``."""
        lines = empty_df(self.spark, "line string, file_path string")
        if file_paths:
            text_df = self.spark.read.text(
                [f"{self.root}/{path}" for path in file_paths]
            )
            lines = _with_file_path(text_df, feed).select(
                col("value").alias("line"), "file_path"
            )
        return parse_records(lines, feed).select(*RECORD_FIELDS, "file_path")

    def numbered_lines(self, file_paths: Collection[str]) -> DataFrame:
        """Read each ``line`` of the hourly files with its ``file_path`` and 1-based ``line_no``.

        ``end_byte`` is the file size at which the line is complete, including its line feed.
        Large files are split into blocks that are read and numbered in parallel.
        """
        text_df = self.spark.read.text(
            [f"{self.root}/{path}" for path in file_paths], lineSep="\n"
        )
        lines = text_df.select(
            substring_index("_metadata.file_path", "/", -3).alias("file_path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
        line_bytes = octet_length("line").cast("bigint") + 1
        one = lit(1).cast("bigint")
        aggregates = {"bytes": (F.sum, line_bytes), "lines": (F.sum, one)}
        order_columns = ["block", "place"]
        block_columns = [col("block")]
        return with_preceding_aggregates(
            checkpoint_df(lines),
            ["file_path"],
            order_columns,
            block_columns,
            **aggregates,
        ).select(
            "file_path",
            (zeroifnull("lines") + 1).alias("line_no"),
            "line",
            (zeroifnull("bytes") + line_bytes).alias("end_byte"),
        )

    def import_lines(self, lines: DataFrame, feeds: Sequence[Feed] = FEEDS) -> None:
        """Restore archived ``file_path`` and ``line`` rows as files, including malformed lines."""

        def restore_feed(feed: Feed) -> None:
            feed_lines = with_ingest_hour_from_path(
                lines.filter(col("file_path").startswith(f"{feed.source}/"))
            )
            writer = _load_writer(
                feed_lines.select(*INGEST_HOUR_COLUMNS, "line"), uuid.uuid4().hex
            )
            configure_append(writer).text(self._folder(feed))

        run_together(self.spark, [partial(restore_feed, feed) for feed in feeds])

    def lines(
        self, feed: Feed, dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read each ``line`` of a feed with its ``file_path``, ingest date and hour, and load ID.

        If ``dates`` is given, other ingest dates are pruned before their files are listed.
        Include None in ``dates`` to select records without a valid ingestion timestamp.
        """
        source_dir = self._folder(feed)
        dir_names = [
            name
            for name in files.list_dir(self.spark, source_dir)
            if not name.startswith("_")
        ]
        if dates is not None:
            partition_values = {
                day.isoformat() if day else NULL_FOLDER for day in dates
            }
            dir_names = [
                name
                for name in dir_names
                if name.removeprefix(_DATE_PREFIX) in partition_values
            ]
        partition_dirs = [
            f"{source_dir}/{name}"
            for name in dir_names
            if name.startswith(_DATE_PREFIX)
        ]
        listener_dirs = [
            f"{source_dir}/{name}"
            for name in dir_names
            if not name.startswith(_DATE_PREFIX)
        ]

        lines = empty_df(self.spark, f"{_TEXT_SCHEMA}, file_path string")
        if partition_dirs:
            text_df = (
                self.spark.read.schema(_TEXT_SCHEMA)
                .option("basePath", source_dir)
                .text(partition_dirs)
            )
            lines = lines.unionByName(_with_file_path(text_df, feed))
        if listener_dirs:
            text_df = with_ingest_hour_from_path(
                _with_file_path(self.spark.read.text(listener_dirs), feed)
            )
            lines = lines.unionByName(text_df, allowMissingColumns=True)
        return lines.withColumnRenamed("value", "line")

    def read(
        self, feed: Feed, dates: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read a feed's records with the ingest date, hour and ``load_id`` partition columns."""
        records = parse_records(self.lines(feed, dates), feed)
        return records.select(*RECORD_FIELDS, *INGEST_HOUR_COLUMNS, "load_id")

    def read_unwrapped(self, feed: Feed, load_id: str | None = None) -> DataFrame:
        """Read a feed or a single load, with ``ingested_at`` parsed and the payload flattened."""
        records = self.read(feed)
        if load_id is not None:
            records = records.filter(col("load_id") == load_id)
        return unwrap_envelope(records).select(
            "source", *INGEST_HOUR_COLUMNS, "ingested_at", *feed.payload
        )

    def stream(self, feed: Feed, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream a feed's records from the files of new loads, excluding hourly listener files."""
        files.make_dir(self.spark, self._folder(feed))
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if max_batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        # Restored files keep their old modification times, so the default maxFileAge skips them.
        text_df = reader.option("maxFileAge", "36500d").text(self._folder(feed))
        text_df = text_df.filter(
            ~col("_metadata.file_path").rlike(f"/{feed.source}/{_HOURLY_PATHS}$")
        )
        return parse_records(text_df.withColumnRenamed("value", "line"), feed).select(
            *RECORD_FIELDS
        )

    def _sizes(self, feed: Feed, pattern: str) -> dict[str, int]:
        return files.sizes(self.spark, self.root, f"{feed.source}/{pattern}")

    def _folder(self, feed: Feed) -> str:
        return f"{self.root}/{feed.source}"


def _with_file_path(df: DataFrame, feed: Feed) -> DataFrame:
    relative_path = substring_index("_metadata.file_path", f"/{feed.source}/", -1)
    return df.withColumn("file_path", concat(lit(f"{feed.source}/"), relative_path))


def _record_writer(records: DataFrame, load_id: str) -> DataFrameWriter:
    writer = _load_writer(records.select(*INGEST_HOUR_COLUMNS, *RECORD_FIELDS), load_id)
    return writer.format("json").option("ignoreNullFields", False)


def _load_writer(df: DataFrame, load_id: str) -> DataFrameWriter:
    if not re.fullmatch(_LOAD_ID, load_id):
        raise ValueError(f"load id {load_id!r} does not match {_LOAD_ID}")
    # Rebalance to avoid small files while still splitting skewed hours across tasks.
    rebalanced_df = df.hint("rebalance", *INGEST_HOUR_COLUMNS).withColumn(
        "load_id", lit(load_id)
    )
    return rebalanced_df.write.partitionBy(*INGEST_HOUR_COLUMNS, "load_id")
