"""Silver layer: bars from all sources in one Parquet table, partitioned by feed and UTC date."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when

from tickloom.feeds import SOURCES, Feed
from tickloom.functions.clock import utc_date, utc_hour
from tickloom.operators.bars import combine_bars
from tickloom.sources import files
from tickloom.sources.inputs import BAR_SCHEMA
from tickloom.sources.merge import (
    read_committed_rows,
    finish_interrupted_merge,
    merge,
    replace_atomically,
)
from tickloom.sources.table import ParquetTable

_PARTITION_COLUMNS = ("feed", "bar_date", "bar_hour")


class Silver:
    """The ``price_aggregates`` table under ``location``. Schema evolution is additive only."""

    def __init__(self, spark: SparkSession, location: str):
        schema = f"{BAR_SCHEMA}, feed string, bar_date date"
        columns = _PARTITION_COLUMNS[:2]
        self.spark, self.location = spark, location
        self.by_day = ParquetTable(spark, location, "price_aggregates", schema, columns)
        self._hourly_marker = f"{self.by_day.path}/_hourly"

    @property
    def table(self) -> ParquetTable:
        """The table with all its partition columns; ``by_day`` reads either layout by date."""
        if not files.exists(self.spark, self._hourly_marker):
            return self.by_day
        schema = f"{self.by_day.schema}, bar_hour bigint"
        return replace(self.by_day, schema=schema, partition_by=_PARTITION_COLUMNS)

    def keep_by_hour(self) -> None:
        """Partition a new table by hour too, so a micro-batch rewrites only the affected hours."""
        finish_interrupted_merge(self.table)
        if not self.table.entries():
            files.touch(self.spark, self._hourly_marker)

    def read(self) -> DataFrame:
        """Read the bars of all sources. Columns added after a row was written are null."""
        return read_committed_rows(self.table).drop(*_PARTITION_COLUMNS)

    def load(self, bars: DataFrame) -> None:
        """Overwrite the entire table with ``bars``, e.g. to restore an export."""
        self.by_day.replace(self.partitioned(bars).drop("bar_hour"))
        self.by_day.add_columns(bars)

    def append(self, bars: DataFrame) -> None:
        """Append ``bars`` without merging or deduplicating against existing rows."""
        finish_interrupted_merge(self.table)
        self.table.add_columns(bars)
        self.table.append(self.partitioned(bars))

    def replace_source(self, feed: Feed, bars: DataFrame) -> None:
        """Replace all rows of one source with ``bars``, leaving other sources unchanged.

        The write is atomic: after a failure, readers see all of the old bars or all of the new.

        New columns in ``bars`` are added to the table, and columns missing from ``bars`` are read
        as null. An empty table is recreated so that a stale schema cannot block the write. The job
        fails if any bar belongs to another source.
        """
        finish_interrupted_merge(self.table)
        if self.table.exists() and not self.table.holds_rows():
            self.load(bars.limit(0))
        self._refuse_other_layouts()
        table = self.table
        table.add_columns(bars)
        feed_partitions = [
            p for p in table.partitions() if p.startswith(f"feed={feed.source}/")
        ]
        replace_atomically(
            table, feed_partitions, self.partitioned(_enforce_source(feed, bars))
        )

    def add_delivery(
        self, delivery_id: str, bars: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Merge new bars from ``make_mergeable_bars`` into the table, exactly once per delivery.

        Passing the affected ``partitions`` avoids an extra scan of ``bars``.
        """

        def combine(existing: DataFrame, updates: DataFrame) -> DataFrame:
            bar_dfs = (df.drop(*_PARTITION_COLUMNS) for df in (existing, updates))
            return self.partitioned(combine_bars(*bar_dfs))

        self.table.add_columns(bars)
        merge(self.table, self.partitioned(bars), combine, delivery_id, partitions)

    def partitioned(self, bars: DataFrame) -> DataFrame:
        """Add the table's partition columns. Null and unknown sources share the feed ``other``."""
        feed = when(col("source").isin(*SOURCES), col("source")).otherwise("other")
        values = feed, utc_date("window_start"), utc_hour("window_start")
        return bars.withColumns(dict(zip(self.table.partition_by, values)))

    def _refuse_other_layouts(self) -> None:
        for name in self.table.entries():
            if not name.startswith("feed="):
                raise ValueError(
                    f"{self.table.path} holds {name}, so it is not a Silver table"
                )


def _enforce_source(feed: Feed, bars: DataFrame) -> DataFrame:
    error = raise_error(f"only bars of source {feed.source} can replace that source")
    validated_source = when(col("source") == feed.source, col("source")).otherwise(
        error
    )
    return bars.withColumn("source", validated_source)
