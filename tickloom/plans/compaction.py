"""Compact Bronze's small JSON files into typed daily partitions and reconcile line counts."""

from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.feeds import FEEDS
from tickloom.operators.bronze_audit import (
    PARTITION_COLUMNS,
    QUARANTINE_OUTCOMES,
    STORED,
    classify_lines,
    count_line_outcomes,
    with_partition_columns,
)
from tickloom.operators.records import RECORD_FIELDS, with_ingest_hour_from_path
from tickloom.session import cached, run_together
from tickloom.sources.table import ParquetTable

_QUARANTINE_SCHEMA = "file_path string, line string, reason string, copies bigint, source string, ingest_date date"
_LEDGER_SCHEMA = (
    "file_path string, source string, ingest_date date, total_lines bigint, blank_lines bigint, "
    "broken_lines bigint, misfiled_lines bigint, no_symbol_lines bigint, repeated_lines bigint, "
    "stored_lines bigint"
)


class CompactedBronze:
    """Compaction output: a typed table per source, a quarantine table and an audit ledger."""

    def __init__(self, spark: SparkSession, location: str):
        table = partial(ParquetTable, spark, location)
        self.records = {
            feed.source: table(
                f"records/{feed.source}",
                f"{feed.record_schema}, ingest_date date",
                ["ingest_date"],
            )
            for feed in FEEDS
        }
        self.quarantine = table("quarantine", _QUARANTINE_SCHEMA, PARTITION_COLUMNS)
        self.ledger = table("ledger", _LEDGER_SCHEMA, PARTITION_COLUMNS)

    def verify(self) -> None:
        """Raise if the line counts for any source and date do not match the ledger."""
        quarantined_count = sum(
            col(f"{outcome}_lines") for outcome in QUARANTINE_OUTCOMES
        )
        signed_counts = [
            self.ledger.read().select(
                *PARTITION_COLUMNS, -col("stored_lines"), -quarantined_count
            ),
            self.quarantine.read().select(*PARTITION_COLUMNS, lit(0), "copies"),
            *[
                table.read().select(lit(source), "ingest_date", lit(1), lit(0))
                for source, table in self.records.items()
            ],
        ]
        count_diffs = (
            reduce(DataFrame.union, signed_counts)
            .toDF(*PARTITION_COLUMNS, "stored", "quarantined")
            .groupBy(*PARTITION_COLUMNS)
            .agg(
                F.sum("stored").alias("stored"),
                F.sum("quarantined").alias("quarantined"),
            )
        )
        mismatch = count_diffs.filter("stored != 0 OR quarantined != 0").first()
        if mismatch:
            raise RuntimeError(
                f"compacted Bronze differs from its ledger by {mismatch.asDict()}"
            )


def compact_bronze(lines: DataFrame, location: str) -> CompactedBronze:
    """Compact full days of Bronze ``lines``; rerunning a day overwrites its partitions."""
    compacted = CompactedBronze(lines.sparkSession, location)
    outcome = col("outcome")
    with ExitStack() as cache_stack:
        classified = {
            feed.source: cache_stack.enter_context(cached(classify_lines(lines, feed)))
            for feed in FEEDS
        }
        outcomes = reduce(
            DataFrame.union,
            [
                rows.select("file_path", "line", outcome, "copies")
                for rows in classified.values()
            ],
        )
        quarantined = outcomes.filter(
            outcome.isin(*QUARANTINE_OUTCOMES)
        ).withColumnRenamed("outcome", "reason")
        writes = [
            partial(
                _overwrite_day_partitions,
                compacted.quarantine,
                with_partition_columns(quarantined),
                outcomes,
            )
        ]
        for source, rows in classified.items():
            valid_rows = with_ingest_hour_from_path(rows.filter(outcome == STORED))
            records = valid_rows.select(*RECORD_FIELDS, "ingest_date")
            writes.append(
                partial(
                    _overwrite_day_partitions, compacted.records[source], records, rows
                )
            )
        run_together(lines.sparkSession, writes)
        # Write the ledger last so it never lists a day whose lines have not been written.
        compacted.ledger.replace_partitions(count_line_outcomes(outcomes))
    compacted.verify()
    return compacted


def _overwrite_day_partitions(
    table: ParquetTable, rows: DataFrame, lines: DataFrame
) -> None:
    """Overwrite the partitions covered by ``lines`` with ``rows``, dropping any left empty."""
    stale_partitions = set(table.partitions())
    if stale_partitions:
        stale_partitions &= set(
            table.partitions_of(with_partition_columns(lines))
        ) - set(table.partitions_of(rows))
    table.replace_partitions(rows, sorted(stale_partitions))
