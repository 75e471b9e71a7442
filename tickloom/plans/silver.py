"""Silver batch jobs: full rebuilds per source and incremental daily loads."""

import json
from datetime import timedelta
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, lit

from tickloom.feeds import Feed, get_feed
from tickloom.functions.clock import MINUTE
from tickloom.operators.bars import make_bars, make_mergeable_bars, merge_partial_bars
from tickloom.operators.ticks import to_ticks
from tickloom.session import new_scratch_dir
from tickloom.sources import files
from tickloom.sources.bronze import Bronze
from tickloom.sources.merge import finish_interrupted_merge, is_applied
from tickloom.sources.silver import Silver
from tickloom.sources.table import ParquetTable

# Batch label for records without a parseable ingest time; it sorts after every date.
_UNDATED = "undated"


def bronze_to_silver(
    spark: SparkSession,
    source: str,
    bronze_root: str,
    location: str,
    length: timedelta = MINUTE,
) -> Silver:
    """Rebuild one source's bars from all its Bronze files and overwrite them in Silver.

    A source with no files has its bars deleted, so a missing ``bronze_root`` raises
    ``FileNotFoundError`` instead of being treated as empty.
    """
    feed = get_feed(source)
    if not files.exists(spark, bronze_root):
        raise FileNotFoundError(f"there is no Bronze at {bronze_root}")
    ticks = to_ticks(Bronze(spark, bronze_root).read(feed), feed)
    silver = Silver(spark, location)
    silver.replace_source(feed, make_bars(ticks, length))
    return silver


def merge_daily_batches(records: DataFrame, source: str, location: str) -> Silver:
    """Merge new ``records`` into Silver, one ingest date at a time, oldest first.

    Records are tracked by unit: ingest date, ingest hour and ``load_id`` if present. Each unit is
    applied once, so a date can be resubmitted with more hours or loads. A unit that changed after
    being applied raises ``ValueError``; use ``tail_hourly_files`` for files that are still growing.
    A late-arriving trade updates the earlier bar it belongs to. The input is scanned once.
    """
    silver = Silver(records.sparkSession, location)
    finish_interrupted_merge(silver.table)
    staging = _write_daily_partial_bars(records, get_feed(source))
    silver.table.add_columns(staging.read([]).drop("day", "unit", "checksum"))
    # Safe to collect: one row per unit, which is a Bronze directory or file.
    units = (
        silver.partitioned(staging.read())
        .groupBy("day", "unit")
        .agg(
            F.sum("checksum").cast("string").alias("checksum"),
            collect_set(silver.table.partition_name()).alias("partitions"),
        )
    )
    for day, day_units in groupby(sorted(units.collect()), attrgetter("day")):
        batch_id, applied_checksums = _get_batch_state(silver, f"{source}-{day}")
        new_units = [
            row for row in day_units if applied_checksums.get(row.unit) != row.checksum
        ]
        if changed := [row.unit for row in new_units if row.unit in applied_checksums]:
            raise ValueError(
                f"the records of {day} in {changed} have changed since their delivery"
            )
        if new_units:
            checksums = {row.unit: row.checksum for row in new_units}
            partial_bars = staging.read([f"day={day}"]).filter(
                col("unit").isin(*checksums)
            )
            bars = merge_partial_bars(partial_bars).withColumn(
                "deliveries", lit(1).cast("bigint")
            )
            files.publish_text(
                silver.spark,
                _batch_manifest_path(silver, batch_id),
                json.dumps(checksums),
            )
            silver.add_delivery(
                batch_id, bars, sorted({p for row in new_units for p in row.partitions})
            )
    return silver


def _write_daily_partial_bars(records: DataFrame, feed: Feed) -> ParquetTable:
    """Stage mergeable bars per ``day`` and ``unit``, with a ``checksum`` of their ticks."""
    unit_cols = [name for name in ("ingest_hour", "load_id") if name in records.columns]
    day = coalesce(col("ingest_date").cast("string"), lit(_UNDATED))
    tagged = records.withColumns({"day": day, "unit": concat_ws("/", *unit_cols)})
    ticks = to_ticks(
        tagged.withColumn("hash", F.hash("payload")), feed, "day", "unit", "hash"
    )
    bars = make_mergeable_bars(
        ticks, by=["day", "unit"], checksum=F.sum("hash").cast("decimal(28, 0)")
    )
    spark = records.sparkSession
    schema = bars.schema.toNullable().toDDL()
    table = ParquetTable(
        spark, new_scratch_dir(spark, "deliveries"), "bars", schema, ["day"]
    )
    table.append(bars)
    return table


def _get_batch_state(silver: Silver, source_day: str) -> tuple[str, dict[str, str]]:
    """Return the next batch ID for a source and day, and the checksums of its applied units."""
    applied_checksums, batch_no = {}, 0
    while files.exists(
        silver.spark,
        manifest_path := _batch_manifest_path(
            silver, batch_id := f"{batch_no}-{source_day}"
        ),
    ):
        if is_applied(silver.table, batch_id):
            applied_checksums |= json.loads(
                files.read_text(silver.spark, manifest_path)
            )
        batch_no += 1
    return batch_id, applied_checksums


def _batch_manifest_path(silver: Silver, batch_id: str) -> str:
    return f"{silver.by_day.path}/_deliveries/{batch_id}.json"
