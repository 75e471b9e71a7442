"""Stream deduplication with unbounded or time-bounded key retention."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import TRADES
from tickloom.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    add_interval,
)
from tickloom.functions.columns import all_not_null
from tickloom.operators.dedupe import first_per_key
from tickloom.operators.parsing import MESSAGE_ORDER, parse_trades
from tickloom.session import cached
from tickloom.sources.table import ParquetTable
from tickloom.streaming.runtime import StreamRun

_SLOT_DURATION = 20 * MINUTE


def with_new_key_markers(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a marker row for each key not seen in an earlier micro-batch. Requires update mode.

    Only keys are kept in state, not full rows. Unlike ``dropDuplicates``, an aggregation avoids
    shuffling every duplicate of a hot key to one task. It emits a key in every batch that contains
    it, and the key is new if its minimum and maximum batch timestamps are equal.
    """
    timestamped = stream.select(*keys, current_timestamp().alias("_batch"))
    markers = timestamped.groupBy(*keys).agg(
        (F.min("_batch") == F.max("_batch")).alias("_marker")
    )
    data_rows = stream.withColumn("_marker", lit(False))
    return data_rows.unionByName(markers.filter("_marker"), allowMissingColumns=True)


def deduplicate_batch(
    batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` per new key in a :func:`with_new_key_markers` batch."""
    deduped = first_per_key(batch, keys, ["_marker", *order], _is_new=F.max("_marker"))
    return deduped.filter("_is_new").drop("_marker", "_is_new")


def unique_records_table(spark: SparkSession, location: str) -> ParquetTable:
    schema = f"{TRADES.record_schema}, load_id string"
    return ParquetTable(spark, location, "unique_records", schema, ["load_id"])


def start_record_dedupe(
    records: DataFrame, location: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate Bronze trades into ``unique_records``, keeping all records with a null key."""
    table = unique_records_table(records.sparkSession, location)
    has_key = all_not_null(*[f"payload.{name}" for name in TRADES.key])
    trades = records.filter(has_key).withColumns(
        {key: col("payload")[key] for key in TRADES.key}
    )
    marked = with_new_key_markers(trades, TRADES.key)

    def write_batch(batch: DataFrame, load_id: str) -> None:
        with cached(batch):
            key_is_null = col("trade_id").isNull()
            deduped = deduplicate_batch(
                batch.filter(~key_is_null), TRADES.key, ["ingested_at"]
            )
            retained = deduped.unionByName(batch.filter(key_is_null).drop("_marker"))
            output = retained.select(*records.columns, lit(load_id).alias("load_id"))
            table.replace_partitions(output, clustered=True)

    combined = marked.unionByName(records.filter(~has_key), allowMissingColumns=True)
    return run.start_loads(combined, write_batch)


def recent_trades_table(spark: SparkSession, location: str) -> ParquetTable:
    schema = f"message_id bigint, received_at timestamp, {TRADES.payload_schema}, slot bigint"
    return ParquetTable(spark, location, "deduplicated_trades", schema, ["slot"])


def start_bounded_dedupe(
    messages: DataFrame, location: str, run: StreamRun, memory: timedelta = 10 * MINUTE
) -> StreamingQuery:
    """Write trades to ``deduplicated_trades``, dropping duplicates received within ``memory``.

    The output table serves as the deduplication state. It is partitioned by arrival time, and each
    batch reads only the partitions within ``memory`` of its rows, so older keys expire. Unlike a
    watermark, this never drops an unseen out-of-order trade. Replaying a batch is idempotent
    because its trades are already in the table.
    """
    table = recent_trades_table(messages.sparkSession, location)
    bounds = (
        period_index(add_interval("received_at", delta), _SLOT_DURATION)
        for delta in (-memory, memory)
    )
    lookup_slots = explode(sequence(*bounds)).alias("slot")
    join_on = [col(f"new.{key}") == col(f"old.{key}") for key in TRADES.key]
    join_on.append(
        F.abs(micros_between("old.received_at", "new.received_at")) < to_micros(memory)
    )

    def write_batch(batch: DataFrame, _: str) -> None:
        with cached(first_per_key(batch, TRADES.key, MESSAGE_ORDER)) as deduped:
            recent = table.read(table.partitions_of(deduped.select(lookup_slots)))
            new_trades = deduped.alias("new").join(recent.alias("old"), join_on, "anti")
            table.append(
                new_trades.withColumn(
                    "slot", period_index("received_at", _SLOT_DURATION)
                )
            )

    return run.start_loads(
        parse_trades(messages).select(*MESSAGE_ORDER, *TRADES.payload), write_batch
    )
