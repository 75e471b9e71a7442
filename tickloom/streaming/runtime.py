"""Triggers, batch sizing and query startup for the streaming jobs."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.clock import MILLISECOND
from tickloom.session import default_settings

_ADAPTIVE = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Use RocksDB so state can exceed the heap. Changelog checkpointing saves only each batch's changes,
# and disabling row counts avoids a read before every write. No output depends on a watermark, so
# no-data micro-batches are unnecessary: the next batch with data can evict expired state.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# PySpark starts its Py4J callback server on first use, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers, windows and watermarks."""
    return f"{duration // MILLISECOND} milliseconds"


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and batch size settings for a streaming query.

    Attributes:
        checkpoint: The checkpoint directory the query resumes from. It must be on shared storage
            and unique to this query.
        interval: The processing-time trigger interval of a long-running query. If omitted, the
            query processes all available data and stops.
        max_batch_bytes: The micro-batch size limit, for jobs that read their own input files. If
            arrival order matters, the files must be in that order.
    """

    checkpoint: str
    interval: timedelta | None = None
    max_batch_bytes: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query. Session settings take precedence over the defaults set here."""
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_duration(self.interval))
        defaults = dict(_STATE_SETTINGS)
        if spark.sparkContext.master.startswith("local"):
            # State partitions are never coalesced, and the default 200 is too many for one machine.
            defaults[_SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
        with default_settings(spark, defaults):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def start_loads(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start an update-mode query that calls ``write_batch(batch, load_id)`` per micro-batch.

        The load ID is stable across retries of a batch and unique across checkpoints.
        """
        session_aqe = stream.sparkSession.conf.get(_ADAPTIVE)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            session = batch.sparkSession
            query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Stateful queries run with AQE disabled. The batch is already planned, so restore the
            # session's setting: the write needs AQE to size output files and split skewed keys.
            streaming_aqe = session.conf.get(_ADAPTIVE)
            session.conf.set(_ADAPTIVE, session_aqe)
            try:
                write_batch(batch, f"{query_id}-{batch_id}")
            finally:
                session.conf.set(_ADAPTIVE, streaming_aqe)

        with _CALLBACK_SETUP_LOCK:
            writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(stream.sparkSession, writer)
