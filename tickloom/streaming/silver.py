"""Incremental updates to Silver as new Bronze files arrive."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.feeds import FEEDS
from tickloom.operators.bars import make_mergeable_bars
from tickloom.operators.ticks import to_ticks
from tickloom.plans.follower import tail_hourly_files
from tickloom.session import cached
from tickloom.sources.bronze import Bronze
from tickloom.sources.silver import Silver
from tickloom.streaming.runtime import StreamRun


def start_silver_updates(
    spark: SparkSession, bronze_root: str, location: str, run: StreamRun
) -> StreamingQuery:
    """Merge new Bronze data from both sources into the Silver table at ``location``.

    New loads are read as a file stream. Listeners append to their hourly files in place, which a
    file stream cannot detect, so a heartbeat stream forces a batch on every trigger and each batch
    also tails those files. The stored bars are the only state. There is no watermark, so late ticks
    are never dropped.
    """
    bronze = Bronze(spark, bronze_root)
    silver = Silver(spark, location)
    silver.keep_by_hour()
    streams = [
        to_ticks(bronze.stream(feed, run.max_batch_bytes), feed) for feed in FEEDS
    ]
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .select()
    )

    def upsert(batch: DataFrame, load_id: str) -> None:
        with cached(make_mergeable_bars(batch)) as bars:
            if bars.count():
                silver.add_delivery(load_id, bars)
        tail_hourly_files(spark, bronze_root, location, keep_lines=False)

    ticks = reduce(DataFrame.unionByName, streams)
    return run.start_loads(
        ticks.unionByName(heartbeat, allowMissingColumns=True), upsert
    )
