"""Watchlists: the configured symbol lists used to filter each feed."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, explode, lit, lower, split, trim

from tickloom.feeds import FEEDS, Feed
from tickloom.operators.joins import broadcast_if_small


def build_watchlists(
    spark: SparkSession, symbols_by_source: Mapping[str, str] | None = None
) -> DataFrame:
    """Build watchlists from comma-separated symbols; omitted sources use their defaults."""
    symbols_by_source = {feed.source: feed.default_symbols for feed in FEEDS} | dict(
        symbols_by_source or {}
    )
    return spark.createDataFrame(
        pa.table(
            {
                "source": list(symbols_by_source),
                "symbols": list(symbols_by_source.values()),
            }
        )
    )


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Explode watchlists into rows of ``source`` and trimmed, lowercase, non-blank ``symbol``."""
    entries = watchlists.select(
        "source", explode(split("symbols", ",")).alias("symbol")
    )
    return entries.withColumn("symbol", lower(trim("symbol"))).filter(
        col("symbol") != ""
    )


def filter_watched(
    df: DataFrame, symbol: Column, watchlists: DataFrame, feed: Feed
) -> DataFrame:
    """Keep batch or streaming rows whose ``symbol`` is on one of the feed's watchlists."""
    entries = broadcast_if_small(_get_feed_entries(feed, watchlists))
    return df.join(entries, lower(symbol) == col("entry"), "semi")


def with_watched_flag(
    df: DataFrame, symbol: Column, watchlists: DataFrame, feed: Feed
) -> DataFrame:
    """Add a ``watched`` flag marking the rows that :func:`filter_watched` would keep."""
    entries = broadcast_if_small(_get_feed_entries(feed, watchlists).distinct())
    joined = df.join(entries, lower(symbol) == col("entry"), "left")
    return joined.withColumn("watched", col("entry").isNotNull()).drop("entry")


def _get_feed_entries(feed: Feed, watchlists: DataFrame) -> DataFrame:
    feed_entries = explode_watchlists(watchlists).filter(col("source") == feed.source)
    return feed_entries.select(col("symbol").alias("entry"))


def compute_watchlist_coverage(watchlists: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count records per source for every watched or observed symbol, in lowercase."""
    observed = ticks.groupBy("source", "symbol").agg(count("*").alias("records"))
    observed = observed.withColumns({"symbol": lower("symbol"), "watched": lit(False)})
    watched = explode_watchlists(watchlists)
    watched = watched.withColumns({"records": lit(0), "watched": lit(True)})
    return (
        observed.unionByName(watched)
        .groupBy("source", "symbol")
        .agg(bool_or("watched").alias("watched"), F.sum("records").alias("records"))
    )
