"""A table of the latest quote per symbol, updated from the stream of poll responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.columns import all_not_null
from tickloom.functions.text import to_number
from tickloom.operators.parsing import RESPONSE_ORDER, parse_quotes
from tickloom.sources.merge import merge
from tickloom.sources.table import ParquetTable
from tickloom.streaming.runtime import StreamRun

_NUM_SHARDS = 16
_FIELDS = (*RESPONSE_ORDER, "price", "volume", "latest_trading_day")
_SCHEMA = (
    "symbol string, response_id bigint, polled_at timestamp, price double, volume double, "
    "latest_trading_day string, shard int"
)


def read_latest_quotes(spark: SparkSession, location: str) -> DataFrame:
    return _latest_quotes_table(spark, location).read().drop("shard")


def start_latest_quotes(
    responses: DataFrame, location: str, run: StreamRun
) -> StreamingQuery:
    """Upsert each symbol's latest quote with a non-null price into ``latest_quotes``.

    Quotes may arrive out of order.
    """
    table = _latest_quotes_table(responses.sparkSession, location)

    def upsert(batch: DataFrame, _: str) -> None:
        merge(
            table,
            _get_latest_quotes(batch),
            lambda stored, new: _get_latest_quotes(stored.unionByName(new)),
        )

    numeric_columns = {name: to_number(col(name)) for name in ("price", "volume")}
    quotes = parse_quotes(responses).withColumns(numeric_columns)
    valid_quotes = quotes.filter(all_not_null("symbol", "price")).select(
        "symbol", *_FIELDS
    )
    return run.start_loads(valid_quotes, upsert)


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    latest = quotes.groupBy("symbol").agg(F.max(struct(*_FIELDS)).alias("quote"))
    shard = pmod(F.hash("symbol"), lit(_NUM_SHARDS))
    return latest.select("symbol", "quote.*", shard.alias("shard"))


def _latest_quotes_table(spark: SparkSession, location: str) -> ParquetTable:
    return ParquetTable(spark, location, "latest_quotes", _SCHEMA, ["shard"])
