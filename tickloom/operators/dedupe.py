"""First-seen deduplication of at-least-once data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tickloom.feeds import QUOTES, TRADES
from tickloom.functions.columns import all_not_null
from tickloom.operators.records import unwrap_envelope

# Keep the earliest ingested duplicate, breaking ties by the lowest values.
TRADE_DEDUPE_ORDER = (
    "ingested_at",
    "trade_time_ms",
    "price",
    "quantity",
    "is_buyer_maker",
)
QUOTE_DEDUPE_ORDER = ("ingested_at", "volume", "previous_close", "change_percent")


def sort_key(order_by: Sequence[str], extra_columns: Sequence[str] = ()) -> Column:
    """Build a struct that sorts by ``order_by`` (ascending, nulls last), then ``extra_columns``."""
    sort_pairs = [
        (col(name).isNull().alias(f"no_{name}"), col(name)) for name in order_by
    ]
    return struct(*[field for pair in sort_pairs for field in pair], *extra_columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, nulls last, plus any per-key ``aggregates``.

    Null keys are grouped like any other value. Partial aggregation reduces a hot key to one row
    per task before the shuffle. Streaming DataFrames are also supported.
    """
    extra_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    # The aggregation sorts by key, which is much faster with a numeric id first than a string.
    group_keys = sorted(keys, key=lambda key: dict(df.dtypes)[key] == "string")
    first_rows = df.groupBy(*group_keys).agg(
        F.min(sort_key(order_by, extra_columns)).alias("_first"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [
        name if name in keys else col("_first")[name].alias(name) for name in df.columns
    ]
    return first_rows.select(*columns, *aggregates)


def dedupe_trades(records: DataFrame) -> DataFrame:
    """Unwrap trades and keep the first-seen record per key. Records with a null key are all kept."""
    trades = unwrap_envelope(records).drop("source")
    has_key = all_not_null(*TRADES.key)
    deduplicated = first_per_key(trades.filter(has_key), TRADES.key, TRADE_DEDUPE_ORDER)
    return deduplicated.unionByName(trades.filter(~has_key))


def dedupe_quotes(records: DataFrame, key: Sequence[str] = QUOTES.key) -> DataFrame:
    """Unwrap quotes and keep the first-seen record per key, with the record count in ``copies``.

    The default key drops a price that recurs within a trading day; add ``volume`` to keep it.
    """
    quotes = unwrap_envelope(records).drop("source")
    return first_per_key(quotes, key, QUOTE_DEDUPE_ORDER, copies=count("*"))
