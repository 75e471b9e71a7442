"""Schemas and configuration for the trade and quote feeds."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """Per-feed configuration used by the shared Bronze and Silver code.

    Attributes:
        source: The feed's name in records, directories and watchlists.
        payload: Names and SQL types of the payload fields in Bronze.
        key: The payload fields that form the deduplication key.
        time_field: The payload field with the event time in epoch milliseconds. If None, the
            ingestion time is used instead.
        quantity_field: The payload field with the traded quantity.
        running_volume: Whether the quantity is a cumulative daily total, which must not be summed.
        default_symbols: The watchlist used when none is configured.
    """

    source: str
    payload: Mapping[str, str]
    key: tuple[str, ...]
    time_field: str | None
    quantity_field: str
    running_volume: bool
    default_symbols: str

    @property
    def payload_schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.payload.items()
        )

    @property
    def record_schema(self) -> str:
        return (
            f"ingested_at string, source string, payload struct<{self.payload_schema}>"
        )


TRADES = Feed(
    source="binance",
    payload={
        "symbol": "string",
        "trade_id": "bigint",
        "price": "string",
        "quantity": "string",
        "trade_time_ms": "bigint",
        "is_buyer_maker": "boolean",
    },
    key=("symbol", "trade_id"),
    time_field="trade_time_ms",
    quantity_field="quantity",
    running_volume=False,
    default_symbols="btcusdt,ethusdt,solusdt",
)

QUOTES = Feed(
    source="alphavantage",
    payload={
        "symbol": "string",
        "price": "string",
        "volume": "string",
        "latest_trading_day": "string",
        "previous_close": "string",
        "change_percent": "string",
    },
    key=("symbol", "latest_trading_day", "price"),
    time_field=None,
    quantity_field="volume",
    running_volume=True,
    default_symbols="IBM,AAPL,MSFT",
)

FEEDS = (TRADES, QUOTES)
SOURCES = tuple(feed.source for feed in FEEDS)


def get_feed(source: str) -> Feed:
    """Return the feed named ``source``, or raise ``ValueError`` if it is unknown."""
    for feed in FEEDS:
        if feed.source == source:
            return feed
    raise ValueError(f"unknown source {source!r}; expected one of {', '.join(SOURCES)}")
