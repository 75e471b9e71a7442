"""Market constants and column expressions shared by all layers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tickloom.feeds import FEEDS

# A bar whose range is strictly above this percentage is a price anomaly.
JUMP_THRESHOLD_PCT = 10.0

# Symbols with this suffix are crypto pairs; all others are classified as equities.
CRYPTO_SUFFIX = "USDT"
CRYPTO_CLASS = "cripto"
EQUITY_CLASS = "acao"


def change_pct(old_value: Column, new_value: Column) -> Column:
    """Return the percent change from ``old_value`` to ``new_value``; null if ``old_value`` is 0.

    Keep the division before the multiplication: the order affects rounding right at a threshold.
    """
    return try_divide(new_value - old_value, old_value) * 100


def range_pct() -> Column:
    """Return the percent change from a row's ``min_price`` to its ``max_price``."""
    return change_pct(col("min_price"), col("max_price"))


def asset_class(symbol: Column, crypto_suffix: str = CRYPTO_SUFFIX) -> Column:
    return when(symbol.endswith(crypto_suffix), CRYPTO_CLASS).otherwise(EQUITY_CLASS)


def has_cumulative_volume() -> Column:
    """Return whether a row's ``source`` reports volume as a cumulative daily total."""
    cumulative_sources = [feed.source for feed in FEEDS if feed.running_volume]
    return col("source").isin(cumulative_sources).eqNullSafe(True)


def total_volume(volume: Column | str) -> Column:
    """Aggregate volume for one ``source``: the maximum if it is cumulative, otherwise the sum."""
    return when(has_cumulative_volume(), F.max(volume)).otherwise(F.sum(volume))
