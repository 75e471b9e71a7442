"""Market-data analytics on Spark: from raw trade and quote feeds to validated one-minute bars."""

__version__ = "0.1.0"
