"""The Gold star schema: a staging view of the bars, asset and time dimensions, and a price fact.

Published names are in Portuguese: ativo (asset), tempo (time), classe (class), data (date),
hora (hour), minuto (minute) and dia_semana (weekday).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    DAY,
    period_index,
    utc_date,
    utc_hour,
    utc_minute,
    utc_weekday,
)
from tickloom.functions.columns import all_not_null
from tickloom.functions.keys import asset_key, bar_key, minute_key
from tickloom.functions.market import (
    CRYPTO_SUFFIX,
    JUMP_THRESHOLD_PCT,
    asset_class,
    range_pct,
)
from tickloom.operators.bars import MEASURES
from tickloom.operators.dedupe import first_per_key
from tickloom.operators.joins import broadcast_if_small
from tickloom.session import checkpoint_df

STAGING = "stg_price_ticks"
ASSETS = "dim_ativo"
MINUTES = "dim_tempo"
FACT = "fct_price_ticks"

FACT_KEYS = ("price_tick_id", "ativo_id", "tempo_id")
FACT_COLUMNS = (*FACT_KEYS, *MEASURES, "price_range_pct")
ASSET_MINUTE_KEY = ("symbol", "window_start")


def build_staging_ticks(bars: DataFrame) -> DataFrame:
    """Build one staging row per bar, keyed by symbol and minute. The key excludes the source."""
    surrogate_key = bar_key(col("symbol"), col("window_start")).alias("price_tick_id")
    return bars.select(surrogate_key, "symbol", "window_start", "window_end", *MEASURES)


def build_asset_dimension(
    bars: DataFrame, crypto_suffix: str = CRYPTO_SUFFIX
) -> DataFrame:
    """Build one row per symbol, including null, with its surrogate key and asset class."""
    symbol = col("symbol")
    assets = bars.select(symbol).distinct()
    return assets.select(
        asset_key(symbol).alias("ativo_id"),
        symbol,
        asset_class(symbol, crypto_suffix).alias("classe_ativo"),
    )


def build_time_dimension(bars: DataFrame) -> DataFrame:
    """Build one row per observed minute, including null, with its key and UTC calendar fields."""
    start = col("window_start")
    minutes = bars.select(start).distinct()
    return minutes.select(
        minute_key(start).alias("tempo_id"),
        start,
        utc_date(start).alias("data"),
        utc_hour(start).alias("hora"),
        utc_minute(start).alias("minuto"),
        utc_weekday(start).alias("dia_semana"),
    )


def build_price_fact(bars: DataFrame) -> DataFrame:
    """Build one fact row per bar, with the ``FACT_COLUMNS``, ``source`` and ``bar_date``.

    Dimension keys are hashes of the bar's own columns, so they are computed directly instead of
    looked up with a join, which avoids a shuffle.
    """
    symbol = col("symbol")
    start = col("window_start")
    return bars.select(
        bar_key(symbol, start).alias("price_tick_id"),
        when(symbol.isNotNull(), asset_key(symbol)).alias("ativo_id"),
        when(start.isNotNull(), minute_key(start)).alias("tempo_id"),
        *MEASURES,
        range_pct().alias("price_range_pct"),
        "source",
        utc_date(start).alias("bar_date"),
    )


def fullest_facts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keep the fact with the most ticks per asset and minute, breaking ties by lowest values."""
    # Bitwise NOT reverses integer order and, unlike negation, cannot overflow.
    candidates = stored.unionByName(new).withColumn(
        "shortfall", bitwise_not("tick_count")
    )
    order_cols = ["shortfall", "source", *MEASURES]
    return first_per_key(candidates, ["price_tick_id"], order_cols).drop("shortfall")


@dataclass(frozen=True)
class Star:
    """The fact table and its two dimensions, either stored or derived on the fly."""

    fact: DataFrame
    assets: DataFrame
    minutes: DataFrame

    @classmethod
    def of(cls, bars: DataFrame) -> "Star":
        return cls(
            build_price_fact(bars),
            build_asset_dimension(bars),
            build_time_dimension(bars),
        )

    def for_joins(self) -> "Star":
        """Return a copy with checkpointed dimensions, broadcasting the time dimension if small.

        Spark cannot estimate a derived dimension's size and would otherwise shuffle the fact table.
        """
        minutes = broadcast_if_small(checkpoint_df(self.minutes))
        return Star(self.fact, checkpoint_df(self.assets), minutes)

    def within(self, intervals: DataFrame, start: Column, end: Column) -> "Star":
        """Return a copy with the fact table filtered to the dates that ``intervals`` overlap.

        The filter enables partition pruning. Building it collects a row per date to the driver.
        """
        first_day, last_day = (period_index(bound, DAY) for bound in (start, end))
        day_ranges = []
        for low, high in sorted(
            intervals.groupBy(first_day).agg(F.max(last_day)).dropna().collect()
        ):
            if day_ranges and low <= day_ranges[-1][1] + 1:
                day_ranges[-1][1] = max(high, day_ranges[-1][1])
            else:
                day_ranges.append([low, high])
        predicates = [
            f"unix_date(bar_date) BETWEEN {low} AND {high}" for low, high in day_ranges
        ]
        return Star(
            self.fact.filter(" OR ".join(predicates) or "false"),
            self.assets,
            self.minutes,
        )

    def timed_facts(self) -> DataFrame:
        """Inner-join the fact table to the time dimension to add ``window_start``."""
        return self.fact.join(
            self.minutes.select("tempo_id", "window_start"), "tempo_id"
        )

    def with_dimensions(self, facts: DataFrame | None = None) -> DataFrame:
        """Inner-join ``facts`` (default: the whole fact table) to the asset and time dimensions."""
        facts = self.fact if facts is None else facts
        assets = self.assets.filter(col("symbol").isNotNull())
        return facts.join(assets, "ativo_id").join(self.minutes, "tempo_id")

    def tables(self, staging: DataFrame) -> dict[str, DataFrame]:
        """Return the star schema's tables and staging view, keyed by published name."""
        return {
            STAGING: staging,
            ASSETS: self.assets,
            MINUTES: self.minutes,
            FACT: self.fact,
        }


def summarise_calendar_activity(
    bars: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Aggregate activity by asset class, weekday and hour, with subtotals and a grand total."""
    partial_aggs = (
        bars.filter(all_not_null(*ASSET_MINUTE_KEY))
        .groupBy(
            "symbol",
            utc_weekday("window_start").alias("dia_semana"),
            utc_hour("window_start").alias("hora"),
        )
        .agg(
            count("*").alias("bars"),
            F.sum("tick_count").alias("ticks"),
            F.sum(range_pct()).alias("range_sum"),
            count(range_pct()).alias("ranges"),
            count_if(range_pct() > threshold_pct).alias("anomalies"),
        )
        .withColumn("classe_ativo", asset_class(col("symbol")))
    )
    agg_exprs = [
        coalesce(F.sum("bars"), lit(0)).alias("bars"),
        count_distinct("symbol").alias("assets"),
        F.sum("ticks").alias("ticks"),
        try_divide(F.sum("range_sum"), F.sum("ranges")).alias("avg_range_pct"),
        coalesce(F.sum("anomalies"), lit(0)).alias("anomalies"),
    ]
    group_cols = ["classe_ativo", "dia_semana", "hora"]
    subtotals = partial_aggs.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(*agg_exprs)
    # Unlike a rollup, a global aggregate returns the grand total even when there are no bars.
    return subtotals.unionByName(partial_aggs.agg(*agg_exprs), allowMissingColumns=True)
