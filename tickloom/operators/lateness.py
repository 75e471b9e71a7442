"""Estimates of the late data a streaming Silver layer would drop at different watermark delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.clock import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
)
from tickloom.functions.market import JUMP_THRESHOLD_PCT, change_pct
from tickloom.operators.joins import lookup_join
from tickloom.operators.sequences import with_preceding_aggregates
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.operators.ticks import with_window_start
from tickloom.session import checkpoint_df

DELAY_MINUTES = (0, 1, 5, 15, 60, 360, 1440, 2880)


def estimate_watermark_loss(
    ticks: DataFrame,
    delays: Sequence[int] = DELAY_MINUTES,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Count the ticks, bars and price jumps that would be lost at each watermark delay in minutes.

    A tick is dropped if a trade ingested strictly earlier has an event time at or after the end of
    the tick's bar plus the delay. ``ticks`` must include the ``ingested_at`` column. All delays
    share one aggregation.
    """
    ticks = with_window_start(ticks).filter(col("ingested_at").isNotNull())
    arrivals = ticks.groupBy("ingested_at").agg(F.max("event_time").alias("clock"))
    blocks = [period_index("ingested_at", period) for period in (MINUTE, DAY)]
    max_event_times = with_preceding_aggregates(
        arrivals, [], ["ingested_at"], blocks, clock=(F.max, col("clock"))
    )
    enriched_ticks = lookup_join(ticks, checkpoint_df(max_event_times), ["ingested_at"])

    def summarize_bar(is_retained: Column) -> Column:
        price = when(is_retained, col("price"))
        is_jump = (change_pct(F.min(price), F.max(price)) > threshold_pct).eqNullSafe(
            True
        )
        return struct(count_if(is_retained).alias("ticks"), is_jump.alias("jump"))

    def summarize_loss(index: int, delay: int) -> Column:
        baseline = col("whole")
        retained = col("left")[index]
        return struct(
            lit(delay).alias("delay_minutes"),
            zeroifnull(F.sum(baseline["ticks"])).alias("ticks"),
            zeroifnull(F.sum(baseline["ticks"] - retained["ticks"])).alias(
                "dropped_ticks"
            ),
            count("*").alias("bars"),
            count_if(retained["ticks"].between(1, baseline["ticks"] - 1)).alias(
                "changed_bars"
            ),
            count_if(retained["ticks"] == 0).alias("lost_bars"),
            count_if(baseline["jump"]).alias("jumps"),
            count_if(baseline["jump"] & ~retained["jump"]).alias("missed_jumps"),
        )

    age = micros_between("window_start", "clock")
    retained_stats = [
        summarize_bar(age.isNull() | (age < to_micros((delay + 1) * MINUTE)))
        for delay in delays
    ]
    bars = enriched_ticks.groupBy(*ASSET_MINUTE_KEY).agg(
        summarize_bar(lit(True)).alias("whole"), array(*retained_stats).alias("left")
    )
    losses = array(
        *[summarize_loss(index, delay) for index, delay in enumerate(delays)]
    )
    return bars.agg(losses.alias("costs")).select(inline("costs"))
