"""Outlier-resistant price statistics using iterative sigma clipping."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from tickloom.functions.clock import HOUR
from tickloom.functions.moments import pooled_mean, pooled_stddev
from tickloom.operators.joins import lookup_join
from tickloom.operators.kernels import clip_groups
from tickloom.operators.ticks import with_window_start
from tickloom.session import checkpoint_df

# A group with more distinct prices than this is never collected into a single task.
LEVELS_PER_TASK = 100_000

_GROUP_KEY = ["symbol", "window_start"]
_RESULT_SCHEMA = (
    "symbol string, window_start timestamp, ticks bigint, kept_ticks bigint, rounds int, "
    "avg_price double, min_price double, max_price double"
)


def sigma_clip_prices(
    ticks: DataFrame,
    period: timedelta = HOUR,
    deviations: float = 3.0,
    max_rounds: int = 10,
    levels_per_task: int = LEVELS_PER_TASK,
) -> DataFrame:
    """Compute sigma-clipped price statistics per symbol and period.

    Prices more than ``deviations`` sample standard deviations from the mean are removed iteratively
    until no outliers remain or ``max_rounds`` is reached. Ticks are first counted per distinct
    price. Groups with at most ``levels_per_task`` prices are clipped within a single task, and
    larger groups are clipped across tasks.
    """
    if deviations < 1:
        raise ValueError(
            f"clipping at {deviations} deviations could remove every price"
        )
    priced = with_window_start(ticks, period).filter(col("price").isNotNull())
    levels = checkpoint_df(
        priced.groupBy(*_GROUP_KEY, "price").agg(count("*").alias("ticks"))
    )
    sizes = levels.groupBy(*_GROUP_KEY).count()
    large_groups = checkpoint_df(
        sizes.filter(col("count") > levels_per_task).select(*_GROUP_KEY)
    )
    if large_groups.isEmpty():
        return _clip_within_tasks(levels, deviations, max_rounds)
    small_df, large_df = (
        lookup_join(levels, large_groups, _GROUP_KEY, how) for how in ("anti", "semi")
    )
    return _clip_within_tasks(small_df, deviations, max_rounds).unionByName(
        _clip_across_tasks(large_df, deviations, max_rounds)
    )


def _clip_within_tasks(
    levels: DataFrame, deviations: float, max_rounds: int
) -> DataFrame:
    sorted_levels = sort_array(collect_list(struct("price", "ticks")))
    groups = levels.groupBy(*_GROUP_KEY).agg(
        F.sum("ticks").alias("ticks"), sorted_levels.alias("levels")
    )
    clip = partial(clip_groups, deviations=deviations, max_rounds=max_rounds)
    return groups.mapInArrow(clip, _RESULT_SCHEMA)


def _clip_across_tasks(
    levels: DataFrame, deviations: float, max_rounds: int
) -> DataFrame:
    price = col("price")
    ticks = col("ticks")
    is_retained = col("removed_in").isNull()
    levels = levels.withColumn("removed_in", lit(None).cast("int"))
    for iteration in range(1, max_rounds + 1):
        stddev = pooled_stddev(ticks, price, lit(0.0))
        thresholds = (
            levels.filter(is_retained)
            .groupBy(*_GROUP_KEY)
            .agg(
                pooled_mean(ticks, price).alias("mean"),
                when(count("*") > 1, deviations * stddev).alias("reach"),
            )
        )
        is_outlier = F.abs(price - col("mean")) > col("reach")
        levels = checkpoint_df(
            lookup_join(levels, checkpoint_df(thresholds), _GROUP_KEY, "left")
            .withColumn(
                "removed_in", coalesce("removed_in", when(is_outlier, iteration))
            )
            .drop("mean", "reach")
        )
        if levels.filter(col("removed_in") == iteration).isEmpty():
            break
    return levels.groupBy(*_GROUP_KEY).agg(
        F.sum(ticks).alias("ticks"),
        F.sum(when(is_retained, ticks).otherwise(0)).alias("kept_ticks"),
        coalesce(F.max("removed_in"), lit(0)).alias("rounds"),
        pooled_mean(when(is_retained, ticks), price).alias("avg_price"),
        F.min(when(is_retained, price)).alias("min_price"),
        F.max(when(is_retained, price)).alias("max_price"),
    )
