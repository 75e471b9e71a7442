"""Aggregates that combine per-group counts, means and standard deviations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)


def pooled_mean(count: Column, mean: Column) -> Column:
    """Return the count-weighted mean across groups, or null if there are no values."""
    return try_divide(F.sum(count * mean), F.sum(count))


def pooled_stddev(count: Column, mean: Column, stddev: Column) -> Column:
    """Return the sample standard deviation of the combined groups; null for fewer than two values.

    The between-group sum of squares is derived from two covariances, which Spark accumulates
    around running means. Summing raw squares instead would cause catastrophic cancellation for
    near-constant prices.
    """
    ss_within = F.sum((count - 1) * F.pow(coalesce(stddev, lit(0.0)), 2))
    ss_between = F.count(mean) * (
        covar_pop(count * mean, mean)
        - pooled_mean(count, mean) * covar_pop(count, mean)
    )
    ss_total = ss_within + greatest(ss_between, lit(0.0))
    return when(F.sum(count) > 1, sqrt(ss_total / (F.sum(count) - 1)))
