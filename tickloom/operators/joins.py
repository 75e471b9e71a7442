"""Skew-resistant joins: size-checked broadcasts with a fallback to salted shuffle joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
)

from tickloom.session import checkpoint_df

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Target number of rows per task for a single key in a shuffle join.
ROWS_PER_TASK = 2_000_000

# With known counts, hot keys are split into parts of a quarter of the average partition size,
# subject to a minimum number of rows per part.
_PARTS_PER_PARTITION = 4
_LEAST_PART = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is at most ``MAX_BROADCAST_BYTES`` when serialized as JSON.

    This triggers a Spark job, so pass a DataFrame that is stored, cached or checkpointed.
    """
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the size limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with an inner, left, semi or anti join.

    ``table`` is broadcast if it fits. Otherwise the hot keys of ``df`` are salted and the matching
    ``table`` rows are replicated for each salt. Adaptive query execution alone is not enough, as it
    does not split a skewed join when a downstream operator could reuse its partitioning.
    """
    keys = list(keys)
    if fits_broadcast(table):
        return df.join(broadcast(table), keys, how)
    num_salts = ceil(count("*") / ROWS_PER_TASK).cast("int").alias("_salts")
    hot_keys = broadcast_if_small(
        checkpoint_df(df.groupBy(keys).agg(num_salts).filter("_salts > 1"))
    )
    # Unlike a random salt, the partition ID is stable across task retries.
    return _salted_join(df, table, keys, how, hot_keys, spark_partition_id())


def skew_join_with_counts(
    df: DataFrame, table: DataFrame, counts: DataFrame, salt_by: Column
) -> DataFrame:
    """Inner join ``df`` to ``table``, salting hot keys and evaluating each side only once.

    ``counts`` holds the join keys and their row ``count`` in ``df``. It is read twice, so it should
    be cheap to compute, and it affects only partition balance, never the result. Salts are derived
    from the integer expression ``salt_by``. Fewer than four keys per shuffle partition can be hot,
    so the hot key broadcast is bounded regardless of data size.
    """
    keys = counts.drop("count").columns
    num_parts = _PARTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_part = max(
        _LEAST_PART, (counts.select(F.sum("count")).first()[0] or 0) / num_parts
    )
    num_salts = ceil(col("count") / rows_per_part).cast("int").alias("_salts")
    hot_keys = checkpoint_df(
        counts.select(*keys, num_salts).filter("_salts > 1").repartition(1)
    )
    return _salted_join(df, table, keys, "inner", broadcast(hot_keys), salt_by)


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
    salt_by: Column,
) -> DataFrame:
    """Join with each hot key split across ``_salts`` salts, replicating ``table`` rows per salt."""
    num_salts = coalesce("_salts", lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(salt_by, num_salts).cast("int")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated = table.join(hot_keys, keys, "left").withColumn("_salt", all_salts)
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no matching key in ``other``, treating nulls as equal."""
    conditions = [col(f"kept.{key}").eqNullSafe(col(f"other.{key}")) for key in keys]
    return df.alias("kept").join(other.alias("other"), conditions, "left_anti")
