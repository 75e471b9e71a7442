"""Sync the Silver table to its warehouse replica."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, when, xxhash64

from tickloom.operators.bars import BAR_KEY
from tickloom.session import checkpoint_df
from tickloom.sources.merge import finish_interrupted_merge
from tickloom.sources.silver import Silver
from tickloom.sources.table import ParquetTable


def sync_warehouse(
    spark: SparkSession, silver_location: str, warehouse_location: str
) -> DataFrame:
    """Sync the warehouse replica with Silver, verify it and return the action per bar.

    Checksums identify mismatched partitions without shuffling any bars. Inserts, updates and
    deletes are applied by rewriting only those partitions, so the cost depends mostly on how much
    changed. An interrupted sync is completed by the next one.
    """
    silver = Silver(spark, silver_location)
    source = silver.by_day
    target = Silver(spark, warehouse_location).by_day
    if not source.exists():
        raise FileNotFoundError(f"there is no Silver table at {source.path}")
    finish_interrupted_merge(silver.table)
    target.add_columns(source.read())

    mismatched = _find_mismatched_partitions(source, target)
    partitions = sorted(mismatched)
    replaced_counts = checkpoint_df(target.read(partitions).groupBy(*BAR_KEY).count())
    if partitions:
        deleted = [
            name for name, source_count in mismatched.items() if not source_count
        ]
        target.replace_partitions(source.read(partitions), deleted, clustered=True)
        if remaining := _find_mismatched_partitions(source, target, partitions):
            raise RuntimeError(
                f"{target.path} still differs from Silver in {sorted(remaining)}"
            )

    synced = target.read().withColumn(
        "was_kept", ~target.partition_name().isin(partitions)
    )
    return _classify_sync_actions(replaced_counts, synced)


def _find_mismatched_partitions(
    source: ParquetTable, target: ParquetTable, partitions: Sequence[str] | None = None
) -> dict[str, int]:
    """Map each partition that differs between the tables to its row count in ``source``."""
    combined = (
        source.read(partitions)
        .withColumn("sign", lit(1))
        .unionByName(
            target.read(partitions).withColumn("sign", lit(-1)),
            allowMissingColumns=True,
        )
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = [F.col(name) for name in combined.columns if name != "sign"]
    checksum = xxhash64(*columns, *[col.isNull() for col in columns]).cast(
        "decimal(20, 0)"
    )
    comparison = combined.groupBy(*source.partition_by).agg(
        count_if(F.col("sign") > 0).alias("wanted_rows"),
        ((F.sum("sign") != 0) | (F.sum(F.col("sign") * checksum) != 0)).alias(
            "differs"
        ),
    )
    return dict(
        comparison.filter("differs")
        .select(source.partition_name(), "wanted_rows")
        .collect()
    )


def _classify_sync_actions(replaced_counts: DataFrame, synced: DataFrame) -> DataFrame:
    """Return the sync action, before and after row counts, and values per null-safe bar key."""
    old = replaced_counts.select(
        *BAR_KEY, F.col("count").alias("before"), lit(0).alias("after")
    )
    new = synced.select(
        *BAR_KEY,
        F.col("was_kept").cast("bigint").alias("before"),
        lit(1).alias("after"),
        "avg_price",
        "tick_count",
    )
    before, after = F.sum("before"), F.sum("after")
    action = when(before == 0, "insert").when(after == 0, "delete").otherwise("update")
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            action.alias("action"),
            before.alias("rows_before"),
            after.alias("rows_after"),
            F.max("avg_price").alias("avg_price"),
            F.max("tick_count").alias("tick_count"),
        )
    )
