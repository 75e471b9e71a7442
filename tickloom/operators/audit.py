"""Queries on the audit table, which holds one row per run and data quality check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tickloom.functions.clock import HOUR, period_index
from tickloom.operators.checks import CHECK_KEY
from tickloom.operators.sequences import with_preceding_aggregates

RUN_ORDER = ("run_at", "run_id")


def failed_checks(audit: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return the checks that failed in ``run_id``, defaulting to each dataset's latest run.

    The latest run is used even if it aborted early or had no failures.
    """
    columns = ["dataset", "run_id", "run_at", *CHECK_KEY, "severity", "failures"]
    failed_df = audit.filter(col("failures") > 0).select(columns).distinct()
    if run_id is not None:
        return failed_df.filter(col("run_id") == run_id)
    latest_runs = audit.groupBy("dataset").agg(
        F.max(struct(*RUN_ORDER))["run_id"].alias("run_id")
    )
    return failed_df.join(latest_runs, ["dataset", "run_id"], "semi")


def find_failure_streaks(audit: DataFrame) -> DataFrame:
    """Return each check's streaks of consecutive failed runs, with their recovery times.

    Runs in which the check is missing or could not execute neither extend nor end a streak.
    """
    partition_keys = ["dataset", *CHECK_KEY]
    is_failure = col("failures") > 0
    run_key = struct(*RUN_ORDER)
    outcomes = audit.filter(col("failures").isNotNull()).select(
        *partition_keys, *RUN_ORDER, "failures"
    )
    outcomes = with_preceding_aggregates(
        outcomes.distinct(),
        partition_keys,
        RUN_ORDER,
        [period_index("run_at", HOUR)],
        last_pass=(F.max, when(~is_failure, run_key)),
    )
    # A streak and the passing run that ends it share the same last_pass, so they group together.
    streaks = outcomes.groupBy(*partition_keys, "last_pass").agg(
        F.min(run_key)["run_id"].alias("first_run_id"),
        F.min("run_at").alias("started_at"),
        F.max(when(is_failure, col("run_at"))).alias("last_failed_at"),
        count_if(is_failure).alias("runs"),
        F.max("failures").alias("peak_failures"),
        F.max(when(~is_failure, col("run_at"))).alias("recovered_at"),
    )
    return streaks.filter(col("runs") > 0).drop("last_pass")


def summarise_check_history(audit: DataFrame) -> DataFrame:
    """Return the run count, failed run count and last failure time for each check."""
    is_failure = col("failures") > 0
    return (
        audit.distinct()
        .groupBy(*CHECK_KEY)
        .agg(
            count("failures").alias("past_runs"),
            count_if(is_failure).alias("past_failures"),
            F.max(when(is_failure, col("run_at"))).alias("last_failed_at"),
        )
    )
