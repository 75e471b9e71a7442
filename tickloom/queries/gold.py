"""Queries for the Gold star schema, its quality checks and failure diagnosis."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tickloom.feeds import QUOTES
from tickloom.operators import audit, checks, diagnosis, star
from tickloom.operators.history import lookup_price_histories
from tickloom.operators.star import FACT_COLUMNS, Star
from tickloom.plans.gold import (
    SILVER_TABLE,
    build_gold,
    check_star,
    explain_run,
    merge_into_star,
    queue_notifications,
    report_anomalies,
)
from tickloom.session import new_scratch_dir
from tickloom.sources.gold import DEFAULT_DATASET, Gold
from tickloom.sources.inputs import read_bars, read_table


def stg_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one staging row per Silver bar, with a key derived from symbol and minute.

    The key excludes the source, so bars with the same symbol and minute share a key.
    """
    return star.build_staging_ticks(read_bars(spark, data_dir))


def dim_ativo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension: one row per symbol, with its key and asset class.

    Symbols ending in ``USDT`` are classified as crypto and all others as equities.
    """
    return star.build_asset_dimension(read_bars(spark, data_dir))


def dim_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per observed minute, with its key and calendar fields.

    Minutes without a bar are not filled in.
    """
    return star.build_time_dimension(read_bars(spark, data_dir))


def fct_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price fact table: one row per bar, with dimension keys and percentage range."""
    return star.build_price_fact(read_bars(spark, data_dir)).select(*FACT_COLUMNS)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema, then return its fact table.

    All three tables are fully overwritten, so rebuilds are idempotent.
    """
    return _build_scratch_gold(spark, data_dir).fact.read().select(*FACT_COLUMNS)


def gold_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema, then list each published view and table's row count."""
    tables = (
        _build_scratch_gold(spark, data_dir).star().tables(spark.table(star.STAGING))
    )
    row_counts = [
        df.select(
            lit(name).alias("table_name"),
            lit("view" if name == star.STAGING else "table").alias("kind"),
            count("*").alias("row_count"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, row_counts)


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert quote bars, then all other bars, into an empty star schema and return the fact table.

    The bar with the most ticks is kept for each asset and minute, regardless of load order.
    """
    gold = Gold(spark, new_scratch_dir(spark, "gold"))
    bars = read_bars(spark, data_dir)
    is_quote = col("source").eqNullSafe(QUOTES.source)
    merge_into_star(bars.filter(is_quote), gold, "quotes")
    merge_into_star(bars.filter(~is_quote), gold, "others")
    return gold.fact.read().select(*FACT_COLUMNS)


def price_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all price history lookups against the fact and dimension tables.

    Each lookup selects one symbol's bars within an inclusive time range.
    """
    lookups = read_table(spark, data_dir, "price_lookups")
    return lookup_price_histories(
        Star.of(read_bars(spark, data_dir)).for_joins(), lookups
    )


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity by asset class, weekday and hour, with subtotals.

    This shows when each market is busy and when its anomalies occur.
    """
    return star.summarise_calendar_activity(read_bars(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate key values in the staging view and star schema.

    Duplicates come from bars that were copied twice and from symbols present in both feeds.
    """
    return checks.find_unique_violations(_build_check_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging and star schema rows with a null in a required column."""
    return checks.find_null_violations(_build_check_tables(spark, data_dir))


def price_jump_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose price moved more than 10% within the minute.

    A jump may be a real market event, so it is flagged for diagnosis and does not fail the job.
    """
    return checks.find_price_jumps(fct_price_ticks(spark, data_dir))


def gold_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, run all checks and return this run's results from the audit table.

    Passing checks are recorded too, so the audit trail shows when a failure began and ended.
    """
    gold = _build_scratch_gold(spark, data_dir)
    results = gold.check_results(check_star(SILVER_TABLE, gold))
    return results.select(
        "table_name", "column_name", "check_name", "severity", "failures"
    )


def failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checks that failed in each dataset's latest run.

    These are the starting point for diagnosis.
    """
    return audit.failed_checks(read_table(spark, data_dir, "check_results"))


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's streaks of consecutive failures and when it recovered.

    Long streaks indicate persistent faults; short ones indicate transient issues.
    """
    return audit.find_failure_streaks(read_table(spark, data_dir, "check_results"))


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price anomaly with context from nearby bars and the price shift across it."""
    star_schema = Star.of(read_bars(spark, data_dir)).for_joins()
    return diagnosis.anomaly_context(
        star_schema, diagnosis.find_price_jump_minutes(star_schema)
    )


def diagnose_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then write and return a finding for each price anomaly.

    A finding compares the anomaly with its asset's prices and volatility within 30 minutes.
    """
    gold = _build_scratch_gold(spark, data_dir)
    report_anomalies(gold)
    return gold.reports.read().select(*diagnosis.FINDING_COLUMNS)


def anomaly_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, diagnose its anomalies and return the pending chat notifications."""
    gold = _build_scratch_gold(spark, data_dir)
    report_anomalies(gold)
    queue_notifications(gold)
    return gold.notifications.read().drop("bar_date")


def diagnosis_prose_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check the star schema, and explain each failure as a market event or data fault.

    Verdicts are rule-based, and each report cites the supporting evidence. The run continues the
    audit trail of the most recently checked dataset.
    """
    history = read_table(spark, data_dir, "check_results")
    [latest_dataset] = history.select(
        F.max(struct("run_at", "dataset"))["dataset"]
    ).first()
    gold = Gold(
        spark,
        _build_scratch_gold(spark, data_dir).location,
        latest_dataset or DEFAULT_DATASET,
    )
    return explain_run(gold, check_star(SILVER_TABLE, gold), history).drop("run_id")


def _build_scratch_gold(spark: SparkSession, data_dir: str) -> Gold:
    return build_gold(spark, data_dir, new_scratch_dir(spark, "gold"))


def _build_check_tables(spark: SparkSession, data_dir: str) -> checks.Tables:
    bars = read_bars(spark, data_dir)
    return Star.of(bars).tables(star.build_staging_ticks(bars))
