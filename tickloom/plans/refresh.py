"""Scheduler-agnostic recurring jobs: Gold refresh, end-to-end pipeline and live loop."""

import uuid
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, zeroifnull

from tickloom.feeds import QUOTES, SOURCES, TRADES
from tickloom.functions.columns import all_not_null
from tickloom.operators.checks import find_price_jumps
from tickloom.operators.joins import lookup_join
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.plans.gold import (
    build_star,
    check_star,
    queue_notifications,
    register_silver,
    report_anomalies,
)
from tickloom.plans.silver import bronze_to_silver
from tickloom.plans.steps import DEFAULT_RETRY_POLICY, RetryPolicy, StepRunner
from tickloom.session import checkpoint_df, run_together
from tickloom.sources.gold import Gold
from tickloom.sources.merge import read_committed_rows
from tickloom.streaming.ingest import Symbols, start_ingest
from tickloom.streaming.runtime import StreamRun
from tickloom.streaming.silver import start_silver_updates


def refresh_gold(
    silver_table: str, gold: Gold, retries: RetryPolicy = DEFAULT_RETRY_POLICY
) -> int:
    """Rebuild and check the star schema, diagnose new anomalies and return the run number.

    Failed checks are recorded but do not fail the job. The ledger entry is written last, so after
    an interruption the next call reuses the run number and resumes after the last completed step.
    """
    run_no = (gold.ledger.read().select(F.max("run_no")).first()[0] or 0) + 1
    run_id = f"refresh-{run_no:08d}"
    runner = StepRunner(gold.spark, f"{gold.location}/_steps/{run_id}", retries)
    _build_and_diagnose(runner, silver_table, gold, run_id)
    runner.run("record", lambda: _record_run(gold, run_no, run_id))
    return run_no


def _record_run(gold: Gold, run_no: int, run_id: str) -> None:
    star, keys = gold.star(), ["ativo_id", "tempo_id"]
    jumps = find_price_jumps(star.fact, gold.threshold_pct)
    metric_dfs = {
        "fact_rows": star.fact,
        "assets": star.assets,
        "minutes": star.minutes,
        "failed_checks": gold.check_results(run_id).filter(col("failures") > 0),
        "anomalies": jumps.filter(all_not_null(*keys)).select(keys).distinct(),
        "new_reports": gold.reports.read().filter(col("run_id") == run_id),
    }
    tagged = [df.select(lit(name).alias("tag")) for name, df in metric_dfs.items()]
    entry = reduce(DataFrame.union, tagged).select(
        lit(run_no).alias("run_no"),
        *[count_if(col("tag") == name).alias(name) for name in metric_dfs],
    )
    gold.ledger.replace_partitions(entry, clustered=True)


def feeds_to_gold(
    spark: SparkSession,
    messages_path: str,
    responses_path: str,
    symbols: Symbols,
    lake: str,
    run_id: str | None = None,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> Gold:
    """Load both raw feeds through Bronze, Silver and Gold under ``lake``, then run the checks.

    Every layer is idempotent. Passing the ``run_id`` of an interrupted run also skips the layers
    it completed.
    """
    run_id = run_id or uuid.uuid4().hex
    bronze_root = f"{lake}/bronze"
    silver_location = f"{lake}/silver"
    gold = Gold(spark, f"{lake}/gold")
    runner = StepRunner(spark, f"{lake}/_steps/{run_id}", retries)
    _ingest_feeds(runner, messages_path, responses_path, symbols, lake)
    for source in SOURCES:
        rebuild = partial(bronze_to_silver, spark, source, bronze_root, silver_location)
        runner.run(f"silver-{source}", rebuild)
    silver_table = register_silver(spark, silver_location)
    runner.run("gold", lambda: build_star(silver_table, gold))
    runner.run("check", lambda: check_star(silver_table, gold, run_id))
    return gold


def run_live_cycle(
    spark: SparkSession,
    messages_path: str,
    responses_path: str,
    symbols: Symbols,
    lake: str,
    cycle_at: datetime,
    retries: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> Gold:
    """Run one cycle of the live loop: ingest new data and update all layers.

    Bronze and Silver are updated incrementally. The star schema is rebuilt and checked, and each
    anomaly's report and pending notification are upserted. Rerunning a cycle resumes it if it was
    interrupted and is otherwise a no-op. A naive ``cycle_at`` is treated as UTC.
    """
    cycle_at = (
        cycle_at.astimezone(UTC) if cycle_at.tzinfo else cycle_at.replace(tzinfo=UTC)
    )
    run_id = f"cycle-{cycle_at:%Y%m%dT%H%M%S}"
    gold = Gold(spark, f"{lake}/gold")
    runner = StepRunner(spark, f"{lake}/_steps/{run_id}", retries)
    _ingest_feeds(runner, messages_path, responses_path, symbols, lake)
    layer_paths = (f"{lake}/bronze", f"{lake}/silver")
    run = StreamRun(f"{lake}/checkpoints/silver")
    runner.run(
        "silver",
        lambda: start_silver_updates(spark, *layer_paths, run).awaitTermination(),
    )
    _build_and_diagnose(runner, register_silver(spark, f"{lake}/silver"), gold, run_id)
    entry = spark.range(1).select(
        lit(cycle_at).alias("cycle_at"), lit(run_id).alias("run_id")
    )
    runner.run("record", lambda: gold.cycles.replace_partitions(entry, clustered=True))
    return gold


def get_live_anomaly_reports(gold: Gold) -> DataFrame:
    """Return live loop reports with first and last detection times and notification counts."""
    cycle_at = col("cycle_at")
    cycles = gold.cycles.read()
    # An unpartitioned window is safe: one row per cycle, regardless of market data volume.
    previous_at = lag(cycle_at).over(Window.orderBy(cycle_at))
    cycle_times = checkpoint_df(
        cycles.select("run_id", cycle_at, previous_at.alias("previous_at"))
    )
    clearing_cycles = cycle_times.select(
        col("run_id").alias("cleared_by"), "previous_at"
    )
    reports = lookup_join(
        read_committed_rows(gold.reports), cycle_times.drop("previous_at"), ["run_id"]
    )
    notification_counts = (
        read_committed_rows(gold.notifications).groupBy(*ASSET_MINUTE_KEY).count()
    )
    reports = lookup_join(reports, clearing_cycles, ["cleared_by"], "left")
    return reports.join(notification_counts, list(ASSET_MINUTE_KEY), "left").select(
        *ASSET_MINUTE_KEY,
        cycle_at.alias("first_found_at"),
        coalesce("previous_at", cycles.select(F.max(cycle_at)).scalar()).alias(
            "last_found_at"
        ),
        "first_context_bars",
        "price_range_pct",
        "context_bars",
        "context_avg_price",
        "context_max_range_pct",
        zeroifnull("count").alias("notifications"),
    )


def _ingest_feeds(
    runner: StepRunner,
    messages_path: str,
    responses_path: str,
    symbols: Symbols,
    lake: str,
) -> None:
    def ingest_feed(source: str, path: str) -> None:
        run = StreamRun(f"{lake}/checkpoints/{source}")
        start_query = partial(
            start_ingest, runner.spark, source, path, symbols, f"{lake}/bronze", run
        )
        runner.run(f"bronze-{source}", lambda: start_query().awaitTermination())

    inputs = {TRADES.source: messages_path, QUOTES.source: responses_path}
    run_together(
        runner.spark,
        [partial(ingest_feed, source, path) for source, path in inputs.items()],
    )


def _build_and_diagnose(
    runner: StepRunner, silver_table: str, gold: Gold, run_id: str
) -> None:
    runner.run("build", lambda: build_star(silver_table, gold))
    runner.run("check", lambda: check_star(silver_table, gold, run_id))
    runner.run("diagnose", lambda: report_anomalies(gold, run_id))
    runner.run("notify", lambda: queue_notifications(gold))
