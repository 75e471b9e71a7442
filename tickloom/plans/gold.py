"""Gold batch jobs: build or merge the star schema, run quality checks and diagnose failures."""

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import all_not_null
from tickloom.operators.bars import BAR_COLUMNS
from tickloom.operators.checks import count_failures
from tickloom.operators.diagnosis import (
    anomaly_context,
    find_price_jump_minutes,
    with_active_assets,
)
from tickloom.operators.explanations import (
    explain_anomalies,
    explain_errors,
    webhook_body,
)
from tickloom.operators.joins import null_safe_anti_join
from tickloom.operators.star import (
    ASSET_MINUTE_KEY,
    STAGING,
    Star,
    fullest_facts,
    build_staging_ticks,
)
from tickloom.session import checkpoint_df, run_together
from tickloom.sources.gold import Gold
from tickloom.sources.inputs import read_bars
from tickloom.sources.merge import read_committed_rows, finish_interrupted_merge, merge
from tickloom.sources.silver import Silver
from tickloom.sources.table import ParquetTable

SILVER_TABLE = "silver_price_aggregates"
PENDING = "pending"


def register_silver(
    spark: SparkSession, location: str, name: str = SILVER_TABLE
) -> str:
    """Register the Silver table or Silver export at ``location`` as a temp view."""
    silver = Silver(spark, location)
    bars = silver.read() if silver.table.exists() else read_bars(spark, location)
    bars.createOrReplaceTempView(name)
    return name


def register_gold(silver_table: str, gold: Gold) -> None:
    """Register temp views over the current staging data and the three star schema tables."""
    for name, df in _load_published_tables(silver_table, gold).items():
        df.createOrReplaceTempView(name)


def _load_published_tables(silver_table: str, gold: Gold) -> dict[str, DataFrame]:
    return gold.star().tables(build_staging_ticks(gold.spark.table(silver_table)))


def build_star(silver_table: str, gold: Gold) -> None:
    """Register the staging view of ``silver_table`` and overwrite the three star schema tables."""
    bars = gold.spark.table(silver_table)
    build_staging_ticks(bars).createOrReplaceTempView(STAGING)
    gold.replace_star(Star.of(bars))


def build_gold(spark: SparkSession, silver_location: str, gold_location: str) -> Gold:
    """Rebuild the star schema at ``gold_location`` from the Silver data at ``silver_location``."""
    gold = Gold(spark, gold_location)
    build_star(register_silver(spark, silver_location), gold)
    return gold


def merge_into_star(bars: DataFrame, gold: Gold, load_id: str) -> None:
    """Upsert a load of bars, keeping the bar with the most ticks per asset and minute.

    Loads are idempotent and order-independent. Bars with a null symbol or minute go to
    ``rejected_bars``. Dimensions are written first to preserve referential integrity.
    """
    has_key = all_not_null(*ASSET_MINUTE_KEY)
    star = Star.of(bars.filter(has_key))
    rejected = bars.filter(~has_key).select(*BAR_COLUMNS, lit(load_id).alias("load_id"))
    run_together(
        gold.spark,
        [
            partial(gold.rejected.replace_partitions, rejected),
            partial(gold.assets.append_missing, star.assets, ["symbol"]),
            partial(gold.minutes.append_missing, star.minutes, ["window_start"]),
        ],
    )
    merge(
        gold.fact,
        star.fact,
        fullest_facts,
        partitions=gold.fact.partitions_of(star.fact),
    )


def check_star(silver_table: str, gold: Gold, run_id: str | None = None) -> str:
    """Run all quality checks, write the results to the audit table and return the run ID.

    Earlier runs are retained. Reusing a ``run_id`` overwrites that run instead of duplicating it.
    """
    run_id = run_id or uuid.uuid4().hex
    tables = _load_published_tables(silver_table, gold)
    results = count_failures(tables, threshold_pct=gold.threshold_pct)
    run_metadata = {
        "run_id": run_id,
        "run_at": datetime.now(UTC),
        "dataset": gold.dataset,
    }
    metadata_cols = {name: lit(value) for name, value in run_metadata.items()}
    gold.audit.replace_partitions(results.withColumns(metadata_cols), clustered=True)
    gold.note_checked(run_id)
    return run_id


def report_anomalies(gold: Gold, run_id: str = "") -> None:
    """Upsert one finding per price anomaly into ``reports``, updating it as later bars arrive.

    A finding keeps the ``run_id`` and ``first_context_bars`` of the run that created it. If late
    bars clear the anomaly, the finding keeps its last values and ``cleared_by`` records the
    clearing run. Only date partitions with changes are rewritten.
    """
    finish_interrupted_merge(gold.reports)
    findings = _compute_findings(gold)
    open_reports = (
        gold.reports.read().filter("cleared_by IS NULL").select(findings.columns)
    )
    cleared = null_safe_anti_join(open_reports, findings, ASSET_MINUTE_KEY).withColumn(
        "cleared_by", lit(run_id)
    )
    new_or_updated = null_safe_anti_join(findings, open_reports, findings.columns)
    insert_only_cols = {
        "run_id": lit(run_id),
        "first_context_bars": col("context_bars"),
    }
    changes = new_or_updated.unionByName(cleared, allowMissingColumns=True)
    _upsert_by_asset_minute(gold.reports, changes, insert_only_cols)


def queue_notifications(gold: Gold) -> None:
    """Upsert one message per open finding into ``notifications``, updating only pending ones."""
    finish_interrupted_merge(gold.notifications)
    messages = _explain_findings(
        gold, read_committed_rows(gold.reports).filter("cleared_by IS NULL")
    ).select(*ASSET_MINUTE_KEY, "verdict", webhook_body(col("report")).alias("body"))
    existing = gold.notifications.read()
    unsent = null_safe_anti_join(
        messages, existing.filter(col("status") != PENDING), ASSET_MINUTE_KEY
    )
    changes = null_safe_anti_join(unsent, existing, messages.columns)
    _upsert_by_asset_minute(gold.notifications, changes, {"status": lit(PENDING)})


def _upsert_by_asset_minute(
    table: ParquetTable, changes: DataFrame, insert_only_cols: dict[str, Column]
) -> None:
    """Upsert by asset and minute, setting ``insert_only_cols`` only when a row is inserted."""

    def apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
        previous = existing.select(
            *ASSET_MINUTE_KEY, struct(*insert_only_cols).alias("earlier")
        )
        preserved_cols = {
            name: coalesce(col("earlier")[name], value)
            for name, value in insert_only_cols.items()
        }
        updates = (
            updates.join(previous, list(ASSET_MINUTE_KEY), "left")
            .withColumns(preserved_cols)
            .drop("earlier")
        )
        return null_safe_anti_join(existing, updates, ASSET_MINUTE_KEY).unionByName(
            updates
        )

    merge(
        table, changes.withColumn("bar_date", utc_date("window_start")), apply_updates
    )


def explain_run(gold: Gold, run_id: str, history: DataFrame | None = None) -> DataFrame:
    """Write and return a plain-language report and a chat message per failure in a check run.

    The evidence comes from the star schema, so this raises ``ValueError`` unless the run checked
    its current version. ``history`` is the audit trail cited in the reports and defaults to
    ``gold.audit``.
    """
    if not gold.was_checked_by(run_id):
        raise ValueError(
            f"no run {run_id!r} has checked the current star at {gold.location}"
        )
    history = gold.audit.read() if history is None else history
    errors = explain_errors(gold.check_results(run_id), history)
    explanations = _explain_findings(gold, _compute_findings(gold)).unionByName(
        errors, allowMissingColumns=True
    )
    extra_cols = {"notification": webhook_body(col("summary")), "run_id": lit(run_id)}
    gold.explanations.replace_partitions(
        explanations.withColumns(extra_cols), clustered=True
    )
    return gold.explanations.read().filter(col("run_id") == run_id)


def _compute_findings(gold: Gold) -> DataFrame:
    star = gold.star()
    return checkpoint_df(
        anomaly_context(star, find_price_jump_minutes(star, gold.threshold_pct))
    )


def _explain_findings(gold: Gold, findings: DataFrame) -> DataFrame:
    return explain_anomalies(with_active_assets(findings, gold.star()))
