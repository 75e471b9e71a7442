"""Classify failed checks as market events or data faults and explain them in plain language."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from tickloom.functions.clock import format_utc_timestamp
from tickloom.functions.market import asset_class
from tickloom.operators.audit import summarise_check_history
from tickloom.operators.checks import CHECK_KEY, NOT_NULL, PRICE_JUMP, UNIQUE
from tickloom.operators.joins import lookup_join
from tickloom.operators.star import ASSET_MINUTE_KEY, FACT
from tickloom.session import checkpoint_df

MARKET_EVENT = "market_event"
DATA_FAULT = "data_fault"

# A high above three times the low within one minute suggests a misplaced decimal point.
_BAD_TICK_RANGE_PCT = 200.0
# Jumps in the same minute count as market-wide, rather than as independent faults, if they affect
# at least this many assets and this share of the active assets in their class.
_MARKET_WIDE_ASSETS = 3
_MARKET_WIDE_SHARE = 0.1
# Minimum change in mean price, before versus after a jump, for it to count as a real move.
_LASTING_SHIFT_PCT = 2.0
# A nearby bar with at least this range indicates that the asset was generally volatile.
_VOLATILE_RANGE_PCT = 3.0


def webhook_body(summary: Column) -> Column:
    """Build the JSON payload for a chat webhook message."""
    return to_json(struct(summary.alias("text")))


def explain_anomalies(findings: DataFrame) -> DataFrame:
    """Return a ``verdict``, ``summary`` and ``report`` per finding. Requires ``active_assets``.

    Bad ticks are not evidence of a market move, so they are excluded from the market-wide count.
    """
    market_keys = ["classe_ativo", "window_start"]
    findings = findings.withColumn("classe_ativo", asset_class(col("symbol")))
    plausible_count = count_if(col("price_range_pct") <= _BAD_TICK_RANGE_PCT)
    jump_counts = checkpoint_df(
        findings.groupBy(market_keys).agg(plausible_count.alias("assets"))
    )
    ratio = col("volatility_ratio")
    classification = col("ruling")
    headline = format_string(
        "%s moved %.1f%% within the minute of %s UTC.",
        "symbol",
        "price_range_pct",
        format_utc_timestamp("window_start"),
    )
    volatility_msg = format_string(
        "Volatility was %.1f times that of the nearby bars.", ratio
    )
    details = [classification["evidence"], when(ratio.isNotNull(), volatility_msg)]
    return (
        lookup_join(findings, jump_counts, market_keys)
        .withColumn("ruling", _classify_finding())
        .select(
            lit(PRICE_JUMP).alias("check_name"),
            lit(FACT).alias("table_name"),
            lit("price_range_pct").alias("column_name"),
            *ASSET_MINUTE_KEY,
            *_explanation_columns(classification["verdict"], headline, *details),
        )
    )


def explain_errors(check_results: DataFrame, audit: DataFrame) -> DataFrame:
    """Return a ``verdict``, ``summary`` and ``report`` per failed key or not-null check in a run.

    Each report includes the check's history from earlier ``audit`` runs of the same dataset.
    """
    current_run = {
        name: check_results.select(F.max(name)).scalar()
        for name in ("dataset", "run_at")
    }
    audit = audit.filter(
        (col("dataset") == current_run["dataset"])
        & (col("run_at") < current_run["run_at"])
    )
    check_name = col("check_name")
    violation_msg = (
        when(check_name == UNIQUE, "repeated values")
        .when(check_name == NOT_NULL, "rows without a value")
        .otherwise("rows that point to no dimension row")
    )
    remediation_msg = (
        when(
            check_name == UNIQUE,
            "Look for bars that were synced twice or symbols in both feeds.",
        )
        .when(
            check_name == NOT_NULL,
            "Look for incomplete bars in Silver and unreadable Bronze fields.",
        )
        .otherwise("The dimensions are older than the fact; rebuild the star.")
    )
    history_msg = when(
        col("past_failures") > 0,
        format_string(
            "The check failed in %d of %d recorded runs, last at %s UTC.",
            "past_failures",
            "past_runs",
            format_utc_timestamp("last_failed_at"),
        ),
    ).otherwise("No earlier failure of the check is recorded.")
    headline = format_string(
        "%s.%s has %s: %d.", "table_name", "column_name", violation_msg, "failures"
    )
    errors = check_results.filter((col("failures") > 0) & (check_name != PRICE_JUMP))
    return errors.join(summarise_check_history(audit), list(CHECK_KEY), "left").select(
        *CHECK_KEY,
        *_explanation_columns(lit(DATA_FAULT), headline, remediation_msg, history_msg),
    )


def _classify_finding() -> Column:
    """Return the ``verdict`` and ``evidence`` of the first rule that matches a finding."""

    def build_result(verdict: str, template: str, *args: Column | str) -> Column:
        evidence = format_string(template, *args)
        return struct(lit(verdict).alias("verdict"), evidence.alias("evidence"))

    bad_tick_msg = "The high is %.1f times the low, which suggests a misprinted price."
    market_wide_msg = (
        "%d assets jumped in the same minute, of %d active in their class."
    )
    lasting_shift_msg = (
        "The move lasted: the mean price afterwards differs by %+.1f%% from before."
    )
    volatile_msg = "The asset was unsettled: a nearby bar has a range of %.1f%%."
    outlier_msg = (
        "None of the %d nearby bars confirms the move, which suggests a stray print."
    )
    bar_range = col("price_range_pct")
    context_range = col("context_max_range_pct")
    price_shift = col("price_shift_pct")
    jump_count = col("assets")
    active_count = col("active_assets")
    is_market_wide = (jump_count >= _MARKET_WIDE_ASSETS) & (
        jump_count >= _MARKET_WIDE_SHARE * active_count
    )
    return (
        when(
            bar_range > _BAD_TICK_RANGE_PCT,
            build_result(DATA_FAULT, bad_tick_msg, bar_range / 100 + 1),
        )
        .when(
            is_market_wide,
            build_result(MARKET_EVENT, market_wide_msg, jump_count, active_count),
        )
        .when(
            F.abs(price_shift) >= _LASTING_SHIFT_PCT,
            build_result(MARKET_EVENT, lasting_shift_msg, price_shift),
        )
        .when(
            context_range >= _VOLATILE_RANGE_PCT,
            build_result(MARKET_EVENT, volatile_msg, context_range),
        )
        .otherwise(build_result(DATA_FAULT, outlier_msg, "context_bars"))
    )


def _explanation_columns(
    verdict: Column, headline: Column, *details: Column
) -> list[Column]:
    label = when(verdict == MARKET_EVENT, "Likely market event:").otherwise(
        "Likely data fault:"
    )
    return [
        verdict.alias("verdict"),
        concat_ws(" ", label, headline).alias("summary"),
        concat_ws(" ", label, headline, *details).alias("report"),
    ]
