"""Feed health metrics: dropped frames, trade ID gaps, outages, freshness and rate limits."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    shiftright,
    stack,
    struct,
    try_add,
    try_subtract,
    when,
)

from tickloom.feeds import TRADES
from tickloom.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    from_epoch_millis,
    to_micros,
    micros_between,
    period_index,
    periods_between,
    add_interval,
    utc_date,
)
from tickloom.functions.columns import all_not_null
from tickloom.operators.bars import BAR_KEY
from tickloom.operators.joins import lookup_join
from tickloom.operators.parsing import (
    MESSAGE_ORDER,
    classify_frames,
    filter_throttled_responses,
)
from tickloom.operators.records import unwrap_envelope
from tickloom.operators.sequences import with_preceding_aggregates, with_previous
from tickloom.operators.watchlists import with_watched_flag
from tickloom.session import checkpoint_df

# The quote provider's rate limits, and the request interval that satisfies the per-minute limit.
REQUESTS_PER_MINUTE = 5
REQUESTS_PER_DAY = 25
REQUEST_PAUSE = 12 * SECOND

REFRESH_INTERVAL = 15 * MINUTE


def compute_ingest_funnel(messages: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count frames per listener session, hour and outcome. Each frame has exactly one outcome."""
    frames = with_watched_flag(
        classify_frames(messages), col("symbol"), watchlists, TRADES
    )
    status = col("status")
    frames = frames.withColumn(
        "refusal", when(status != "trade", status).when(~col("watched"), "unwatched")
    )
    reject_reason = col("refusal")
    first_seen = col("first")
    is_accepted = reject_reason.isNull()
    # One row per trade, session and hour. Rejected frames are grouped by session instead of trade.
    frame_counts = frames.groupBy(
        when(is_accepted, col("trade_id"))
        .otherwise(col("session_id"))
        .alias("trade_id"),
        when(is_accepted, col("symbol")).alias("symbol"),
        "session_id",
        floor_time("received_at", HOUR).alias("hour_start"),
        reject_reason,
    ).agg(count("*").alias("frames"), F.min(struct(*MESSAGE_ORDER)).alias("first"))

    dup_outcome = coalesce(reject_reason, lit("resent_in_session"))
    first_outcome = (
        when(reject_reason.isNotNull(), reject_reason)
        .when(
            first_seen
            == F.min(first_seen).over(Window.partitionBy("trade_id", "symbol")),
            "landed",
        )
        .when(
            first_seen
            == F.min(first_seen).over(
                Window.partitionBy("trade_id", "symbol", "session_id")
            ),
            "resent_across_sessions",
        )
        .otherwise(dup_outcome)
    )
    outcomes = stack(
        lit(2), "leader", lit(1).cast("bigint"), dup_outcome, col("frames") - 1
    )
    return (
        frame_counts.withColumn("leader", first_outcome)
        .select("session_id", "hour_start", outcomes.alias("outcome", "messages"))
        .filter(col("messages") > 0)
        .groupBy("session_id", "hour_start", "outcome")
        .agg(F.sum("messages").alias("messages"))
    )


def find_trade_id_gaps(records: DataFrame) -> DataFrame:
    """Return the gaps in each symbol's trade ID sequence, with the trade times before and after."""
    trades = (
        unwrap_envelope(records)
        .filter(all_not_null(*TRADES.key))
        .groupBy(*TRADES.key)
        .agg(F.min("trade_time_ms").alias("time_ms"))
    )
    # Two levels of blocks keep window partitions small for both dense and sparse IDs.
    blocks = [shiftright("trade_id", 21), shiftright("trade_id", 42)]
    trades = with_previous(
        trades,
        ["symbol"],
        "trade_id",
        blocks,
        previous_id="trade_id",
        previous_ms="time_ms",
    )
    gap_start = try_add("previous_id", lit(1))
    gap_end = try_subtract("trade_id", lit(1))
    return trades.filter(gap_start <= gap_end).select(
        "symbol",
        gap_start.alias("first_missing_id"),
        gap_end.alias("last_missing_id"),
        try_subtract("trade_id", gap_start).alias("missing_trades"),
        from_epoch_millis(col("previous_ms")).alias("before_at"),
        from_epoch_millis(col("time_ms")).alias("after_at"),
    )


def find_feed_outages(bars: DataFrame, min_minutes: int = 5) -> DataFrame:
    """Return the gaps in each symbol's bars, with the minutes of source-wide downtime in each."""
    series_key = ["source", "symbol"]
    day_blocks = [period_index("window_start", DAY)]
    bar_keys = bars.filter(all_not_null(*BAR_KEY)).select(*BAR_KEY)
    gaps = (
        with_previous(
            bar_keys.distinct(),
            series_key,
            "window_start",
            day_blocks,
            previous="window_start",
        )
        .withColumn(
            "missing_minutes", periods_between("previous", "window_start", MINUTE) - 1
        )
        .filter(col("missing_minutes") >= min_minutes)
    )
    # Index each source's active minutes so that those inside a gap can be counted by subtraction.
    active = bar_keys.select("source", "window_start").distinct()
    active = with_preceding_aggregates(
        active, ["source"], ["window_start"], day_blocks, earlier=(F.sum, lit(1))
    )
    active = checkpoint_df(
        active.select("source", "window_start", coalesce("earlier", lit(0)))
    )
    # A source-wide outage gives every symbol the same gap bounds, which skews the join keys.
    for time_col, index_col in (("previous", "start_no"), ("window_start", "end_no")):
        gaps = lookup_join(
            gaps, active.toDF("source", time_col, index_col), ["source", time_col]
        )
    active_minutes = col("end_no") - col("start_no") - 1
    return gaps.select(
        "source",
        "symbol",
        add_interval("previous", MINUTE).alias("gap_start"),
        col("window_start").alias("gap_end"),
        "missing_minutes",
        (col("missing_minutes") - active_minutes).alias("feed_down_minutes"),
    )


def check_symbol_freshness(
    ticks: DataFrame, max_age: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Return each symbol's last ingestion time, flagging those over ``max_age`` behind the latest.

    ``ticks`` must include the ``ingested_at`` column.
    """
    symbols = ticks.groupBy("source", "symbol").agg(
        count("*").alias("records"), F.max("ingested_at").alias("last_ingested_at")
    )
    symbols = checkpoint_df(symbols)
    max_ingested_at = symbols.select(F.max("last_ingested_at")).scalar()
    lag_seconds = periods_between("last_ingested_at", max_ingested_at, SECOND)
    is_stale = coalesce(col("seconds_behind") > max_age // SECOND, lit(True))
    return symbols.withColumn("seconds_behind", lag_seconds).withColumn(
        "stale", is_stale
    )


def audit_poll_rates(responses: DataFrame) -> DataFrame:
    """Count the requests that violated each provider rate limit, per poller and UTC date."""
    requests = checkpoint_df(responses.select("poller_id", "polled_at"))
    requests_by_kind = {
        "any": requests,
        "paced": _filter_within_rate_limit(requests, 1, REQUEST_PAUSE),
        "allowed": _filter_within_rate_limit(requests, REQUESTS_PER_MINUTE, MINUTE),
        "throttled": filter_throttled_responses(responses),
    }
    keys = ["poller_id", utc_date("polled_at").alias("poll_date")]
    tagged = [
        df.select(*keys, lit(kind).alias("kind"))
        for kind, df in requests_by_kind.items()
    ]
    counts = {kind: count_if(col("kind") == kind) for kind in requests_by_kind}
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("poller_id", "poll_date")
        .agg(
            counts["any"].alias("requests"),
            (counts["any"] - counts["paced"]).alias("too_soon"),
            (counts["any"] - counts["allowed"]).alias("over_minute_limit"),
            greatest(counts["any"] - REQUESTS_PER_DAY, lit(0)).alias(
                "over_daily_limit"
            ),
            counts["throttled"].alias("throttled"),
        )
    )


def _filter_within_rate_limit(
    requests: DataFrame, limit: int, period: timedelta
) -> DataFrame:
    """Keep requests whose poller made fewer than ``limit`` others in the preceding ``period``.

    Requests are bucketed into fixed slots of length ``period``. Only the first ``limit`` in a slot
    can qualify, and only the last ``limit`` in the previous slot can disqualify them. Each task
    selects these rows before the shuffle, so request bursts do not cause skew.
    """
    request_slot = period_index("polled_at", period)
    bucketed = requests.select("poller_id", request_slot.alias("slot"), "polled_at")
    slot_window = Window.partitionBy("slot", "poller_id")

    def limit_per_slot(order_by: Column) -> DataFrame:
        ranked = bucketed.withColumn(
            "place", row_number().over(slot_window.orderBy(order_by))
        )
        return ranked.filter(col("place") <= limit).drop("place")

    carryover = limit_per_slot(desc("polled_at")).withColumn("slot", col("slot") + 1)
    lagged = (
        limit_per_slot(asc("polled_at"))
        .unionByName(carryover)
        .withColumn(
            "earlier", lag("polled_at", limit).over(slot_window.orderBy("polled_at"))
        )
    )
    is_allowed = col("earlier").isNull() | (
        micros_between("earlier", "polled_at") >= to_micros(period)
    )
    return lagged.filter((col("slot") == request_slot) & is_allowed)
