import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import (
    at,
    bar,
    make_bars_df,
    deliver,
    message,
    quote_body,
    response,
    trade_frame,
)
from tests.stops import stopped_at
from tickloom.operators.star import STAGING, Star
from tickloom.plans import refresh
from tickloom.plans.gold import (
    SILVER_TABLE,
    build_gold,
    check_star,
    explain_run,
    merge_into_star,
    queue_notifications,
    report_anomalies,
)
from tickloom.plans.steps import NO_DELAY_RETRY_POLICY, StepRunner
from tickloom.sources import files
from tickloom.sources.gold import Gold
from tickloom.sources.silver import Silver


def rebuild_gold(spark, lake: str, *rows: dict) -> Gold:
    Silver(spark, f"{lake}/silver").load(make_bars_df(spark, *rows))
    return build_gold(spark, f"{lake}/silver", f"{lake}/gold")


def register_bars_view(spark, *rows: dict) -> str:
    make_bars_df(spark, *rows).createOrReplaceTempView("bars_under_test")
    return "bars_under_test"


def test_build_overwrites_star_schema_and_publishes_staging(spark, lake):
    rebuild_gold(spark, lake, bar("GONE", -2000))
    star = rebuild_gold(spark, lake, bar("AUSDT", 61), bar(None, None)).star()
    assert to_sorted_tuples(star.assets, "symbol", "classe_ativo") == [
        ("AUSDT", "cripto"),
        (None, "acao"),
    ]
    assert to_sorted_tuples(star.minutes.drop("tempo_id")) == [
        (at(61), at(61).date(), 0, 1, 3),
        (None,) * 5,
    ]
    assert to_sorted_tuples(star.with_dimensions(), "symbol", "window_start") == [
        ("AUSDT", at(61))
    ]
    assert to_sorted_tuples(star.fact, "price_tick_id") == to_sorted_tuples(
        spark.table(STAGING), "price_tick_id"
    )


def test_failed_rebuild_preserves_existing_fact_table(spark, lake):
    gold = rebuild_gold(spark, lake, bar("A", 0, 1), bar("GONE", 1))
    new_bars = make_bars_df(spark, bar("A", 0, 2), bar("A", 60, 3)).repartition(2)
    failing_bars = new_bars.withColumn(
        "avg_price", raise_error("unreadable").cast("double")
    )
    with pytest.raises(Exception, match="unreadable"):
        gold.replace_star(Star.of(failing_bars))
    assert to_sorted_tuples(gold.fact.read(), "avg_price") == [(1,), (100,)]
    gold.replace_star(Star.of(new_bars))
    assert to_sorted_tuples(gold.fact.read(), "avg_price") == [(2,), (3,)]


def test_merge_into_star_is_order_independent_and_idempotent(spark, lake):
    loads = {
        "one": [
            bar("A", 0, 1, tick_count=5),
            bar("B", 0, 1, tick_count=None),
            bar(None, 0),
        ],
        "two": [bar("A", 0, 2, tick_count=4), bar("B", 0, 2), bar("B", 60, 3)],
    }
    forward_gold = Gold(spark, f"{lake}/forwards")
    reverse_gold = Gold(spark, f"{lake}/backwards")
    for gold, load_order in (
        (forward_gold, ["one", "two"]),
        (reverse_gold, ["two", "one", "one"]),
    ):
        for load_id in load_order:
            merge_into_star(make_bars_df(spark, *loads[load_id]), gold, load_id)
        facts = to_sorted_tuples(
            gold.star().with_dimensions(), "symbol", "window_start", "avg_price"
        )
        assert facts == [("A", at(0), 1), ("B", at(0), 2), ("B", at(60), 3)]
        assert (gold.assets.read().count(), gold.minutes.read().count()) == (2, 2)
        assert to_sorted_tuples(gold.rejected.read(), "symbol", "load_id") == [
            (None, "one")
        ]
    assert_same_rows(forward_gold.fact.read(), reverse_gold.fact.read())


def test_audit_retains_history_and_is_idempotent_per_run_id(spark, lake):
    gold = rebuild_gold(spark, lake, bar("A", 0))
    silver_table = register_bars_view(spark, bar("A", 0))
    for run_id in ("007", "night/2", "007"):
        check_star(silver_table, gold, run_id)
    assert to_sorted_tuples(gold.audit.read().groupBy("run_id").count()) == [
        ("007", 19),
        ("night/2", 19),
    ]


def test_each_anomaly_is_reported_once(spark, lake):
    first_jump = bar("A", 0, range_pct=20)
    second_jump = bar("A", 1, range_pct=20)
    report_anomalies(rebuild_gold(spark, lake, first_jump, first_jump), "early")
    gold = rebuild_gold(spark, lake, first_jump, second_jump)
    for _ in range(2):
        report_anomalies(gold, "late")
    reports = to_sorted_tuples(gold.reports.read(), "window_start", "run_id")
    assert reports == [(at(0), "early"), (at(1), "late")]


def test_new_bars_update_anomaly_report_and_pending_notification(spark, lake):
    def run_diagnosis(location: str, run_id: str, rows: list[dict]) -> Gold:
        gold = rebuild_gold(spark, f"{lake}/{location}", *rows)
        report_anomalies(gold, run_id)
        queue_notifications(gold)
        return gold

    initial_bars = [
        *(bar("A", minute) for minute in range(5)),
        bar("A", 5, range_pct=25),
    ]
    all_bars = [*initial_bars, *(bar("A", minute, 125) for minute in range(6, 30))]
    initial_notifications = run_diagnosis(
        "live", "first", initial_bars
    ).notifications.read()
    assert to_sorted_tuples(initial_notifications, "verdict") == [("data_fault",)]
    live_gold = run_diagnosis("live", "second", all_bars)
    batch_gold = run_diagnosis("once", "first", all_bars)
    assert to_sorted_tuples(
        live_gold.reports.read(), "first_context_bars", "context_bars"
    ) == [(5, 29)]
    assert_same_rows(
        *(
            gold.reports.read().drop("first_context_bars")
            for gold in (live_gold, batch_gold)
        )
    )
    assert_same_rows(live_gold.notifications.read(), batch_gold.notifications.read())

    sent_notifications = (
        live_gold.notifications.read().withColumn("status", lit("sent")).toArrow()
    )
    live_gold.notifications.replace(spark.createDataFrame(sent_notifications))
    assert_same_rows(
        run_diagnosis("live", "third", initial_bars).notifications.read(),
        sent_notifications,
    )


def test_explain_run_rejects_stale_or_unknown_run_id(spark, lake):
    gold = rebuild_gold(spark, lake, bar("A", 0, range_pct=25))
    assert explain_run(gold, check_star(SILVER_TABLE, gold, "old")).count() == 1
    rebuild_gold(spark, lake, bar("B", 0, range_pct=25))
    for run_id in ("old", "no-such-run"):
        with pytest.raises(ValueError, match="has checked the current star"):
            explain_run(gold, run_id)


def test_live_cycle_resumes_after_interruption_and_is_idempotent(spark, tmp_path, lake):
    trades = [
        message(n, n, trade_frame("XyzUSDT", n, str(100 + 25 * n))) for n in range(2)
    ]
    messages = deliver(
        tmp_path, "trade_messages", [*trades, message(5, 5, trade_frame("NO", 1))]
    )
    inputs = (
        messages,
        deliver(tmp_path, "quote_responses", []),
        {"binance": " a , xYZusdt "},
    )

    def run_cycle(minute: int) -> list[tuple]:
        gold = refresh.run_live_cycle(
            spark, *inputs, lake, at(minute), NO_DELAY_RETRY_POLICY
        )
        return to_sorted_tuples(refresh.get_live_anomaly_reports(gold))

    with stopped_at(files, "touch", lambda _, path: path.endswith("diagnose")):
        run_cycle(15)
    assert run_cycle(15) == [
        ("XyzUSDT", at(0), at(15), at(15), 0, 25, 0, None, None, 1)
    ]
    deliver(
        tmp_path,
        "trade_messages",
        [message(9, 999, trade_frame("XyzUSDT", 9, "7", 999))],
    )
    assert (
        run_cycle(30)
        == run_cycle(30)
        == [("XyzUSDT", at(0), at(15), at(30), 0, 25, 1, 7, 0, 1)]
    )
    assert Gold(spark, f"{lake}/gold").audit.read().count() == 38


def test_interrupted_refresh_resumes_without_rerunning_completed_steps(spark, lake):
    gold = Gold(spark, lake)
    initial_bars = [bar("A", 0, range_pct=25)] * 2
    assert (
        refresh.refresh_gold(
            register_bars_view(spark, *initial_bars), gold, NO_DELAY_RETRY_POLICY
        )
        == 1
    )

    updated_view = register_bars_view(spark, *initial_bars, bar("B", 1, range_pct=50))
    with stopped_at(files, "touch", lambda _, path: path.endswith("diagnose")):
        refresh.refresh_gold(updated_view, gold, NO_DELAY_RETRY_POLICY)
    files_before = gold.fact.read().inputFiles()
    assert refresh.refresh_gold(updated_view, gold, NO_DELAY_RETRY_POLICY) == 2

    assert gold.fact.read().inputFiles() == files_before
    assert to_sorted_tuples(gold.ledger.read()) == [
        (1, 2, 1, 1, 3, 1, 1),
        (2, 3, 2, 2, 3, 2, 1),
    ]
    assert (gold.audit.read().count(), gold.reports.read().count()) == (38, 2)
    pending = to_sorted_tuples(
        gold.notifications.read().filter("status = 'pending'"), "body"
    )
    assert [json.loads(body)["text"].partition(" UTC.")[0] for (body,) in pending] == [
        "Likely data fault: A moved 25.0% within the minute of 2026-03-02 23:00:00",
        "Likely data fault: B moved 50.0% within the minute of 2026-03-02 23:01:00",
    ]


def test_step_runner_retries_twice_and_skips_completed_steps(spark, lake):
    runner = StepRunner(spark, lake, NO_DELAY_RETRY_POLICY)
    flaky_step = Mock(side_effect=[OSError, OSError, None])
    failing_step = Mock(side_effect=OSError)
    for _ in range(2):
        runner.run("flaky", flaky_step)
    with pytest.raises(OSError):
        runner.run("broken", failing_step)
    assert (flaky_step.call_count, failing_step.call_count) == (3, 3)


def test_pipeline_resumes_after_interruption_then_loads_incrementally(
    spark, tmp_path, lake
):
    trades = [
        message(n, n, trade_frame("BTCUSDT", n // 2, str(100 + n))) for n in range(4)
    ]
    messages = deliver(tmp_path, "trade_messages", trades[:1])
    responses = deliver(
        tmp_path, "quote_responses", [response(1, 0, quote_body("IBM", "7"))]
    )

    def run_pipeline(run_id: str) -> list[tuple]:
        gold = refresh.feeds_to_gold(
            spark, messages, responses, None, lake, run_id, NO_DELAY_RETRY_POLICY
        )
        assert to_sorted_tuples(gold.check_results(run_id), "failures") == [(0,)] * 19
        return to_sorted_tuples(
            gold.star().with_dimensions(), "symbol", "avg_price", "tick_count"
        )

    with stopped_at(refresh, "build_star"):
        run_pipeline("first")
    assert run_pipeline("first") == [("BTCUSDT", 100, 1), ("IBM", 7, 1)]
    deliver(tmp_path, "trade_messages", trades[1:])
    assert run_pipeline("second") == [("BTCUSDT", 101, 2), ("IBM", 7, 1)]
