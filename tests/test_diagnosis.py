from tests.compare import to_sorted_tuples
from tests.rows import at, bar, make_bars_df, make_df, outcome
from tickloom.operators.diagnosis import (
    anomaly_context,
    find_price_jump_minutes,
    with_active_assets,
)
from tickloom.operators.explanations import explain_anomalies, explain_errors
from tickloom.operators.star import Star


def build_anomaly_context(spark, rows):
    star = Star.of(make_bars_df(spark, *rows))
    return anomaly_context(star, find_price_jump_minutes(star))


def collect_explanations(spark, rows, *columns: str) -> list[tuple]:
    anomalies = with_active_assets(
        build_anomaly_context(spark, rows), Star.of(make_bars_df(spark, *rows))
    )
    return to_sorted_tuples(explain_anomalies(anomalies), *columns)


def test_context_spans_thirty_minutes_each_side_and_excludes_anomaly_minute(spark):
    same_minute = [
        bar("A", 60, range_pct=25, price_volatility=3),
        bar("A", 60, price_volatility=8),
    ]
    in_window = [
        bar("A", 30, 100, price_volatility=2),
        *[bar("A", 90, 250, range_pct=2)] * 2,
    ]
    excluded = [bar("A", 29, 1), bar("A", 91, 1), bar(None, 60, range_pct=25)]
    assert to_sorted_tuples(
        build_anomaly_context(
            spark, [*same_minute, *in_window, *excluded, bar("B", 61, range_pct=50)]
        )
    ) == [
        ("A", at(60), 25, 8, 3, 200, 2, 2, 4, 150),
        ("B", at(61), 50, None, 0, None, None, None, None, None),
    ]


def test_each_anomaly_is_classified_with_supporting_evidence(spark):
    rows = [bar(symbol, 0, range_pct=25) for symbol in ("ALL1", "ALL2", "ALL3")]
    rows += [bar("DECIMAL", 0, range_pct=900)]
    rows += [
        bar("LASTING", 9),
        bar("LASTING", 10, range_pct=25),
        bar("LASTING", 11, 120),
    ]
    rows += [bar("NERVOUS", 19, range_pct=5), bar("NERVOUS", 20, range_pct=25)]
    rows += [bar("STRAY", 29), bar("STRAY", 30, range_pct=25), bar("STRAY", 31)]
    actual = collect_explanations(spark, rows, "symbol", "verdict", "report")
    expected = [
        *[("market_event", "3 assets jumped in the same minute, of 4 active")] * 3,
        ("data_fault", "10.0 times the low"),
        ("market_event", "+20.0% from before"),
        ("market_event", "range of 5.0%"),
        ("data_fault", "None of the 2 nearby bars"),
    ]
    for (symbol, verdict, report), (expected_verdict, evidence) in zip(
        actual, expected, strict=True
    ):
        assert verdict == expected_verdict
        assert (
            f"{symbol} moved" in report and evidence in report and "null" not in report
        )


def test_three_simultaneous_jumps_in_large_market_are_data_faults(spark):
    rows = [bar(f"S{n}", 0, range_pct=25 * (n < 3)) for n in range(5003)]
    assert collect_explanations(spark, rows, "verdict") == [("data_fault",)] * 3


def test_bad_ticks_do_not_count_toward_market_event(spark):
    rows = [
        bar("A", 0, range_pct=900),
        bar("B", 0, range_pct=900),
        bar("C", 0, range_pct=25),
    ]
    assert collect_explanations(spark, rows, "verdict") == [("data_fault",)] * 3


def test_error_explanation_includes_failure_history(spark):
    current_results = [outcome("now", 60, 3), outcome("now", 60, 0, "not_null")]
    history = [outcome("a", 0, 1), outcome("b", 15, 0), outcome("c", 30, None)]
    history += [outcome("later", 75, 1), outcome("elsewhere", 45, 1, dataset="other")]
    tables = [
        make_df(spark, "check_results", rows) for rows in (current_results, history)
    ]
    [(summary, report)] = to_sorted_tuples(explain_errors(*tables), "summary", "report")
    assert (
        summary
        == "Likely data fault: fct_price_ticks.price_tick_id has repeated values: 3."
    )
    assert report.endswith(
        "failed in 1 of 2 recorded runs, last at 2026-03-02 23:00:00 UTC."
    )
