import pytest

from tests.compare import to_sorted_tuples
from tests.rows import at, bar, make_bars_df, make_df, outcome
from tickloom.operators import audit, checks
from tickloom.operators.checks import DataQualityCheck
from tickloom.operators.star import (
    ASSETS,
    FACT,
    MINUTES,
    STAGING,
    Star,
    build_price_fact,
    build_staging_ticks,
)


def build_star_tables(spark, *rows):
    bars = make_bars_df(spark, *rows)
    return Star.of(bars).tables(build_staging_ticks(bars))


def failures(tables, suite=checks.CHECK_SUITE) -> dict:
    results = to_sorted_tuples(checks.count_failures(tables, suite))
    assert len(results) == len(suite)
    return {
        (table, column, name): count
        for table, column, name, _, count in results
        if count
    }


def test_valid_star_schema_passes_all_checks(spark):
    assert len(set(checks.CHECK_SUITE)) == 19
    assert (
        failures(build_star_tables(spark, bar("A", 0), bar("A", 1), bar("B", 0))) == {}
    )


def test_detects_duplicates_nulls_and_price_jumps(spark):
    duplicate_bars = [bar("A", 0), bar("A", 0), bar("A", 0, source="alphavantage")]
    incomplete_bars = [
        bar(None, 0),
        bar(None, 1),
        bar("B", None),
        bar("B", 0, price=None),
    ]
    tables = build_star_tables(
        spark, *duplicate_bars, *incomplete_bars, bar("C", 0, range_pct=11)
    )
    assert failures(tables) == {
        (STAGING, "price_tick_id", "unique"): 1,
        (STAGING, "symbol", "not_null"): 2,
        (STAGING, "window_start", "not_null"): 1,
        (STAGING, "avg_price", "not_null"): 1,
        (ASSETS, "symbol", "not_null"): 1,
        (FACT, "price_tick_id", "unique"): 1,
        (FACT, "ativo_id", "not_null"): 2,
        (FACT, "tempo_id", "not_null"): 1,
        (FACT, "avg_price", "not_null"): 1,
        (FACT, "price_range_pct", "price_jump"): 1,
    }
    duplicates = checks.find_unique_violations(tables)
    assert to_sorted_tuples(duplicates, "table_name", "occurrences") == [
        (FACT, 3),
        (STAGING, 3),
    ]
    assert checks.find_null_violations(tables).count() == 9


def test_detects_stale_and_duplicated_dimensions(spark):
    tables = build_star_tables(spark, bar("A", 0), bar("B", 0), bar("B", 1))
    stale = build_star_tables(spark, bar("A", 0))
    tables |= {ASSETS: stale[ASSETS].union(stale[ASSETS]), MINUTES: stale[MINUTES]}
    assert failures(tables) == {
        (ASSETS, "ativo_id", "unique"): 1,
        (ASSETS, "symbol", "unique"): 1,
        (FACT, "ativo_id", "relationships"): 2,
        (FACT, "tempo_id", "relationships"): 1,
    }
    orphans = checks.find_relationship_violations(tables)
    assert to_sorted_tuples(orphans, "column_name") == [
        ("ativo_id",),
        ("ativo_id",),
        ("tempo_id",),
    ]


def test_supports_custom_check_suite(spark):
    suite = [
        DataQualityCheck(FACT, "tick_count", "unique"),
        DataQualityCheck(FACT, "price_volatility", "not_null"),
    ]
    assert failures(build_star_tables(spark, bar("A", 0), bar("A", 1)), suite) == {
        (FACT, "tick_count", "unique"): 1,
        (FACT, "price_volatility", "not_null"): 2,
    }


@pytest.mark.parametrize(
    "name, parent", [("odd", None), ("relationships", None), ("unique", FACT)]
)
def test_rejects_invalid_check_definitions(name, parent):
    with pytest.raises(ValueError):
        DataQualityCheck(FACT, "ativo_id", name, parent)


def test_price_jump_requires_unrounded_range_strictly_above_threshold(spark):
    price_ranges = [(100.0, 110.0), (1.0, 1.1), (0.0, 4.0), (None, 4.0), (100.0, 106.0)]
    rows = [bar("A", 0, low, max_price=high) for low, high in price_ranges]
    fact = build_price_fact(make_bars_df(spark, *rows))
    assert to_sorted_tuples(checks.find_price_jumps(fact), "price_range_pct") == [
        (10.000000000000009,)
    ]
    assert checks.find_price_jumps(fact, threshold_pct=5).count() == 3


def test_failed_checks_never_fall_back_to_an_older_run(spark):
    rows = [outcome("z", 0, 5), outcome("a", 15, None), outcome("a", 15, 0, "not_null")]
    rows += [
        outcome("b", 0, 1, dataset="dev"),
        *[outcome("c", 0, 2, dataset="dev")] * 2,
    ]
    check_results = make_df(spark, "check_results", rows)
    assert to_sorted_tuples(
        audit.failed_checks(check_results), "run_id", "failures"
    ) == [("c", 2)]
    assert to_sorted_tuples(
        audit.failed_checks(check_results, "z"), "run_id", "failures"
    ) == [("z", 5)]


def test_failure_streak_continues_across_runs_with_null_results(spark):
    failure_counts = [0, 2, None, 9, 1, 0, 0, 4]
    rows = [outcome(f"run{n}", 45 * n, count) for n, count in enumerate(failure_counts)]
    streaks = audit.find_failure_streaks(make_df(spark, "check_results", rows * 2))
    columns = (
        "first_run_id",
        "last_failed_at",
        "runs",
        "peak_failures",
        "recovered_at",
    )
    assert to_sorted_tuples(streaks, *columns) == [
        ("run1", at(180), 3, 9, at(225)),
        ("run7", at(315), 1, 4, None),
    ]
