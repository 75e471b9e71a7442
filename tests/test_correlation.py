import numpy as np
import pytest

from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.odd_market import generate_dirty_market_data
from tests.rows import DAY_MINUTES, bar, make_bars_df, write_tables
from tickloom.operators.correlation import correlated_groups, correlated_peers
from tickloom.queries.market_sql import CORRELATED_ASSET_GROUPS, CORRELATED_PEERS
from tickloom.sources.inputs import read_bars


def make_quarter_hour_bars(symbol: str, returns) -> list[dict]:
    prices = np.exp(np.cumsum([0, *returns]))
    return [bar(symbol, 15 * period, price) for period, price in enumerate(prices)]


@pytest.mark.parametrize(
    "operator, statement",
    [
        (correlated_peers, CORRELATED_PEERS),
        (correlated_groups, CORRELATED_ASSET_GROUPS),
    ],
    ids=["peers", "groups"],
)
def test_blockwise_correlation_matches_all_pairs_sql(
    spark, tmp_path, operator, statement
):
    data_dir = write_tables(
        tmp_path, price_aggregates=generate_dirty_market_data(2)["price_aggregates"]
    )
    expected = run_sql(statement, data_dir)
    assert expected.num_rows >= 10
    assert_same_rows(operator(read_bars(spark, data_dir), block_symbols=2), expected)


@pytest.mark.parametrize("block_symbols", [4, 100])
def test_sums_accumulate_across_months_with_changing_symbols(
    spark, tmp_path, block_symbols
):
    rng = np.random.default_rng(1)
    rows = [
        bar(f"S{symbol_index}", day * DAY_MINUTES + 15 * period, rng.lognormal())
        for day in range(0, 240, 20)
        for symbol_index in rng.choice(14, 6, replace=False)
        for period in range(7)
    ]
    session = spark.newSession()
    data_dir = write_tables(tmp_path, price_aggregates=rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    expected = run_sql(CORRELATED_PEERS, data_dir)
    assert expected.num_rows >= 30
    peers = correlated_peers(read_bars(session, data_dir), block_symbols=block_symbols)
    assert_same_rows(peers, expected)


def test_constant_and_short_series_have_no_peers(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, 10)
    rows = make_quarter_hour_bars("UP", returns) + make_quarter_hour_bars(
        "DOWN", -returns
    )
    rows += make_quarter_hour_bars("SHORT", returns[:9]) + make_quarter_hour_bars(
        "FLAT", np.zeros(10)
    )
    rows += [bar("DOUBLING", 15 * period, 2.0**period) for period in range(11)]
    assert to_sorted_tuples(correlated_peers(make_bars_df(spark, *rows))) == [
        ("DOWN", 1, "UP", pytest.approx(-1), 10),
        ("UP", 1, "DOWN", pytest.approx(-1), 10),
    ]


def test_groups_include_transitively_linked_symbols(spark):
    returns_a, returns_c, returns_d = np.random.default_rng(1).normal(0, 0.01, (3, 400))
    series = {
        "A": returns_a,
        "B": returns_a + returns_c,
        "C": returns_c,
        "D": returns_d,
    }
    rows = [
        row
        for symbol, returns in series.items()
        for row in make_quarter_hour_bars(symbol, returns)
    ]
    groups = correlated_groups(make_bars_df(spark, *rows, bar("E", 0)))
    assert to_sorted_tuples(groups) == [(symbol, "A", 3) for symbol in "ABC"] + [
        ("D", "D", 1),
        ("E", "E", 1),
    ]
