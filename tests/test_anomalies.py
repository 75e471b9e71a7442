from pytest import approx

from tests.compare import to_sorted_tuples
from tests.rows import at, bar, make_bars_df, make_df, trade_record
from tickloom.operators import anomalies


def jump(symbol: str, minute: int, range_pct: float = 25) -> dict:
    return bar(symbol, minute, range_pct=range_pct)


def test_session_spans_midnight_and_closes_after_five_minute_gap(spark):
    rows = [
        jump("A", 55),
        jump("A", 60, 50),
        jump("A", 60),
        jump("A", 61, 50),
        jump("A", 67),
    ]
    assert to_sorted_tuples(
        anomalies.sessionize_anomalies(make_bars_df(spark, *rows, bar("A", 64)))
    ) == [
        ("A", at(55), at(61), 3, 50, at(60)),
        ("A", at(67), at(67), 1, 25, at(67)),
    ]


def test_breadth_is_fraction_of_anomalous_symbols_per_asset_class(spark):
    rows = [
        jump("B", 0),
        jump("A", 0),
        bar("C", 0),
        bar("D", 0),
        bar("XUSDT", 0),
        bar("A", 1),
    ]
    breadth_df = anomalies.compute_anomaly_breadth(make_bars_df(spark, *rows))
    assert to_sorted_tuples(breadth_df) == [("acao", at(0), 4, 2, 0.5, "A", 25)]


def test_incidents_group_simultaneous_and_nearby_same_symbol_anomalies(spark):
    connected_jumps = [jump("A", 30), jump("A", 60), jump("B", 60), jump("B", 90)]
    isolated_jumps = [jump("B", 121), jump("C", 61)]
    incidents_df = anomalies.group_anomaly_incidents(
        make_bars_df(spark, *connected_jumps, *isolated_jumps)
    )
    assert to_sorted_tuples(incidents_df.drop("symbol", "window_start")) == [
        *[(at(30), at(90), 4, 2)] * 4,
        (at(61), at(61), 1, 1),
        (at(121), at(121), 1, 1),
    ]


def test_spike_requires_five_prior_bars_and_over_three_times_mean_volatility(spark):
    series = {
        "SPIKE": [1] * 5 + [4],
        "YOUNG": [1] * 4 + [9],
        "EDGE": [0.1] * 5 + [0.1 * 3],
    }
    rows = [
        bar(symbol, 57 + offset, price_volatility=volatility)
        for symbol, volatilities in series.items()
        for offset, volatility in enumerate(volatilities)
    ]
    spikes_df = anomalies.detect_volatility_spikes(make_bars_df(spark, *rows))
    assert to_sorted_tuples(spikes_df) == [("SPIKE", at(62), 4, 1, 5, 4, False)]


def test_tick_summary_distinguishes_bad_ticks_from_real_price_moves(spark):
    prices = {
        "FEW": [100, 125, 150],
        "MISPRINT": [100, 100, 101, 1000],
        "REAL": [100, 125] * 2,
    }
    trades = [
        trade_record(symbol, trade_id, str(price))
        for symbol in prices
        for trade_id, price in enumerate(prices[symbol])
    ]
    assert to_sorted_tuples(
        anomalies.summarise_anomaly_ticks(make_df(spark, "bronze_trades", trades))
    ) == [
        ("FEW", at(0), 50, 3, 125, 0, 2, None),
        ("MISPRINT", at(0), 900, 4, 100.5, 0, 3, approx(1)),
        ("REAL", at(0), 25, 4, 112.5, 0, 1, 25),
    ]
