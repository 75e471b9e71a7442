import pytest

from tests.compare import to_sorted_tuples
from tests.rows import at, make_df, trade_record
from tickloom.feeds import TRADES
from tickloom.operators.outliers import LEVELS_PER_TASK, sigma_clip_prices
from tickloom.operators.ticks import to_ticks

PRICES = {
    "EQUAL": [0.1] * 30,
    "LONE": [5],
    "MASKED": [99, 101] * 15 + [200, 10_000],
    "NEVER_DONE": [99, 101] * 15 + [1e3, 1e5, 1e7, 1e9],
}


@pytest.mark.parametrize("levels_per_task", [LEVELS_PER_TASK, 4, 0])
def test_single_task_and_distributed_sigma_clipping_match(spark, levels_per_task):
    trades = [
        trade_record(symbol, 1, str(price))
        for symbol in PRICES
        for price in PRICES[symbol]
    ]
    ticks_df = to_ticks(make_df(spark, "bronze_trades", trades), TRADES)
    clipped_df = sigma_clip_prices(
        ticks_df, max_rounds=3, levels_per_task=levels_per_task
    )
    assert to_sorted_tuples(clipped_df) == [
        ("EQUAL", at(0), 30, 30, 0, pytest.approx(0.1), 0.1, 0.1),
        ("LONE", at(0), 1, 1, 0, 5, 5, 5),
        ("MASKED", at(0), 32, 30, 2, 100, 99, 101),
        ("NEVER_DONE", at(0), 34, 31, 3, pytest.approx(4000 / 31), 99, 1000),
    ]
