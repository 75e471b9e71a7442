import random

import pytest

from tests import rows
from tests.compare import assert_same_rows, run_sql
from tests.load import measure_max_shuffle_reads
from tickloom.queries import monitoring, monitoring_sql


def make_volume_bars(sample_volume, days, bars_per_day: int) -> list[dict]:
    """Generate bars with synthetic volumes drawn from `sample_volume`."""
    rng = random.Random(1)
    return [
        rows.bar("A", day * rows.DAY_MINUTES)
        | {"total_volume": float(sample_volume(rng))}
        for day in days
        for _ in range(bars_per_day)
    ]


@pytest.mark.parametrize(
    "volume",
    [
        lambda rng: rng.choice([-1, 0, 1]) * rng.uniform(1, 1.03),
        lambda rng: 7 + rng.randrange(200) * 1e-9,
    ],
    ids=["signs", "one block"],
)
def test_drift_is_exact_for_tightly_clustered_values(spark, tmp_path, volume):
    data_dir = rows.write_tables(
        tmp_path, price_aggregates=make_volume_bars(volume, [0, 1, 7, 8, 20], 300)
    )
    expected = run_sql(monitoring_sql.SILVER_DRIFT_MONITOR, data_dir)
    assert_same_rows(monitoring.silver_drift_monitor(spark, data_dir), expected)


def test_values_are_not_reshuffled_per_comparison_date(spark, tmp_path):
    bars = make_volume_bars(lambda rng: rng.uniform(1, 4), range(8), 2000)

    def drift(session, data_dir):
        session.conf.set("spark.sql.shuffle.partitions", "1")
        return monitoring.silver_drift_monitor(session, data_dir)

    data_dir = rows.write_tables(tmp_path, price_aggregates=bars)
    assert 0 < measure_max_shuffle_reads(spark, data_dir, [drift])["drift"] < len(bars)
