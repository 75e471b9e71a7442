import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, records, to_sorted_tuples
from tests.rows import DAY_MINUTES, at, bar, make_bars_df
from tickloom.models.forecast import forecast_ranges
from tickloom.models.regimes import cluster_market_regimes
from tickloom.models.risk import jump_risks
from tickloom.models.unusual import score_bar_outliers
from tickloom.operators.anomalies import compute_minute_ranges
from tickloom.sources.inputs import read_bars

EDGE_CASE_BARS = [
    bar(None, 0),
    bar("A", None),
    bar("A", 1, 0.0),
    bar("A", 2, None),
    bar("", 3, 9, -50),
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def supplied(request, spark, data_root):
    return read_bars(spark, str(data_root / request.param))


def table(df) -> pd.DataFrame:
    return pd.DataFrame(records(df))


def make_volatility_regime_bars(days: int = 4) -> list[dict]:
    """Build five hours of bars a day, alternating low volatility (no jumps) and high volatility."""
    rng, log_means = np.random.default_rng(1), (-2, 1)
    return [
        bar(
            symbol,
            day * DAY_MINUTES + minute,
            range_pct=rng.lognormal(log_means[minute // 50 % 2]),
        )
        for symbol in "AB"
        for day in range(days)
        for minute in range(60, 360)
    ]


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    positives = predictions.jump_ahead.sum()
    negatives = (~predictions.jump_ahead).sum()
    return (
        (
            predictions.risk.rank()[predictions.jump_ahead].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )


def test_forecast_beats_last_range_and_training_median_baselines(supplied):
    predictions = table(forecast_ranges(supplied))
    ranges = table(compute_minute_ranges(supplied))
    test_start = ranges.window_start.max().normalize() - pd.Timedelta(days=1)
    next_ranges = ranges.assign(
        window_start=ranges.window_start - pd.Timedelta(minutes=1)
    )
    test_ranges = ranges[ranges.window_start >= test_start]
    expected_pairs = test_ranges.merge(next_ranges, on=["symbol", "window_start"])
    assert sorted(predictions.values[:, :4].tolist()) == sorted(
        expected_pairs.values.tolist()
    )

    def compute_mae(forecast) -> float:
        return (forecast - predictions.next_range_pct).abs().mean()

    training_median = ranges.range_pct[ranges.window_start < test_start].median()
    assert (predictions.forecast_pct >= 0).all()
    assert compute_mae(predictions.forecast_pct) < min(
        compute_mae(predictions.range_pct), compute_mae(training_median)
    )


def test_risk_model_meets_minimum_auc_on_holdout(supplied):
    predictions = table(jump_risks(supplied))
    assert predictions.risk.between(0, 1).all()
    assert compute_roc_auc(predictions) >= 0.6


def test_risk_model_learns_volatility_regimes_despite_edge_case_bars(spark):
    assert (
        compute_roc_auc(
            table(
                jump_risks(
                    make_bars_df(spark, *make_volatility_regime_bars(), *EDGE_CASE_BARS)
                )
            )
        )
        > 0.7
    )


def test_fifteen_minutes_before_jump_are_labeled_positive(spark):
    rows = [bar("A", minute) for minute in (49, 50, 64, 66)] + [
        bar("A", 65, range_pct=20)
    ]
    labels = to_sorted_tuples(
        jump_risks(make_bars_df(spark, *rows)), "window_start", "jump_ahead"
    )
    assert [label for _, label in labels] == [False, True, True, False, False]


@pytest.mark.parametrize(
    "model, output", [(forecast_ranges, "forecast_pct"), (jump_risks, "risk")]
)
def test_predictions_have_no_lookahead_bias(spark, model, output):
    cutoff = at(2 * DAY_MINUTES + 200)
    modified_rows = [
        row | {"max_price": 150.0} if row["window_start"] > cutoff else row
        for row in make_volatility_regime_bars()
    ]
    original_df, modified_df = (
        model(make_bars_df(spark, *rows, *EDGE_CASE_BARS))
        .where(f"window_start <= timestamp '{cutoff}Z'")
        .select("symbol", "window_start", output)
        for rows in (make_volatility_regime_bars(), modified_rows)
    )
    assert original_df.count() == 2 * 141
    assert_same_rows(modified_df, original_df)


def test_regimes_are_compact_clusters_ordered_by_volatility(supplied):
    hourly_regimes = table(cluster_market_regimes(supplied))
    features = np.log1p(hourly_regimes[["avg_range_pct", "max_range_pct"]]).assign(
        minutes=hourly_regimes.minutes
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(hourly_regimes.regime).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert hourly_regimes.groupby("regime").avg_range_pct.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == hourly_regimes.regime).mean() >= 0.95
    assert (
        squared_distances[hourly_regimes.index, hourly_regimes.regime].sum()
        <= (features.values**2).sum() / 2
    )


def test_regime_ids_are_contiguous_with_fewer_distinct_points_than_clusters(spark):
    rows = [bar("A", 0, range_pct=50), bar("B", 0), bar("C", 0), *EDGE_CASE_BARS]
    regimes_df = cluster_market_regimes(make_bars_df(spark, *rows))
    assert to_sorted_tuples(regimes_df, "symbol", "regime") == [
        ("A", 1),
        ("B", 0),
        ("C", 0),
    ]


def test_flags_multivariate_outlier_with_individually_typical_features(spark):
    rng = np.random.default_rng(1)

    def make_typical_bar(minute: int, tick_count: int) -> dict:
        noise = rng.lognormal(0, 0.1, 3)
        activity_fields = {
            "tick_count": tick_count,
            "total_volume": tick_count * noise[2],
        }
        return bar(
            "A",
            minute,
            range_pct=noise[0],
            price_volatility=noise[1],
            **activity_fields,
        )

    rows = [
        make_typical_bar(minute, int(rng.integers(5, 100))) for minute in range(500)
    ]
    rows += [
        make_typical_bar(500, 6) | {"total_volume": 90.0},
        make_typical_bar(501, 50) | {"max_price": 130.0},
    ]
    scores_df = score_bar_outliers(
        make_bars_df(spark, *rows, bar("NEW", 0), *EDGE_CASE_BARS[:2])
    )
    assert scores_df.count() == 503
    assert to_sorted_tuples(
        scores_df.where("unusual"), "window_start", "missed_by_rule"
    ) == [
        (at(500), True),
        (at(501), False),
    ]


def test_outliers_are_rare_and_most_jumps_score_above_p95(supplied):
    scores = table(score_bar_outliers(supplied))
    jumps = scores[scores.price_range_pct > 10]
    assert scores.missed_by_rule.any()
    assert scores.unusual.mean() < 0.02
    assert (jumps.score > scores.score.quantile(0.95)).mean() > 0.8


def test_scores_match_mahalanobis_distance_over_available_features(spark):
    rng = np.random.default_rng(1)
    tick_counts = rng.integers(2, 400, 300)
    volumes = tick_counts * rng.lognormal(0, 1, 300)
    range_pcts = rng.uniform(0, 9, 300)
    rows = [
        bar(
            "A", minute, range_pct=range_pct, tick_count=int(count), total_volume=volume
        )
        for minute, (count, volume, range_pct) in enumerate(
            zip(tick_counts, volumes, range_pcts)
        )
    ]
    features = np.log([tick_counts, volumes, range_pcts + 0.05])
    features -= features.mean(axis=1, keepdims=True)
    covariance = np.cov(features, bias=True) + 0.01 * np.eye(3)
    distances = np.sqrt((features * np.linalg.solve(covariance, features)).sum(axis=0))
    scores = to_sorted_tuples(
        score_bar_outliers(make_bars_df(spark, *rows, *EDGE_CASE_BARS[:2])),
        "window_start",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(distances)


def test_flags_invalid_and_extreme_bars_including_single_bar_symbols(spark):
    def make_typical_bar(symbol: str, minute: int, **overrides) -> dict:
        activity_fields = {
            "tick_count": 50 + minute % 7,
            "total_volume": 50.0 + minute % 11,
        }
        return (
            bar(symbol, minute, range_pct=0.5 + minute % 3 / 10, **activity_fields)
            | overrides
        )

    outliers = [
        make_typical_bar("A", 300 + n, total_volume=volume)
        for n, volume in enumerate([0.001, 0.0, -5.0])
    ]
    outliers += [
        make_typical_bar("A", 303, max_price=50.0),
        make_typical_bar("B", 304, total_volume=1e12),
    ]
    outliers += [
        bar("LONE", 305, range_pct=800),
        make_typical_bar("THIN", 306, total_volume=1e6),
    ]
    rows = [make_typical_bar("A", minute) for minute in range(200)] + [
        make_typical_bar("B", n) for n in range(24)
    ]
    flagged_df = score_bar_outliers(
        make_bars_df(spark, *rows, make_typical_bar("NEW", 0), *outliers)
    ).where("unusual")
    assert to_sorted_tuples(flagged_df, "window_start") == [
        (row["window_start"],) for row in outliers
    ]


def test_forecast_distinguishes_high_volatility_levels(spark):
    rng = np.random.default_rng(1)
    rows = [
        bar(
            str(level),
            day * DAY_MINUTES + minute,
            range_pct=level * rng.lognormal(0, 0.1),
        )
        for level in (1, 4, 9)
        for day in range(3)
        for minute in range(60, 200)
    ]
    forecasts = (
        table(forecast_ranges(make_bars_df(spark, *rows)))
        .groupby("symbol")
        .forecast_pct
    )
    assert list(forecasts.median()) == pytest.approx([1, 4, 9], rel=0.1)
