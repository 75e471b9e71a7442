"""Forecast each asset's price range for the next minute."""

import sys

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, least, lit, log1p

from tickloom.functions.clock import MINUTE, add_interval
from tickloom.models.features import (
    FEATURES,
    LOOKBACK_MINUTES,
    TEST_DAYS,
    linear_score,
    holdout_start,
    trailing_means,
)
from tickloom.operators.anomalies import compute_minute_ranges
from tickloom.operators.sequences import (
    minute_range_window,
    with_day_overlap,
    drop_day_overlap,
)
from tickloom.session import cached, checkpoint_df

_IRLS_ITERATIONS = 3
_MIN_RESIDUAL = 0.01


def forecast_ranges(bars: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecast the latest ``test_days`` with a model trained on the preceding days.

    Returns one row per test minute that has a range and a ``next_range_pct``. The model is a
    median regression on trailing means of the range, so it minimises absolute error. Ranges are
    log-transformed so that bad ticks cannot dominate while volatile periods stay distinguishable.
    """
    features_df = with_day_overlap(
        compute_minute_ranges(bars), before=LOOKBACK_MINUTES, after=1
    ).withColumns(
        {
            **trailing_means(_log_range("range_pct")),
            "next_range_pct": F.max("range_pct").over(minute_range_window(1, 1)),
        }
    )
    features_df = checkpoint_df(drop_day_overlap(features_df))
    test_start = holdout_start(features_df, test_days)
    labelled_df = features_df.filter(col("next_range_pct").isNotNull())
    forecast = _fit_median_regression(
        labelled_df.filter(add_interval("window_start", MINUTE) < test_start)
    )
    return labelled_df.filter(col("window_start") >= test_start).select(
        "symbol",
        "window_start",
        "range_pct",
        "next_range_pct",
        _clamp_to_finite(expm1(forecast)).alias("forecast_pct"),
    )


def _clamp_to_finite(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(sys.float_info.max))


def _log_range(range_column: str) -> Column:
    return log1p(_clamp_to_finite(col(range_column)))


def _fit_median_regression(train_df: DataFrame) -> Column:
    """Fit by iteratively reweighted least squares (IRLS), starting from the features' mean."""
    forecast = linear_score(0.0, [1 / len(FEATURES)] * len(FEATURES))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    label = _log_range("next_range_pct").alias("label")
    with cached(assembled_df.select(*FEATURES, "features", label)) as labelled_df:
        row_count, label_range = labelled_df.select(
            count("*"), F.max("label") - F.min("label")
        ).first()
        if row_count <= len(FEATURES) or not label_range:
            return forecast
        regression = LinearRegression(
            solver="normal", weightCol="weight", regParam=1e-6
        )
        for _ in range(_IRLS_ITERATIONS):
            residual = greatest(F.abs(col("label") - forecast), lit(_MIN_RESIDUAL))
            model = regression.fit(labelled_df.withColumn("weight", 1 / residual))
            forecast = linear_score(model.intercept, model.coefficients)
    return forecast
