"""Estimate the probability that an asset has a price jump before the next refresh."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, lit, log

from tickloom.functions.clock import MINUTE, add_interval
from tickloom.functions.market import JUMP_THRESHOLD_PCT
from tickloom.models.features import (
    FEATURES,
    LOOKBACK_MINUTES,
    TEST_DAYS,
    clamp,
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
from tickloom.session import checkpoint_df

# Added to the range to avoid log(0), since a single-tick bar has a range of zero.
_RANGE_FLOOR_PCT = 0.05
# A near-zero low price can make the range infinite, which would break model training.
_RANGE_CEILING_PCT = 1e6


def jump_risks(
    bars: DataFrame,
    horizon_minutes: int = 15,
    test_days: int = TEST_DAYS,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Score the latest ``test_days`` with a model trained on the preceding days.

    ``jump_ahead`` indicates whether a jump followed within the horizon, and ``risk`` is its
    probability from a logistic regression on trailing means of the log range. Minutes whose
    horizon overlaps the test period are excluded from training to prevent leakage.
    """
    log_range = log(clamp("range_pct", _RANGE_CEILING_PCT) + _RANGE_FLOOR_PCT)
    jump_count = count_if(col("range_pct") > threshold_pct).over(
        minute_range_window(1, horizon_minutes)
    )
    features_df = with_day_overlap(
        compute_minute_ranges(bars), before=LOOKBACK_MINUTES, after=horizon_minutes
    )
    features_df = features_df.withColumns(
        {**trailing_means(log_range), "jump_ahead": jump_count > 0}
    )
    features_df = checkpoint_df(drop_day_overlap(features_df))
    test_start = holdout_start(features_df, test_days)
    risk = _fit_logistic_regression(
        features_df.filter(
            add_interval("window_start", MINUTE, horizon_minutes) < test_start
        )
    )
    test_df = features_df.filter(col("window_start") >= test_start)
    return test_df.select("symbol", "window_start", "jump_ahead", risk.alias("risk"))


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    row_count, positive_count = train_df.select(
        count("*"), count_if("jump_ahead")
    ).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    labelled_df = assembled_df.select(
        "features", col("jump_ahead").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled_df)
    return 1 / (1 + exp(-linear_score(model.intercept, model.coefficients)))
