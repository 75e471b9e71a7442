"""Per-asset multivariate outlier detection on bar tick count, volume, range and volatility."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    element_at,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickloom.functions.columns import all_not_null, any_of
from tickloom.functions.market import (
    JUMP_THRESHOLD_PCT,
    has_cumulative_volume,
    range_pct,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.star import ASSET_MINUTE_KEY
from tickloom.session import checkpoint_df

# Each feature is conditioned on the preceding ones, so those most often missing come last.
PROFILE_FEATURES = ("ticks", "volume", "range", "volatility")

# With four normally distributed features, about 1 in 20,000 bars exceeds this distance.
OUTLIER_DISTANCE_THRESHOLD = 5.0

# Added to percentages to avoid log(0) for bars with no price movement.
_FLOOR_PCT = 0.05
# Added to each variance so that a constant or collinear feature cannot inflate the distance.
_VARIANCE_FLOOR = 0.01

# Replaces the logarithm of a non-positive value, which never occurs in a valid bar.
_INVALID_LOG_SENTINEL = -100.0
# Profiles exclude bars with a feature more than this many interquartile ranges from its median.
_GROSS_OUTLIER_DEVIATIONS = 6
# Symbols with fewer inlier bars than this fall back to the feed-level profile.
_MIN_PROFILE_BARS = 10

_PROFILE_KEY = ["feed", "symbol"]


def score_bar_outliers(
    bars: DataFrame,
    distance_threshold: float = OUTLIER_DISTANCE_THRESHOLD,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Score every bar that has a symbol and a minute against its source and symbol's profile.

    A profile is the mean and covariance of the log features of inlier bars (neither price jumps
    nor gross outliers in any feature), and ``score`` is the Mahalanobis distance from it. This
    detects unusual combinations of individually common values, such as high volume on few ticks.
    ``main_trait`` is the feature that contributes most to the score, and ``missed_by_rule`` flags
    ``unusual`` bars that are not price jumps. Symbols with few bars use their feed's profile.

    Invalid values, such as zero volume or a high below the low, score very high. Missing features
    contribute nothing: a single tick has no range, and quote volume is cumulative rather than
    per-minute.
    """
    features_df = bars.filter(all_not_null(*ASSET_MINUTE_KEY)).select(
        "source",
        *ASSET_MINUTE_KEY,
        coalesce("source", lit("")).alias("feed"),
        range_pct().alias("price_range_pct"),
        *[value.alias(name) for name, value in zip(PROFILE_FEATURES, _log_features())],
    )
    is_jump = (col("price_range_pct") > threshold_pct).eqNullSafe(True)
    profiles = checkpoint_df(_with_cholesky(_build_profiles(features_df, ~is_jump)))
    residuals_df = _with_whitened_residuals(
        lookup_join(features_df, profiles, _PROFILE_KEY)
    )

    squared_residuals = [
        F.pow(_whitened_residual(row), 2) for row in range(len(PROFILE_FEATURES))
    ]
    top_feature_position = array_position(
        array(*squared_residuals), greatest(*squared_residuals)
    ).cast("int")
    score = col("score")
    return residuals_df.withColumn("score", sqrt(sum(squared_residuals))).select(
        "source",
        *ASSET_MINUTE_KEY,
        "price_range_pct",
        score,
        when(
            score > 0, element_at(lit(list(PROFILE_FEATURES)), top_feature_position)
        ).alias("main_trait"),
        (score > distance_threshold).alias("unusual"),
        ((score > distance_threshold) & ~is_jump).alias("missed_by_rule"),
    )


def _log_features() -> list[Column]:
    def safe_log(value: Column, offset: float = 0.0) -> Column:
        is_valid = (value >= 0) & (value + offset > 0)
        return when(is_valid, log(value + offset)).when(
            ~is_valid, _INVALID_LOG_SENTINEL
        )

    volatility_pct = try_divide("price_volatility", "avg_price") * 100
    has_range = ~col("tick_count").eqNullSafe(1) | (range_pct() != 0)
    return [
        safe_log(col("tick_count")),
        when(~has_cumulative_volume(), safe_log(col("total_volume"))),
        when(col("min_price") <= 0, _INVALID_LOG_SENTINEL).when(
            has_range, safe_log(range_pct(), _FLOOR_PCT)
        ),
        safe_log(volatility_pct, _FLOOR_PCT),
    ]


def _build_profiles(features_df: DataFrame, is_eligible: Column) -> DataFrame:
    """Compute the moments of inlier bars per feed and symbol, with a feed-level fallback."""
    quartiles = [
        percentile_approx(name, [0.25, 0.5, 0.75]).alias(f"q_{name}")
        for name in PROFILE_FEATURES
    ]
    symbol_quartiles = checkpoint_df(features_df.groupBy(*_PROFILE_KEY).agg(*quartiles))

    def is_gross_outlier(name: str) -> Column:
        q1, median, q3 = (col(f"q_{name}")[i] for i in range(3))
        is_extreme = F.abs(col(name) - median) > _GROSS_OUTLIER_DEVIATIONS * greatest(
            q3 - q1, lit(0.5)
        )
        return (is_extreme | (col(name) == _INVALID_LOG_SENTINEL)).eqNullSafe(True)

    inliers = lookup_join(features_df, symbol_quartiles, _PROFILE_KEY)
    inliers = inliers.filter(
        is_eligible & ~any_of(map(is_gross_outlier, PROFILE_FEATURES))
    )
    symbol_moments = _compute_moments(inliers, _PROFILE_KEY).filter(
        col("moments.bars") >= _MIN_PROFILE_BARS
    )
    feed_moments = _compute_moments(inliers, ["feed"]).withColumnRenamed(
        "moments", "shared"
    )
    joined_df = symbol_quartiles.join(symbol_moments, _PROFILE_KEY, "left").join(
        feed_moments, "feed", "left"
    )
    profiles = joined_df.select(
        *_PROFILE_KEY, coalesce("moments", "shared").alias("moments")
    )
    return profiles.select(*_PROFILE_KEY, "moments.*").fillna(0.0)


def _compute_moments(features_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the bar count and the feature means, variances and covariances per key."""

    def covariance(first: str, second: str) -> Column:
        # Correlation uses bars with both features; each feature's scale uses all bars that have it.
        both_present = all_not_null(first, second)
        paired_var_product = var_pop(when(both_present, col(first))) * var_pop(
            when(both_present, col(second))
        )
        scale = sqrt(try_divide(var_pop(first) * var_pop(second), paired_var_product))
        return zeroifnull(covar_pop(first, second) * scale)

    moments = struct(
        count("*").alias("bars"),
        *[avg(name).alias(f"mean_{name}") for name in PROFILE_FEATURES],
        *[zeroifnull(var_pop(name)).alias(f"var_{name}") for name in PROFILE_FEATURES],
        *[
            covariance(*pair).alias("cov_" + "_".join(pair))
            for pair in combinations(PROFILE_FEATURES, 2)
        ],
    )
    return features_df.groupBy(keys).agg(moments.alias("moments"))


def _with_cholesky(profiles: DataFrame) -> DataFrame:
    """Add the entries of the lower Cholesky factor of each profile's covariance matrix."""
    for row, name in enumerate(PROFILE_FEATURES):
        for column, other in enumerate(PROFILE_FEATURES[: row + 1]):
            explained = sum(
                _cholesky_entry(row, k) * _cholesky_entry(column, k)
                for k in range(column)
            )
            if column == row:
                residual_variance = greatest(col(f"var_{name}") - explained, lit(0.0))
                entry = sqrt(residual_variance + _VARIANCE_FLOOR)
            else:
                entry = (col(f"cov_{other}_{name}") - explained) / _cholesky_entry(
                    column, column
                )
            profiles = profiles.withColumn(f"factor_{row}_{column}", entry)
    return profiles


def _with_whitened_residuals(df: DataFrame) -> DataFrame:
    """Add each feature's standardised residual, conditioned on the preceding features."""
    for row, name in enumerate(PROFILE_FEATURES):
        mean_shift = sum(
            _cholesky_entry(row, column) * _whitened_residual(column)
            for column in range(row)
        )
        residual = (col(name) - col(f"mean_{name}") - mean_shift) / _cholesky_entry(
            row, row
        )
        df = df.withColumn(f"surprise_{row}", zeroifnull(residual))
    return df


def _cholesky_entry(row: int, column: int) -> Column:
    return col(f"factor_{row}_{column}")


def _whitened_residual(row: int) -> Column:
    return col(f"surprise_{row}")
