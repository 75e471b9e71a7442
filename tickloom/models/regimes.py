"""Cluster asset-hours into market regimes, ordered from low to high volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tickloom.functions.clock import HOUR, floor_time
from tickloom.operators.anomalies import compute_minute_ranges
from tickloom.session import checkpoint_df


def cluster_market_regimes(
    bars: DataFrame, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each asset-hour a k-means ``regime``, numbered by ascending mean range."""
    hourly_stats = checkpoint_df(
        compute_minute_ranges(bars)
        .filter(col("range_pct") >= 0)
        .groupBy("symbol", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("minutes"),
            avg("range_pct").alias("avg_range_pct"),
            F.max("range_pct").alias("max_range_pct"),
        )
    )
    if hourly_stats.isEmpty():
        return hourly_stats.withColumn("regime", lit(0))
    features = [log1p("avg_range_pct"), log1p("max_range_pct"), col("minutes")]
    features_df = hourly_stats.withColumn(
        "features", array_to_vector(_standardise_features(hourly_stats, features))
    )
    clustered_df = (
        KMeans(k=num_regimes, seed=seed, maxIter=100, tol=1e-3)
        .fit(features_df)
        .transform(features_df)
    )

    cluster_means = clustered_df.groupBy("prediction").agg(
        avg("avg_range_pct").alias("mean")
    )
    sorted_cluster_ids = [
        row.prediction
        for row in cluster_means.orderBy("mean", "prediction").take(num_regimes)
    ]
    regime = array_position(lit(sorted_cluster_ids), col("prediction")) - 1
    return clustered_df.select(
        *hourly_stats.columns, regime.cast("int").alias("regime")
    )


def _standardise_features(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features' z-scores over ``df``. Constant features become 0."""
    moments = df.select(
        [struct(avg(feature), stddev_pop(feature)) for feature in features]
    )
    return array(
        *[
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(features, moments.first())
        ]
    )
