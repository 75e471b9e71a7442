"""Queries for price analytics, anomaly detection and ML models."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import TRADES
from tickloom.models.forecast import forecast_ranges
from tickloom.models.regimes import cluster_market_regimes
from tickloom.models.risk import jump_risks
from tickloom.models.unusual import score_bar_outliers
from tickloom.operators import anomalies, correlation, outliers, prices, sketches
from tickloom.sources.inputs import read_bars, read_table, read_ticks


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5, 15 and 60-minute moving averages per asset.

    The windows are time-based, so missing minutes are skipped without extending the window.
    """
    return prices.compute_moving_averages(read_bars(spark, data_dir))


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each asset's price to a minute grid, forward-filling up to 15 minutes per gap.

    This aligns assets minute by minute; the limit keeps stale prices from appearing current.
    """
    return prices.forward_fill_prices(read_bars(spark, data_dir))


def between_bar_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price changes of more than 10% between consecutive bars.

    The price-jump check misses these because it only tests the range within each bar.
    """
    return prices.detect_inter_bar_jumps(read_bars(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five assets by absolute percentage change per day and asset class."""
    return prices.rank_daily_top_movers(read_bars(spark, data_dir))


def daily_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility and maximum drawdown per asset.

    Unlike bar volatility, which is in price units, these metrics are comparable across assets.
    """
    return prices.compute_daily_realized_volatility(read_bars(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility and standardized returns per asset.

    Each return is scored against the preceding volatility estimate instead of a fixed threshold.
    """
    return prices.compute_ewma_volatility(read_bars(spark, data_dir))


def outlier_clipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly trade price statistics after removing outliers by sigma clipping.

    Clipping is iterative because a large outlier can mask a smaller one.
    """
    hourly_stats = outliers.sigma_clip_prices(read_ticks(spark, data_dir, [TRADES]))
    return hourly_stats.withColumnRenamed("window_start", "hour_start")


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's top three peers by return correlation.

    An anomaly is more likely a data error if the asset's peers were stable at the time.
    """
    return correlation.correlated_peers(read_bars(spark, data_dir))


def correlated_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets with correlated returns.

    The groups give a finer classification than the symbol suffix.
    """
    return correlation.correlated_groups(read_bars(spark, data_dir))


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each asset's anomalies into episodes.

    An event that spans several minutes then raises a single alert.
    """
    return anomalies.sessionize_anomalies(read_bars(spark, data_dir))


def anomaly_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of active assets with a price jump per asset class and minute.

    A widespread jump indicates a market event, while an isolated one may be a data error.
    """
    return anomalies.compute_anomaly_breadth(read_bars(spark, data_dir))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each anomaly to an incident that groups related anomalies across assets and time.

    An incident needs to be diagnosed only once.
    """
    return anomalies.group_anomaly_incidents(read_bars(spark, data_dir))


def anomaly_tick_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each anomalous trade bar's ticks to distinguish a bad tick from a real move."""
    return anomalies.summarise_anomaly_ticks(
        read_table(spark, data_dir, "bronze_trades")
    )


def volatility_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes where volatility exceeds three times the asset's rolling baseline.

    Each row flags whether the spike coincides with a price jump.
    """
    return anomalies.detect_volatility_spikes(read_bars(spark, data_dir))


def approx_range_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each asset's minute range to calibrate the anomaly threshold."""
    return sketches.profile_range_thresholds(read_bars(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual next-minute price ranges for the last two days.

    The model is trained on the earlier days and provides a baseline for evaluating anomalies.
    """
    return forecast_ranges(read_bars(spark, data_dir))


def anomaly_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price jump within 15 minutes, alongside the actual outcome.

    The model scores the last two days and is trained on the earlier ones. Its predictions
    identify the assets to monitor until the next refresh.
    """
    return jump_risks(read_bars(spark, data_dir))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster asset-hours into four market regimes, from low to high volatility.

    An anomaly is more suspicious in a low-volatility hour than in a high-volatility one.
    """
    return cluster_market_regimes(read_bars(spark, data_dir))


def unusual_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's outlier score within its asset and flag outliers the 10% rule misses.

    The score combines tick count, volume, range and volatility.
    """
    return score_bar_outliers(read_bars(spark, data_dir))
