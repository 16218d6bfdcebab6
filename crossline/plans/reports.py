"""Queries for the dashboard and market-wide reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.analytics import co_signals, dashboard, market
from crossline.jobs.alert_summaries import store_alert_summaries
from crossline.operators.bars import filter_usable_bars
from crossline.operators.signals import alerts
from crossline.sources.tables import read_table
from crossline.sources.workspace import create_scratch_folder

_ALERT = ("bar_id", "datetime", "status", "close", "mms")


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest bar with its moving average and current status."""
    latest_bars = dashboard.latest_status(read_table(spark, data_dir, "bars"))
    return latest_bars.select("ticker", *_ALERT, "periodo_mms")


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest alerts for each ticker."""
    latest_alerts = dashboard.recent_alerts(alerts(read_table(spark, data_dir, "bars")))
    return latest_alerts.select("ticker", "recency", *_ALERT)


def recent_alerts_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest alerts across all tickers."""
    latest_alerts = dashboard.get_latest_market_alerts(
        alerts(read_table(spark, data_dir, "bars"))
    )
    return latest_alerts.select("recency", "ticker", *_ALERT)


def watchlist_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest alerts for each watchlist, across its tickers."""
    all_alerts = alerts(read_table(spark, data_dir, "bars"))
    digest = dashboard.watchlist_digest(
        all_alerts, read_table(spark, data_dir, "watchlists")
    )
    return digest.select("watchlist_id", "recency", "ticker", *_ALERT)


def error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and RMSE of the close against its moving average, per ticker and overall."""
    return dashboard.error_metrics(read_table(spark, data_dir, "bars"))


def trend_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the series for long-range charts, keeping daily extremes and every alert."""
    points = dashboard.downsample_chart_points(read_table(spark, data_dir, "bars"))
    return points.select("bar_id", "ticker", "datetime", "close", "mms", "status")


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers above, below and crossing their moving average at each bar timestamp."""
    return market.market_breadth(read_table(spark, data_dir, "bars"))


def top_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers per day whose final close deviates most from their moving average."""
    return market.top_deviations(read_table(spark, data_dir, "bars"))


def deviation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantiles of the deviation between the close and its moving average."""
    return market.compute_deviation_quantiles(read_table(spark, data_dir, "bars"))


def alerting_tickers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of alerting tickers per day, week and month from stored daily sketches."""
    bars = read_table(spark, data_dir, "bars")
    return market.roll_up_alert_summaries(
        store_alert_summaries(bars, create_scratch_folder(spark, "summaries"))
    )


def most_traded_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tickers that account for about 1% or more of a day's trade feed."""
    return market.find_most_traded_tickers(read_table(spark, data_dir, "ticks"))


def co_signal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs that share a watchlist and whose alerts frequently co-occur."""
    all_alerts = alerts(read_table(spark, data_dir, "bars"))
    return co_signals.find_linked_pairs(
        all_alerts, read_table(spark, data_dir, "watchlists")
    )


def co_signal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components linked by co-occurring alerts."""
    bars = read_table(spark, data_dir, "bars")
    watchlists = read_table(spark, data_dir, "watchlists")
    return co_signals.cluster_tickers(
        filter_usable_bars(bars), alerts(bars), watchlists
    )
