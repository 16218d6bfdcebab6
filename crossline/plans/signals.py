"""Queries that compute moving average crossover signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.functions.crossing import Average, is_alert
from crossline.operators.bars import build_bar_series, filter_lookback_window
from crossline.operators.cooldown import apply_cooldown
from crossline.operators.signals import (
    compute_dual_average_signals,
    compute_ema_signals,
    compute_interval_signals,
    label,
    signals,
    trade_signals,
    with_previous_bar,
)
from crossline.settings import PERIOD
from crossline.sources.tables import read_table

_BAR = ("bar_id", "ticker", "datetime")


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each usable historical bar with its 20-bar moving average and BUY, SELL, HOLD or NEUTRO."""
    return signals(read_table(spark, data_dir, "bars"))


def trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and moving average for the trend chart."""
    return signals(read_table(spark, data_dir, "bars")).select(*_BAR, "close", "mms")


def full_window_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BUY, SELL or HOLD from full 20-bar windows only, to avoid alerts during warm-up."""
    labelled = signals(
        read_table(spark, data_dir, "bars"), min_periods=PERIOD, mark_last=False
    )
    return labelled.select(*_BAR, "close", "mms", "status")


def crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crossover with the previous bar's timestamp, close and moving average."""
    events = with_previous_bar(read_table(spark, data_dir, "bars")).where(is_alert())
    return events.select(
        *_BAR, "status", "close", "mms", "prev_datetime", "prev_close", "prev_mms"
    )


def lookback_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the last five days of bars as a single run, excluding earlier bars from the moving average."""
    return signals(filter_lookback_window(read_table(spark, data_dir, "bars")))


def tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crossover signals for individual trades, without resampling."""
    return trade_signals(
        read_table(spark, data_dir, "ticks").select("seq", "ticker", "ts", "price")
    )


def multi_interval_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to hourly, two-hour and daily bars and compute signals separately for each interval."""
    return compute_interval_signals(read_table(spark, data_dir, "bars"))


def dual_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crossovers of the 5-bar and 20-bar averages, which are less noisy than price crossovers."""
    crossovers = compute_dual_average_signals(
        read_table(spark, data_dir, "bars")
    ).where(is_alert())
    return crossovers.select(*_BAR, "status", "close", "fast_mms", "mms")


def ema_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crossover signals against a 20-period exponential moving average."""
    labelled = compute_ema_signals(read_table(spark, data_dir, "bars"))
    return labelled.select(*_BAR, "close", "ema", "status")


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts with a two-hour cooldown per ticker after each sent alert."""
    alerts = label(
        build_bar_series(read_table(spark, data_dir, "bars")), Average()
    ).where(is_alert())
    return apply_cooldown(alerts, [*_BAR, "status", "close"])
