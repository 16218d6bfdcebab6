"""Queries that evaluate the moving average and its alerts against subsequent prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.analytics import backtest, execution, fit
from crossline.sources.tables import read_table


def period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert counts and error metrics across five moving average periods per ticker."""
    return fit.period_sweep(read_table(spark, data_dir, "bars"))


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the moving average's forecast errors with a naive last-close baseline."""
    return fit.forecast_errors(read_table(spark, data_dir, "bars"))


def reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next price change on the gap to the moving average, per ticker."""
    return fit.reversion_fit(read_table(spark, data_dir, "bars"))


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into streaks of closes above, below or equal to the moving average."""
    return fit.trend_spells(read_table(spark, data_dir, "bars"))


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, prices move in the signalled direction after an alert."""
    return backtest.signal_outcomes(read_table(spark, data_dir, "bars"))


def signal_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build round-trip trades by pairing each entry BUY alert with its exit SELL."""
    return backtest.compute_round_trips(read_table(spark, data_dir, "bars"))


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strategy's gain and maximum drawdown, with buy-and-hold gain as a benchmark."""
    return backtest.performance(read_table(spark, data_dir, "bars"))


def walk_forward_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week with the previous week's best period and compare it with the default."""
    return backtest.run_walk_forward(read_table(spark, data_dir, "bars"))


def alert_first_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each alert's execution price from the first trade after it became available."""
    bars = read_table(spark, data_dir, "bars")
    ticks = read_table(spark, data_dir, "ticks")
    return execution.match_alerts_to_trades(bars, ticks)


def intrabar_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first trade in each 30-minute bar that would trigger an alert if it were the close."""
    bars = read_table(spark, data_dir, "bars")
    ticks = read_table(spark, data_dir, "ticks")
    return execution.intrabar_crosses(bars, ticks)
