"""Queries that train and apply ML models on archived bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.models.bad_quotes import detect_bad_quotes, find_distorted_signals
from crossline.models.next_alert import evaluate_alert_model
from crossline.models.next_close import evaluate_close_model
from crossline.models.ticker_types import behaviour, cluster_tickers
from crossline.sources.tables import read_table
from crossline.sources.workspace import create_scratch_folder


def next_close_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next close over the final week, using a model trained on earlier weeks."""
    return evaluate_close_model(
        read_table(spark, data_dir, "bars"), _model_path(spark)
    ).scored


def next_alert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-bar alert probabilities over the final week, using a model trained on earlier weeks."""
    return evaluate_alert_model(
        read_table(spark, data_dir, "bars"), _model_path(spark)
    ).scored


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by their behaviour relative to the moving average."""
    return cluster_tickers(behaviour(read_table(spark, data_dir, "bars")))


def bad_quote_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect archived bars whose price or volume is invalid or an outlier for the ticker."""
    return detect_bad_quotes(read_table(spark, data_dir, "bars"), _model_path(spark))


def false_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts triggered or suppressed by bad prices by relabelling without those prices."""
    bad_quotes = bad_quote_detection(spark, data_dir)
    return find_distorted_signals(read_table(spark, data_dir, "bars"), bad_quotes)


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"
