"""Data quality queries for job runs and the bar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.analytics import archive_quality, run_quality
from crossline.operators.skew import salted_join
from crossline.sources.csv_bars import get_valid_lines, parse_lines
from crossline.sources.tables import read_table
from crossline.sources.texts import repartition_for_parsing


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request counts, processed row counts and data freshness for each run."""
    payloads = read_table(spark, data_dir, "quote_payloads")
    return run_quality.run_ledger(read_table(spark, data_dir, "job_runs"), payloads)


def run_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and status counts for each run."""
    return run_quality.run_error_metrics(read_table(spark, data_dir, "quote_payloads"))


def signal_repaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose status differs between snapshots."""
    return run_quality.signal_repaints(read_table(spark, data_dir, "quote_payloads"))


def alert_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the latency of hourly polling, from a bar's end to the first run that reported its alert."""
    return run_quality.alert_delays(read_table(spark, data_dir, "quote_payloads"))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's outages (consecutive runs that skipped it) and their recovery times."""
    return run_quality.fetch_outages(read_table(spark, data_dir, "quote_payloads"))


def missing_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's archive relative to the trading calendar."""
    sessions = read_table(spark, data_dir, "market_sessions")
    return archive_quality.missing_bars(read_table(spark, data_dir, "bars"), sessions)


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the fewest provider requests to backfill all gaps, each for one ticker and up to five days."""
    sessions = read_table(spark, data_dir, "market_sessions")
    return archive_quality.refetch_plan(read_table(spark, data_dir, "bars"), sessions)


def provider_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars that differ between the two providers, for tickers that have CSV files."""
    files = read_table(spark, data_dir, "bar_files")
    csv_tickers = files.select("ticker").distinct()
    bars = salted_join(
        read_table(spark, data_dir, "bars"), csv_tickers, ["ticker"], spread_by="bar_id"
    )
    return archive_quality.reconcile_closes(
        bars, get_valid_lines(parse_lines(repartition_for_parsing(files)))
    )
