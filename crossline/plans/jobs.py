"""Queries that run a batch job end to end and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossline.jobs.analysis import AnalysisSettings, read_results, run_analysis
from crossline.jobs.backfill import backfill_statuses
from crossline.jobs.csv_analysis import run_csv_analysis
from crossline.jobs.dashboard import build_overview, refresh_dashboard
from crossline.jobs.history import consolidate_history, load_history
from crossline.jobs.repair import repair_archive
from crossline.jobs.tick_analysis import run_tick_analysis
from crossline.jobs.upserts import BarStore, RevisionStore, SignalStore
from crossline.jobs.watchlists import run_watchlists
from crossline.sources.tables import read_table
from crossline.sources.texts import repartition_for_parsing
from crossline.sources.workspace import create_scratch_folder


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each run's payloads into one timestamped CSV snapshot of signals."""
    return read_results(spark, _write_snapshots(spark, data_dir))


def compact_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis in compact mode: a full-window average and one CSV line per run and ticker."""
    return read_results(spark, _write_snapshots(spark, data_dir, compact=True))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot for every run, then load them as one history table."""
    snapshot_dir = _write_snapshots(spark, data_dir).output
    return load_history(spark, snapshot_dir, create_scratch_folder(spark, "history"))


def consolidated_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot for every run, then merge them into one relabelled series per ticker."""
    snapshot_dir = _write_snapshots(spark, data_dir).output
    return consolidate_history(
        spark, snapshot_dir, create_scratch_folder(spark, "consolidated")
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four dashboard tables and return the per-ticker overview."""
    payloads = read_table(spark, data_dir, "quote_payloads")
    return build_overview(
        refresh_dashboard(payloads, create_scratch_folder(spark, "dashboard"))
    )


def csv_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw CSV bar files, deduplicate overlapping bars, and write their signals."""
    files = repartition_for_parsing(read_table(spark, data_dir, "bar_files"))
    return run_csv_analysis(files, create_scratch_folder(spark, "csv-analysis"))


def tick_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw trades into 30-minute bars and write their signal table."""
    ticks = read_table(spark, data_dir, "ticks")
    return run_tick_analysis(ticks, create_scratch_folder(spark, "tick-analysis"))


def watchlist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse every watchlist with its own tickers, lookback and period, and write the alert table."""
    watchlists = read_table(spark, data_dir, "watchlists")
    bars = read_table(spark, data_dir, "bars")
    return run_watchlists(watchlists, bars, create_scratch_folder(spark, "watchlists"))


def status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each ticker's status as of every past run from the archive."""
    bars = read_table(spark, data_dir, "bars")
    runs = read_table(spark, data_dir, "job_runs")
    return backfill_statuses(bars, runs, create_scratch_folder(spark, "statuses"))


def archive_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the archive's missing bars from CSV files or raw trades, and store the relabelled series."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("bars", "bar_files", "ticks", "market_sessions")
    ]
    return repair_archive(*inputs, create_scratch_folder(spark, "repaired"))


def bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, then upsert new, late and revised bars from the live feed."""
    store = BarStore(spark, create_scratch_folder(spark, "bars"))
    store.load(read_table(spark, data_dir, "bars"))
    store.merge(read_table(spark, data_dir, "bar_updates"))
    return store.read()


def signals_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's signals, apply live updates, and return the changed rows."""
    store = SignalStore(spark, create_scratch_folder(spark, "signals"))
    store.load(read_table(spark, data_dir, "bars"))
    return store.apply(read_table(spark, data_dir, "bar_updates"))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the version history (SCD Type 2) of every bar across runs."""
    store = RevisionStore(spark, create_scratch_folder(spark, "revisions"))
    store.add_runs(read_table(spark, data_dir, "quote_payloads"))
    return store.read()


def _write_snapshots(
    spark: SparkSession, data_dir: str, compact: bool = False
) -> AnalysisSettings:
    settings = AnalysisSettings(
        create_scratch_folder(spark, "snapshots"), compact=compact
    )
    run_analysis(read_table(spark, data_dir, "quote_payloads"), settings)
    return settings
