"""CLI commands. Inputs are Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crossline import schemas
from crossline.jobs import history, validation
from crossline.jobs.analysis import AnalysisSettings, run_analysis
from crossline.jobs.backfill import backfill_statuses
from crossline.jobs.collect import collect_quotes
from crossline.jobs.csv_analysis import run_csv_analysis
from crossline.jobs.dashboard import export_dashboard, refresh_dashboard
from crossline.jobs.repair import repair_archive
from crossline.jobs.tick_analysis import run_tick_analysis
from crossline.jobs.upserts import BarStore, RevisionStore, SignalStore
from crossline.jobs.watchlists import run_watchlists
from crossline.models.bad_quotes import detect_bad_quotes
from crossline.models.next_alert import evaluate_alert_model
from crossline.models.next_close import evaluate_close_model
from crossline.plans.catalog import discover_queries
from crossline.settings import (
    INTERVAL_MINUTES,
    LOOKBACK_DAYS,
    PERIOD,
    SNAPSHOT_PREFIX,
    SettingsError,
    resolve_choice,
)
from crossline.sources.csv_bars import read_bar_files
from crossline.sources.quote_client import ProviderConfig
from crossline.sources.quotes import build_requests
from crossline.sources.tables import read_parquet
from crossline.streaming.bars import (
    AlertCorrections,
    LiveSignals,
    RevisedSignals,
    ScreenedSignals,
    StatusBoard,
    WatchlistAlerts,
)
from crossline.streaming.polling import QuotePoller, utc_now
from crossline.streaming.runs import HistoryUpsert, NewAlerts, SnapshotRefresh
from crossline.streaming.trades import (
    ClosedBarSignals,
    FeedDelays,
    FeedSilences,
    LiveBars,
)

COMMANDS: list[Callable[..., None]] = []

_STREAMS = {
    "refresh": SnapshotRefresh,
    "history": HistoryUpsert,
    "new-alerts": NewAlerts,
    "signals": LiveSignals,
    "screened-signals": ScreenedSignals,
    "alert-corrections": AlertCorrections,
    "revised-signals": RevisedSignals,
    "status-board": StatusBoard,
    "watchlist-alerts": WatchlistAlerts,
    "bars": LiveBars,
    "tick-signals": ClosedBarSignals,
    "silences": FeedSilences,
    "delays": FeedDelays,
}
_MODELS = {
    "next-close": lambda *args: evaluate_close_model(*args).scored,
    "next-alert": lambda *args: evaluate_alert_model(*args).scored,
    "bad-quotes": detect_bad_quotes,
}


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


@_register_command
def collect(
    spark: SparkSession,
    provider: str,
    tickers: list[str],
    landing: str,
    snapshots: str | None = None,
    run_at: str | None = None,
    interval: str = ProviderConfig.interval,
    lookback: str = ProviderConfig.range,
    timeout_seconds: float = ProviderConfig.timeout_seconds,
    attempts: int = ProviderConfig.attempts,
    retry_wait_seconds: float = ProviderConfig.retry_wait_seconds,
    refusal_wait_seconds: float = ProviderConfig.refusal_wait_seconds,
    period: int = PERIOD,
) -> None:
    """Fetch one run of quotes into the landing table; with --snapshots, also analyse it.

    --run-at is in UTC and defaults to now. The token is read from QUOTE_PROVIDER_TOKEN. Rate-limited
    requests back off for the delay the provider specifies, falling back to --refusal-wait-seconds.
    """
    started_at = run_at or utc_now()
    settings = AnalysisSettings(snapshots, period=period) if snapshots else None
    backoff_options = {
        "retry_wait_seconds": retry_wait_seconds,
        "refusal_wait_seconds": refusal_wait_seconds,
    }
    config = ProviderConfig(
        provider, interval, lookback, timeout_seconds, attempts, **backoff_options
    )
    payloads = collect_quotes(
        build_requests(spark, tickers, started_at), config, landing
    )
    if settings:
        run_analysis(payloads, settings, started_at)


@_register_command
def analyze(
    spark: SparkSession,
    payloads: str,
    output: str,
    run_at: str | None = None,
    tickers: list[str] | None = None,
    period: int = PERIOD,
    prefix: str | None = None,
    compact: bool = False,
) -> None:
    """Write a CSV snapshot for one run (--run-at, in UTC) or for every run."""
    settings = AnalysisSettings(output, tickers, period, prefix, compact)
    run_analysis(
        read_parquet(spark, payloads, schemas.QUOTE_PAYLOADS_SCHEMA), settings, run_at
    )


@_register_command
def analyze_csv(
    spark: SparkSession,
    output: str,
    folder: str | None = None,
    table: str | None = None,
    period: int = PERIOD,
) -> None:
    """Analyse CSV bar files, given as a --folder of files or as a --table of their contents."""
    if bool(folder) == bool(table):
        raise SettingsError("give either --folder or --table")
    files = (
        read_bar_files(spark, folder)
        if folder
        else read_parquet(spark, table, schemas.BAR_FILES_SCHEMA)
    )
    run_csv_analysis(files, output, period)


@_register_command
def analyze_ticks(
    spark: SparkSession,
    ticks: str,
    output: str,
    interval_minutes: int = INTERVAL_MINUTES,
    period: int = PERIOD,
) -> None:
    """Resample raw trades into bars and write their signals."""
    run_tick_analysis(
        read_parquet(spark, ticks, schemas.TICKS_SCHEMA),
        output,
        interval_minutes,
        period,
    )


@_register_command
def analyze_watchlists(
    spark: SparkSession, watchlists: str, bars: str, output: str
) -> None:
    """Write the current alert table for every watchlist."""
    run_watchlists(
        read_parquet(spark, watchlists, schemas.WATCHLISTS_SCHEMA),
        _read_bars(spark, bars),
        output,
    )


@_register_command
def load_history(
    spark: SparkSession,
    snapshots: str,
    output: str,
    prefix: str = SNAPSHOT_PREFIX,
    only_new: bool = False,
) -> None:
    """Load a folder of snapshots into one history table; --only-new loads only new and changed snapshots."""
    history.load_history(spark, snapshots, output, prefix, only_new)


@_register_command
def consolidate(
    spark: SparkSession,
    snapshots: str,
    output: str,
    prefix: str = SNAPSHOT_PREFIX,
    period: int = PERIOD,
    only_new: bool = False,
) -> None:
    """Merge overlapping snapshots into one series per ticker; --only-new merges only new and changed snapshots."""
    history.consolidate_history(spark, snapshots, output, prefix, period, only_new)


@_register_command
def dashboard(
    spark: SparkSession,
    payloads: str,
    output: str,
    export: str | None = None,
    period: int = PERIOD,
    only_new: bool = False,
) -> None:
    """Publish the four dashboard tables; with --export, also write them as plain Parquet at fixed paths.

    --only-new processes only the runs since the last refresh.
    """
    payloads_df = read_parquet(spark, payloads, schemas.QUOTE_PAYLOADS_SCHEMA)
    published_version = refresh_dashboard(
        payloads_df, output, period, only_new=only_new
    )
    if export:
        export_dashboard(published_version, export)


@_register_command
def repair(
    spark: SparkSession,
    bars: str,
    files: str,
    ticks: str,
    sessions: str,
    output: str,
    period: int = PERIOD,
) -> None:
    """Fill the archive's missing bars from a table of CSV files or from trades, and write their signals."""
    repair_archive(
        _read_bars(spark, bars),
        read_parquet(spark, files, schemas.BAR_FILES_SCHEMA),
        read_parquet(spark, ticks, schemas.TICKS_SCHEMA),
        read_parquet(spark, sessions, schemas.MARKET_SESSIONS_SCHEMA),
        output,
        period,
    )


@_register_command
def validate_bars(spark: SparkSession, bars: str, output: str) -> None:
    """Split archived bars into valid and rejected rows, and report suspicious bars."""
    validation.validate_bars(_read_bars(spark, bars), output)


@_register_command
def quarantine_payloads(spark: SparkSession, payloads: str, output: str) -> None:
    """Quarantine requests that returned no bars, with their response bodies and failure reasons."""
    validation.quarantine_payloads(
        read_parquet(spark, payloads, schemas.QUOTE_PAYLOADS_SCHEMA), output
    )


@_register_command
def merge_bars(
    spark: SparkSession, store: str, bars: str | None = None, updates: str | None = None
) -> None:
    """Rebuild a bar store from --bars, merge --updates into it, or both."""
    bar_store = BarStore(spark, store)
    _load_and_update(spark, bar_store.load, bars, bar_store.merge, updates)


@_register_command
def update_signals(
    spark: SparkSession,
    store: str,
    bars: str | None = None,
    updates: str | None = None,
    period: int = PERIOD,
) -> None:
    """Rebuild a signal store from --bars, apply --updates to it, or both."""
    signal_store = SignalStore(spark, store, period)
    _load_and_update(spark, signal_store.load, bars, signal_store.apply, updates)


@_register_command
def track_revisions(spark: SparkSession, payloads: str, store: str) -> None:
    """Add new runs to the bar revision history."""
    RevisionStore(spark, store).add_runs(
        read_parquet(spark, payloads, schemas.QUOTE_PAYLOADS_SCHEMA)
    )


@_register_command
def backfill(
    spark: SparkSession,
    bars: str,
    runs: str,
    output: str,
    period: int = PERIOD,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Backfill each ticker's status as of each of the given runs."""
    runs_df = read_parquet(spark, runs, schemas.JOB_RUNS_SCHEMA)
    backfill_statuses(_read_bars(spark, bars), runs_df, output, period, lookback_days)


@_register_command
def train(
    spark: SparkSession,
    model: str,
    bars: str,
    model_path: str,
    output: str,
    period: int = PERIOD,
) -> None:
    """Train and save a --model (next-close, next-alert or bad-quotes) and write its scores."""
    scored = resolve_choice(_MODELS, model)(_read_bars(spark, bars), model_path, period)
    scored.write.parquet(output)


@_register_command
def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    output: str,
    every: str | None = None,
    finish: bool = False,
    period: int | None = None,
    watchlists: str | None = None,
    sessions: str | None = None,
    model_path: str | None = None,
) -> None:
    """Run a streaming --job on all available input, or on a trigger interval such as --every "1 hour".

    Jobs: refresh, history, new-alerts, signals, screened-signals (needs the --model-path of a trained
    bad-quotes model), revised-signals, alert-corrections, status-board, watchlist-alerts (needs
    --watchlists), bars, tick-signals, delays and silences (needs --sessions). --finish marks the end
    of the input, which closes open bars and sessions.
    """
    job_class = resolve_choice(_STREAMS, job)
    settings = {
        "period": period,
        "model_path": model_path,
        "watchlists": watchlists
        and read_parquet(spark, watchlists, schemas.WATCHLISTS_SCHEMA),
        "sessions": sessions
        and read_parquet(spark, sessions, schemas.MARKET_SESSIONS_SCHEMA),
    }
    job_kwargs = {name: value for name, value in settings.items() if value is not None}
    try:
        inspect.signature(job_class).bind(spark, inbox, output, **job_kwargs)
    except TypeError as exc:
        raise SettingsError(f"job {job}: {exc}") from None
    streaming_job = job_class(spark, inbox, output, **job_kwargs)
    streaming_job.start(every).awaitTermination()
    if finish:
        streaming_job.finish()


@_register_command
def poll(
    spark: SparkSession,
    provider: str,
    watchlists: str,
    inbox: str,
    snapshots: str,
    every: str = "1 hour",
    requests_per_second: float = ProviderConfig.requests_per_second,
    attempts: int = ProviderConfig.attempts,
    retry_wait_seconds: float = ProviderConfig.retry_wait_seconds,
    refusal_wait_seconds: float = ProviderConfig.refusal_wait_seconds,
    period: int = PERIOD,
) -> None:
    """Continuously poll the provider for all watchlist tickers and write a snapshot for each run."""
    backoff_options = {
        "retry_wait_seconds": retry_wait_seconds,
        "refusal_wait_seconds": refusal_wait_seconds,
    }
    config = ProviderConfig(
        provider,
        attempts=attempts,
        requests_per_second=requests_per_second,
        **backoff_options,
    )
    SnapshotRefresh(spark, inbox, snapshots, period=period).start("10 seconds")
    QuotePoller(spark, watchlists, config, inbox).start(every)
    spark.streams.awaitAnyTermination()


@_register_command
def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query over a folder of tables, and show its first rows or write it as Parquet."""
    result = resolve_choice(discover_queries(), name)(spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _read_bars(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.BARS)


def _load_and_update(
    spark: SparkSession,
    load_fn: Callable,
    bars: str | None,
    update_fn: Callable,
    updates: str | None,
) -> None:
    if not (bars or updates):
        raise SettingsError("give --bars, --updates or both")
    if bars:
        load_fn(_read_bars(spark, bars))
    if updates:
        update_fn(read_parquet(spark, updates, schemas.BAR_UPDATES_SCHEMA))
