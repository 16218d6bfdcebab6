"""Queries that replay a recorded feed through a streaming job and return its final tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crossline.jobs.analysis import read_ticker_report
from crossline.models.bad_quotes import build_quote_features, fit_and_save_profiles
from crossline.operators.bars import get_max_timestamp
from crossline.schemas import RUN_KEY
from crossline.sources.quote_client import ProviderConfig
from crossline.sources.quotes import ANSWERS
from crossline.sources.tables import read_parquet, read_table, table_path
from crossline.sources.workspace import create_scratch_folder
from crossline.streaming.bars import (
    AlertCorrections,
    LiveSignals,
    RevisedSignals,
    ScreenedSignals,
    StatusBoard,
    WatchlistAlerts,
)
from crossline.streaming.live_job import LiveJob
from crossline.streaming.polling import QuotePoller, utc_now
from crossline.streaming.replay import replay
from crossline.streaming.runs import HistoryUpsert, NewAlerts, SnapshotRefresh
from crossline.streaming.trades import (
    ClosedBarSignals,
    FeedDelays,
    FeedSilences,
    LiveBars,
)


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separate CSV snapshot for each incoming run of payloads."""
    return _replay_table(spark, data_dir, "quote_payloads", SnapshotRefresh)


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each incoming run into a table holding the latest version of every bar."""
    return _replay_table(spark, data_dir, "quote_payloads", HistoryUpsert)


def stream_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alerts across overlapping runs so that each is emitted once."""
    return _replay_table(spark, data_dir, "quote_payloads", NewAlerts)


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the moving average and status once for each new bar in the live feed."""
    return _replay_table(spark, data_dir, "bar_updates", LiveSignals)


def stream_screened_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live signals after filtering out bad quotes using profiles fitted on historical bars."""
    model_path = create_scratch_folder(spark, "profiles")
    fit_and_save_profiles(
        build_quote_features(read_table(spark, data_dir, "bars")), model_path
    )
    return _replay_table(
        spark, data_dir, "bar_updates", ScreenedSignals, model_path=model_path
    )


def stream_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the alerts raised or retracted by each live update, including retroactive changes."""
    return _replay_table(spark, data_dir, "bar_updates", AlertCorrections)


def stream_revised_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live signal table, recomputing signals for late-arriving or revised bars."""
    return _replay_table(spark, data_dir, "bar_updates", RevisedSignals)


def stream_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each ticker's current status, latest alert and running MAE and RMSE."""
    return _replay_table(spark, data_dir, "bar_updates", StatusBoard)


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit live alerts for every watchlist containing the ticker, using that watchlist's period."""
    watchlists = read_table(spark, data_dir, "watchlists")
    return _replay_table(
        spark, data_dir, "bar_updates", WatchlistAlerts, watchlists=watchlists
    )


def stream_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live trades into 30-minute OHLCV bars, updating them when trades arrive late."""
    return _replay_table(spark, data_dir, "ticks", LiveBars)


def stream_tick_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals from live trades, finalising each bar after a ten-minute grace period."""
    return _replay_table(spark, data_dir, "ticks", ClosedBarSignals)


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers whose trade feed falls silent for longer than a bar while the market is open."""
    sessions = read_table(spark, data_dir, "market_sessions")
    return _replay_table(spark, data_dir, "ticks", FeedSilences, sessions=sessions)


def stream_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed latency and the count of trades past their bar's cutoff per 30-minute arrival window."""
    return _replay_table(spark, data_dir, "ticks", FeedDelays)


def live_quote_polling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll all watchlist tickers once, run the streaming refresh and return each ticker's outcome.

    The provider is simulated with the recorded payloads, as of their latest run.
    """
    scratch_dir = create_scratch_folder(spark, "polling")
    refresh_job = SnapshotRefresh(
        spark, f"{scratch_dir}/inbox", f"{scratch_dir}/output"
    )
    provider = ProviderConfig(table_path(data_dir, "quote_payloads"))
    poller = QuotePoller(
        spark, table_path(data_dir, "watchlists"), provider, refresh_job.inbox
    )
    latest_run_at = get_max_timestamp(
        read_table(spark, data_dir, "quote_payloads"), "run_at"
    )
    batch_path = poller.poll(
        datetime.fromisoformat(latest_run_at) if latest_run_at else utc_now()
    )
    refresh_job.catch_up()
    responses = read_parquet(spark, batch_path, ANSWERS).select(
        *RUN_KEY, "attempts", "error"
    )
    return responses.join(
        read_ticker_report(spark, refresh_job.settings), list(RUN_KEY)
    )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: type[LiveJob],
    **side_inputs: DataFrame | str,
) -> DataFrame:
    scratch_dir = create_scratch_folder(spark, "stream")
    live_job = job(
        spark, f"{scratch_dir}/inbox", f"{scratch_dir}/output", **side_inputs
    )
    return replay(read_table(spark, data_dir, table), live_job)
