"""Quality reports for scheduled runs: rejected requests, outages, row counts and unstable signals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY, HOLD, NEUTRO, SELL, Average, is_alert
from crossline.functions.metrics import mae, rmse, status_counts
from crossline.functions.times import epoch_micros, market_time, minutes
from crossline.operators.bars import is_last_per_datetime
from crossline.operators.running import running_count
from crossline.operators.runs import (
    summarize_responses,
    decode_final_responses,
    label_runs,
)
from crossline.operators.series import Series
from crossline.operators.skew import salted_join
from crossline.schemas import BAR_KEY, RUN_KEY
from crossline.settings import INTERVAL_MINUTES, PERIOD
from crossline.sources.payloads import decode_payloads
from crossline.sources.quote_client import RATE_LIMITED
from crossline.sources.texts import filter_without_pushdown


def find_rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Find requests that returned no bar array, with the ``reason`` and whether a retry ``superseded`` them."""
    last_attempts = payloads.groupBy(*RUN_KEY).agg(F.max("request_id").alias("last_id"))
    rejected = filter_without_pushdown(decode_payloads(payloads), F.isnotnull("reason"))
    return salted_join(
        rejected, last_attempts, RUN_KEY, "request_id", sized_like=payloads
    ).select(
        *payloads.columns,
        "reason",
        (F.col("request_id") < F.col("last_id")).alias("superseded"),
    )


def run_ledger(job_runs: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per run that started or made requests, with its request and result counts and outcome."""
    request_counts = payloads.groupBy("run_at").agg(F.count("*").alias("request_count"))
    response_stats = (
        summarize_responses(decode_final_responses(payloads))
        .groupBy("run_at")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(F.col("bar_count") == 0).alias("skipped_count"),
            F.sum("bar_count").alias("row_count"),
            F.max("newest_bar").alias("newest_bar"),
        )
    )
    count_columns = ["request_count", "ticker_count", "skipped_count", "row_count"]
    outcome = (
        F.when(F.col("request_count") == 0, "no_requests")
        .when(F.col("row_count") == 0, "empty")
        .otherwise("ok")
    )
    return (
        job_runs.join(request_counts.join(response_stats, "run_at"), "run_at", "full")
        .fillna(0, count_columns)
        .select(
            "run_at",
            market_time(F.col("run_at")).alias("run_ts"),
            *count_columns,
            "newest_bar",
            outcome.alias("outcome"),
        )
    )


def run_error_metrics(payloads: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute status counts, MAE and RMSE across all tickers for each run that has bars."""
    average = Average(period)
    return (
        label_runs(decode_final_responses(payloads), average, mark_last=True)
        .groupBy("run_at")
        .agg(
            *status_counts(BUY, SELL, HOLD, NEUTRO),
            mae(average.error).alias("mae"),
            rmse(average.error).alias("rmse"),
        )
    )


def signal_repaints(payloads: DataFrame, period: int = PERIOD) -> DataFrame:
    """Return bars whose status differs between runs, with the first and last status."""
    run_status = F.struct("run_at", "status")
    run_counts = [F.col(f"{status}_runs") for status in ("buy", "sell", "hold")]
    return (
        label_runs(decode_final_responses(payloads), Average(period))
        .where(is_last_per_datetime())
        .groupBy(*BAR_KEY)
        .agg(
            *status_counts(BUY, SELL, HOLD, suffix="runs"),
            F.min(run_status)["status"].alias("first_status"),
            F.max(run_status)["status"].alias("last_status"),
        )
        .where(F.greatest(*run_counts) < sum(run_counts))
    )


def alert_delays(
    payloads: DataFrame, period: int = PERIOD, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Return each alert with the first run that detected it and the ``delay_seconds`` since its bar ended.

    The delay is negative for an incomplete bar. Two flags mark alerts that poorly reflect polling latency:
    ``warm_up`` if that run's moving-average window was not yet full, and ``backlog`` if the bar
    ended before the ticker was first requested.
    """
    average = Average(period)
    first_seen = F.min(
        F.struct("run_at", "bar_no", average.is_warming_up.alias("warm_up"))
    ).alias("first")
    alerts = (
        label_runs(decode_final_responses(payloads), average)
        .where(is_alert())
        .groupBy(*BAR_KEY, "status")
        .agg(first_seen)
    )
    first_runs = payloads.groupBy("ticker").agg(F.min("run_at").alias("watched_from"))
    bar_end = F.col("datetime") + minutes(interval_minutes)
    delay = F.call_function(
        "div",
        epoch_micros(F.col("first.run_at")) - epoch_micros(bar_end),
        F.lit(1_000_000),
    )
    return salted_join(
        alerts, first_runs, ["ticker"], spread_by="datetime", sized_like=payloads
    ).select(
        *BAR_KEY,
        "status",
        "first.run_at",
        delay.alias("delay_seconds"),
        "first.warm_up",
        (bar_end < F.col("watched_from")).alias("backlog"),
    )


def fetch_outages(payloads: DataFrame) -> DataFrame:
    """Return each ticker's outages (consecutive runs without a usable response) and their recovery times."""
    skipped = F.col("skipped")
    runs = decode_final_responses(payloads).select(
        *RUN_KEY,
        F.isnotnull("reason").alias("skipped"),
        (F.col("error") == RATE_LIMITED).alias("rate_limited"),
    )
    with_success_count = Series.of(
        runs, ["ticker"], ["run_at"], sized_like=payloads
    ).running(good_runs=running_count(~skipped))
    # Gaps and islands: an outage and its recovery run have the same number of prior successful runs.
    outage_id = F.col("good_runs") - (~skipped).cast("long")
    return (
        with_success_count.frame.groupBy("ticker", outage_id.alias("stretch"))
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max(F.when(skipped, F.col("run_at"))).alias("last_run_at"),
            F.count_if(skipped).alias("run_count"),
            F.count_if("rate_limited").alias("rate_limited_count"),
            F.max(F.when(~skipped, F.col("run_at"))).alias("recovered_at"),
        )
        .where(F.col("run_count") > 0)
        .drop("stretch")
    )
