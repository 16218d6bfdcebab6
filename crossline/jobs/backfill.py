"""Backfill statuses for past runs from the bar archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.times import days, time_literal
from crossline.operators.backfill import backfill_run_statuses
from crossline.settings import LOOKBACK_DAYS, PERIOD, require_text
from crossline.sources.tables import read_runs, overwrite_run_partitions

STATUSES_SCHEMA = (
    "run_at TIMESTAMP_NTZ, ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, mms DOUBLE, "
    "status STRING, bar_count BIGINT, alert_count BIGINT"
)


def backfill_statuses(
    bars: DataFrame,
    runs: DataFrame,
    output: str,
    period: int = PERIOD,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write statuses for ``runs``, overwriting only their partitions, and return the full table.

    The archive scan is limited to the time range spanned by the runs' lookback windows. The table is
    partitioned by run, and only the run timestamps are collected to the driver.
    """
    require_text(output=output)
    run_times = {run.run_at for run in runs.select("run_at").collect()}
    min_run_at = time_literal(min(run_times, default=None))
    max_run_at = time_literal(max(run_times, default=None))
    bars_in_range = bars.where(
        F.col("datetime").between(min_run_at - days(lookback_days), max_run_at)
    )
    overwrite_run_partitions(
        backfill_run_statuses(bars_in_range, runs, period, lookback_days),
        output,
        runs=run_times,
    )
    return read_runs(bars.sparkSession, output, STATUSES_SCHEMA)
