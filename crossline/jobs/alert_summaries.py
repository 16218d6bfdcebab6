"""Materialised daily alert summaries that roll up into longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crossline.analytics.market import summarise_daily_alerts
from crossline.operators.signals import alerts
from crossline.settings import PERIOD
from crossline.sources.table_set import Table, TableSet

DAILY_SUMMARIES = Table(
    "daily", "day DATE, status STRING, alert_count BIGINT, ticker_sketch BINARY"
)


def store_alert_summaries(
    bars: DataFrame, output: str, period: int = PERIOD
) -> DataFrame:
    """Overwrite and return the summary table, which has one bounded-size row per day and status."""
    with TableSet(bars.sparkSession, output).update() as draft:
        return draft.replace(
            DAILY_SUMMARIES, summarise_daily_alerts(alerts(bars, period))
        )
