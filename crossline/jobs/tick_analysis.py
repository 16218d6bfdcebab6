"""Compute and store a signal table from raw trades."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.crossing import Average
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.operators.trades import is_valid_trade, resample_ohlcv
from crossline.settings import INTERVAL_MINUTES, PERIOD
from crossline.sources.table_set import Table, TableSet

log = logging.getLogger(__name__)

SIGNALS = Table("signals", schemas.SIGNALS)
QUARANTINE = Table("quarantine", f"{schemas.TICKS_SCHEMA}, reason STRING")


def run_tick_analysis(
    ticks: DataFrame,
    output: str,
    interval_minutes: int = INTERVAL_MINUTES,
    period: int = PERIOD,
) -> DataFrame:
    """Resample ``ticks``, label the bars, then overwrite and return the signal table.

    Ticks without a timestamp or a finite price are written to the quarantine table.
    """
    tables = TableSet(ticks.sparkSession, output)
    reason = F.when(F.isnull("ts"), "missing_time").otherwise("invalid_price")
    # The series is bounded: a ticker has at most one bar per interval, regardless of trade volume.
    bars = Series.bounded(
        resample_ohlcv(ticks, interval_minutes), ["ticker"], ["datetime"]
    )
    with tables.update() as draft:
        stored_signals = draft.replace(
            SIGNALS, label(bars, Average(period), mark_last=True).frame
        )
        draft.replace(
            QUARANTINE, ticks.where(~is_valid_trade()).withColumn("reason", reason)
        )
    log.info("rows written to %s: %s", output, draft.written)
    return stored_signals
