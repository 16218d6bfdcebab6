"""Backfill missing archive bars from other sources and write the signals to a separate table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.analytics.archive_quality import build_trading_slots
from crossline.functions.times import epoch_micros, period_start
from crossline.operators.bars import filter_usable_bars
from crossline.operators.signals import signals
from crossline.operators.skew import broadcast_if_small, last_per_key, lookup_join
from crossline.operators.trades import is_valid_trade
from crossline.schemas import BAR_KEY
from crossline.settings import INTERVAL_MINUTES, PERIOD
from crossline.sources.csv_bars import get_valid_lines, parse_lines
from crossline.sources.table_set import Table, TableSet
from crossline.sources.texts import repartition_for_parsing
from crossline.sources.workspace import stage

log = logging.getLogger(__name__)

SIGNALS = Table(
    "signals",
    "ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, origin STRING, mms DOUBLE, status STRING",
)
ORIGINS = Table("origins", "origin STRING, bar_count BIGINT")

_ORIGINS_BY_ASCENDING_PRIORITY = ("ticks", "bar_files", "bars")
_PRECEDENCE_COLUMNS = ("trust", "version", "place")


def repair_archive(
    bars: DataFrame,
    files: DataFrame,
    ticks: DataFrame,
    sessions: DataFrame,
    output: str,
    period: int = PERIOD,
    interval_minutes: int = INTERVAL_MINUTES,
) -> DataFrame:
    """Overwrite and return the signals of the backfilled series, with the ``origin`` of each close.

    The last loaded version of every archived bar is kept. If an archived ticker has no bar for a trading
    calendar slot, the latest CSV line for that slot is used, falling back to the interval's last trade.
    Bar counts per origin are logged and written to the ``origins`` table.
    """
    tables = TableSet(bars.sparkSession, output)
    archive_closes = _select_candidate_closes(
        filter_usable_bars(bars), "bars", F.col("bar_id"), F.lit(0)
    )
    csv_closes = _select_candidate_closes(
        get_valid_lines(parse_lines(repartition_for_parsing(files))),
        "bar_files",
        F.col("file_id"),
        F.col("line_no"),
    )
    trades = ticks.where(is_valid_trade()).withColumnRenamed("price", "close")
    trades = trades.withColumn("datetime", period_start("ts", interval_minutes))
    fallback_closes = csv_closes.union(
        _select_candidate_closes(
            trades, "ticks", epoch_micros(F.col("ts")), F.col("seq")
        )
    )

    slots = broadcast_if_small(
        build_trading_slots(sessions, interval_minutes).select("datetime")
    )
    tickers = stage(archive_closes.select("ticker").distinct(), "tickers")
    eligible_closes = lookup_join(
        fallback_closes.join(slots, "datetime"), tickers, ["ticker"], spread_by="place"
    )
    closes = stage(
        last_per_key(
            archive_closes.unionByName(eligible_closes), BAR_KEY, _PRECEDENCE_COLUMNS
        ).drop(*_PRECEDENCE_COLUMNS),
        "closes",
    )
    with tables.update() as draft:
        stored_signals = draft.replace(SIGNALS, signals(closes, period))
        origin_counts = draft.replace(
            ORIGINS, closes.groupBy("origin").agg(F.count("*").alias("bar_count"))
        )
    log.info("bars by origin in %s: %s", output, dict(origin_counts.collect()))
    return stored_signals


def _select_candidate_closes(
    df: DataFrame, origin: str, version: Column, position: Column
) -> DataFrame:
    """Select candidate closes with the precedence columns used to deduplicate them per bar."""
    precedence = dict(
        zip(
            _PRECEDENCE_COLUMNS,
            (F.lit(_ORIGINS_BY_ASCENDING_PRIORITY.index(origin)), version, position),
        )
    )
    return df.withColumns(precedence).select(
        *BAR_KEY, "close", F.lit(origin).alias("origin"), *precedence
    )
