"""Clean raw ticks into trades and resample trades into OHLCV bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.prices import is_finite
from crossline.functions.times import minutes, period_start
from crossline.operators.series import Series
from crossline.operators.skew import HotKeys, deduplicate_by_key, find_hot_keys
from crossline.settings import INTERVAL_MINUTES, require_positive

TRADE_ORDER = ("ts", "seq")


def is_valid_trade() -> Column:
    """Return a predicate for ticks with a non-null timestamp and a finite price."""
    return F.col("ts").isNotNull() & is_finite("price")


def bar_deadline(interval_minutes: int, grace_minutes: int) -> Column:
    """Return the late-arrival cutoff for a trade: the end of its bar plus the grace period."""
    return period_start("ts", interval_minutes) + minutes(
        interval_minutes + grace_minutes
    )


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Drop invalid and duplicate ticks.

    Ticks with the same ``seq`` are exact duplicates, so adding ticker and timestamp to the key does
    not change the result. It keeps the step a hash aggregate and allows predicate pushdown on them.
    """
    return deduplicate_by_key(ticks.where(is_valid_trade()), ["ticker", *TRADE_ORDER])


def build_trade_series(ticks: DataFrame, hot_keys: HotKeys | None = None) -> Series:
    """Build a deduplicated trade series per ticker, detecting hot keys if they are not provided."""
    hot_keys = find_hot_keys(ticks, ["ticker"]) if hot_keys is None else hot_keys
    series = Series.split(
        ticks.where(is_valid_trade()), ["ticker"], TRADE_ORDER, hot_keys
    )
    return series.in_small_tasks(hot_keys.ordinary_rows).without_copies()


def resample_trades(
    trades: DataFrame, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Aggregate trades into OHLCV and ``trade_count`` per ticker and non-empty, left-closed interval."""
    require_positive(interval_minutes=interval_minutes)
    sort_key = F.struct(*TRADE_ORDER)
    return (
        trades.withColumn("datetime", period_start("ts", interval_minutes))
        .groupBy("ticker", "datetime")
        .agg(
            F.min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close"),
            F.sum("size").alias("volume"),
            F.count("*").alias("trade_count"),
        )
    )


def resample_ohlcv(
    ticks: DataFrame, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Resample a raw feed into OHLCV bars after dropping invalid and duplicate ticks."""
    bars = build_trade_series(ticks).regroup(
        ["ticker"],
        ["datetime"],
        lambda trades: resample_trades(trades, interval_minutes),
    )
    return bars.frame
