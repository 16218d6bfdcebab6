"""Execution analysis: compare bar alerts with tick-level trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY, Average, crossover_status, is_alert
from crossline.functions.prices import from_units, mean_price, to_units
from crossline.functions.times import minutes, period_start
from crossline.operators.asof import asof_join
from crossline.operators.averages import with_averages
from crossline.operators.bars import get_time_order_columns, filter_usable_bars
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.operators.skew import find_hot_keys
from crossline.operators.trades import TRADE_ORDER, build_trade_series
from crossline.settings import INTERVAL_MINUTES, PERIOD


def match_alerts_to_trades(
    bars: DataFrame,
    ticks: DataFrame,
    period: int = PERIOD,
    interval_minutes: int = INTERVAL_MINUTES,
    tolerance_minutes: int = 24 * 60,
) -> DataFrame:
    """As-of join each alert to the first trade after its bar ends, and compute ``slippage`` against the close.

    The trade columns are null if there is no trade within ``tolerance_minutes``.
    """
    bar_series, trades = _split_by_hot_tickers(bars, ticks)
    alerts = _order_by_known_time(
        label(bar_series, Average(period)).where(is_alert()), interval_minutes
    )
    matched = asof_join(alerts, trades, ["seq", "ts", "price"], forward=True)
    trade = F.col("match")
    within_tolerance = trade["ts"] < F.col("known_at") + minutes(tolerance_minutes)
    price_diff = to_units(trade["price"]) - to_units(F.col("close"))
    slippage = from_units(
        F.when(F.col("status") == BUY, price_diff).otherwise(-price_diff)
    )
    return matched.withColumn("match", F.when(within_tolerance, trade)).select(
        "bar_id",
        "ticker",
        "datetime",
        "status",
        "close",
        "match.*",
        slippage.alias("slippage"),
    )


def intrabar_crosses(
    bars: DataFrame,
    ticks: DataFrame,
    period: int = PERIOD,
    interval_minutes: int = INTERVAL_MINUTES,
) -> DataFrame:
    """Return the first trade per ticker, bar and status that would raise that alert if it were the next close.

    ``trial_mms`` is the moving average of the trade price and the closes of bars completed by then.
    """
    average = Average(period)
    bar_series, trades = _split_by_hot_tickers(bars, ticks)
    averaged = with_averages(
        bar_series,
        [average],
        neighbours=lambda window: {
            "oldest": F.lag("units", period - 1, 0).over(window)
        },
    )
    next_window_columns = [
        average.gap.alias("gap"),
        (average.total - F.col("oldest")).alias("staying_total"),
        F.least(average.count + 1, F.lit(period)).alias("next_count"),
    ]
    matched = asof_join(
        trades, _order_by_known_time(averaged, interval_minutes), next_window_columns
    )
    last_bar, units = F.col("match"), F.col("units")
    total = last_bar["staying_total"] + units
    trial_mms = mean_price(total, last_bar["next_count"]).alias("trial_mms")
    return (
        matched.withColumn("units", to_units(F.col("price")))
        .withColumn(
            "status",
            crossover_status(units * last_bar["next_count"] - total, last_bar["gap"]),
        )
        .where(is_alert())
        .withColumn("bar_start", period_start("ts", interval_minutes))
        .groupBy("ticker", "bar_start", "status")
        .agg(F.min(F.struct(*TRADE_ORDER, "price", trial_mms)).alias("first"))
        .select(
            "ticker",
            "bar_start",
            "status",
            "first.seq",
            "first.ts",
            "first.price",
            "first.trial_mms",
        )
    )


def _split_by_hot_tickers(bars: DataFrame, ticks: DataFrame) -> tuple[Series, Series]:
    hot_keys = find_hot_keys(
        bars.select("ticker").union(ticks.select("ticker")), ["ticker"]
    )
    trades = build_trade_series(ticks.select("ticker", *TRADE_ORDER, "price"), hot_keys)
    return (
        Series.split(
            filter_usable_bars(bars), ["ticker"], get_time_order_columns(bars), hot_keys
        ).in_small_tasks(hot_keys.ordinary_rows),
        trades,
    )


def _order_by_known_time(bars: Series, interval_minutes: int) -> Series:
    """Order bars by ``known_at``, the bar end time, which is when the close becomes available."""
    with_known_at = bars.with_columns(
        known_at=F.col("datetime") + minutes(interval_minutes)
    )
    return with_known_at.regroup(bars.keys, ["known_at", "bar_id"])
