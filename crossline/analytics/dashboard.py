"""Dashboard tables: trend, current status, recent alerts and error metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.crossing import Average, is_alert
from crossline.functions.times import format_iso_datetime
from crossline.operators.averages import with_averages
from crossline.operators.bars import (
    build_bar_series,
    get_time_order_columns,
    filter_usable_bars,
)
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.operators.skew import salted_join, top_n_per_key
from crossline.operators.watchlists import explode_watchlists
from crossline.settings import PERIOD, RECENT_ALERTS


def latest_status(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Return each ticker's latest usable bar with ``mms``, ``status`` and ``periodo_mms``.

    The result depends only on the last ``period + 1`` bars, so no others are shuffled.
    """
    order_columns = get_time_order_columns(bars)
    newest_first = [F.desc(name) for name in order_columns]
    recent_bars = top_n_per_key(
        filter_usable_bars(bars), ["ticker"], newest_first, period + 1, "_age"
    )
    labelled = label(
        Series.bounded(recent_bars, ["ticker"], order_columns),
        Average(period),
        mark_last=True,
    )
    return labelled.frame.where(F.col("_age") == 1).select(
        *bars.columns, "mms", "status", F.lit(period).alias("periodo_mms")
    )


def format_compact_alerts(
    signals: DataFrame, period: int = PERIOD, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by the six-column compact signal schema, with ISO timestamps."""
    return signals.select(
        *keep,
        "ticker",
        format_iso_datetime(F.col("datetime")).alias("datetime"),
        "status",
        "close",
        "mms",
        F.lit(period).alias("periodo_mms"),
    )


def recent_alerts(signals: DataFrame, count: int = RECENT_ALERTS) -> DataFrame:
    """Return each ticker's latest ``count`` BUY and SELL rows, ranked by ``recency`` (1 is the latest)."""
    newest_first = [F.desc(name) for name in get_time_order_columns(signals)]
    return top_n_per_key(
        signals.where(is_alert()), ["ticker"], newest_first, count, "recency"
    )


def get_latest_market_alerts(
    signals: DataFrame, count: int = RECENT_ALERTS
) -> DataFrame:
    """Return the latest ``count`` BUY and SELL rows across all tickers, ranked by ``recency``."""
    order_columns = _global_recency_order(signals)
    latest_alerts = signals.where(is_alert()).orderBy(*order_columns).limit(count)
    # The unpartitioned window is safe because it runs after the limit.
    return latest_alerts.withColumn(
        "recency", F.row_number().over(Window.orderBy(*order_columns))
    )


def watchlist_digest(
    signals: DataFrame, watchlists: DataFrame, count: int = RECENT_ALERTS
) -> DataFrame:
    """Return the latest ``count`` alerts across each watchlist's tickers, ranked by ``recency``.

    Only a ticker's own latest ``count`` alerts can qualify, so the rest are filtered out before the join.
    """
    memberships = explode_watchlists(watchlists.select("watchlist_id", "tickers"))
    candidates = recent_alerts(signals, count).drop("recency")
    watchlist_alerts = salted_join(
        memberships, candidates, ["ticker"], spread_by="watchlist_id"
    )
    return top_n_per_key(
        watchlist_alerts,
        ["watchlist_id"],
        _global_recency_order(signals),
        count,
        "recency",
    )


def error_metrics(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute the MAE and RMSE of the close against its moving average, per ticker and overall.

    ``scope`` is ``ticker`` or ``all``; the overall row has the empty string as its ticker.
    """
    average = Average(period)
    error = F.col("error")
    per_ticker = (
        with_averages(build_bar_series(bars), [average])
        .frame.withColumn("error", average.error)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )
    totals = per_ticker.rollup("ticker").agg(
        F.when(F.grouping("ticker") == 0, "ticker").otherwise("all").alias("scope"),
        F.sum("bars").alias("bar_count"),
        (F.sum("absolute") / F.sum("bars")).alias("mae"),
        F.sqrt(F.sum("squared") / F.sum("bars")).alias("rmse"),
    )
    return totals.where(F.col("bar_count") > 0).select(
        "scope",
        F.coalesce("ticker", F.lit("")).alias("ticker"),
        "bar_count",
        "mae",
        "rmse",
    )


def downsample_chart_points(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Downsample BUY/SELL/HOLD signals to all alerts plus each day's first, last, lowest and highest bar.

    Bars are grouped by ticker and day. Each alert also gets a single-row group, so it is always kept.
    """
    series = build_bar_series(bars)
    point, units = F.col("point"), F.col("units")
    group_keys = F.when(is_alert(), F.array(F.lit(None), point)).otherwise(
        F.array(F.lit(None))
    )
    extreme_points = F.array(
        F.min(point),
        F.max(point),
        F.min(F.struct(units, point))["point"],
        F.min(F.struct(-units, point))["point"],
    )
    return (
        label(series, Average(period))
        .frame.withColumn("point", F.struct(*series.order, "close", "mms", "status"))
        .withColumn("alert", F.explode(group_keys))
        .groupBy("ticker", F.to_date("datetime"), "alert")
        .agg(F.array_distinct(extreme_points).alias("points"))
        .select("ticker", "alert", F.inline("points"))
        .where(F.isnotnull("alert") == is_alert())
        .drop("alert")
    )


def _global_recency_order(signals: DataFrame) -> list[Column]:
    time_column, *tiebreakers = get_time_order_columns(signals)
    return [
        F.desc(time_column),
        F.asc("ticker"),
        *[F.desc(name) for name in tiebreakers],
    ]
