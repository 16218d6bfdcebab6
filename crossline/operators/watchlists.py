"""Validate watchlist settings and analyse the tickers on each watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import Average, last_bar_status, is_alert
from crossline.functions.times import days, time_literal
from crossline.operators.averages import with_variable_period_average
from crossline.operators.bars import (
    filter_lookback_window,
    get_max_timestamp,
    get_time_order_columns,
    filter_usable_bars,
)
from crossline.operators.series import Series
from crossline.operators.skew import find_hot_keys, salted_join
from crossline.settings import LOOKBACK_DAYS, PERIOD

_ANALYSIS_KEY = ("ticker", "periodo_mms", "lookback_days")
_MAX_LOOKBACK_DAYS = 10_000_000


def with_validated_settings(watchlists: DataFrame) -> DataFrame:
    """Fill null settings with defaults and add ``fault``, which is null for valid watchlists."""
    filled = watchlists.fillna({"periodo_mms": PERIOD, "lookback_days": LOOKBACK_DAYS})
    return filled.withColumn(
        "fault",
        F.when(F.col("periodo_mms") < 1, "period_below_one").when(
            F.col("lookback_days") < 1, "lookback_below_one"
        ),
    )


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Explode ``tickers`` into one row per watchlist and distinct, non-null ``ticker``."""
    ticker = F.explode(F.array_distinct(F.array_compact("tickers")))
    return watchlists.withColumn("ticker", ticker).drop("tickers")


def get_watched_tickers(watchlists: DataFrame) -> DataFrame:
    """Return each watched ticker with ``watchlist_count``, the number of watchlists containing it."""
    return (
        explode_watchlists(watchlists)
        .groupBy("ticker")
        .agg(F.count("*").alias("watchlist_count"))
    )


def filter_watched_bars(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Filter bars to watched tickers and add ``watchlist_count``, without duplicating rows."""
    watched_bars = salted_join(
        bars, get_watched_tickers(watchlists), ["ticker"], spread_by="bar_id"
    )
    return watched_bars.select(*bars.columns, "watchlist_count")


def compute_member_statuses(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Analyse each row of :func:`explode_watchlists` with its own period and lookback, as of the latest bar.

    Adds the last bar's ``datetime``, ``status``, ``close`` and ``mms`` and the lookback window's
    ``bar_count`` and ``alert_count``; all are null for a ticker with no bars in that window. Results
    are computed once per distinct ticker and settings, then joined back to the watchlists.
    """
    analysis_keys = members.select(*_ANALYSIS_KEY).distinct()
    end_time = get_max_timestamp(bars)
    max_lookback = members.agg(F.max("lookback_days")).first()[0] or 1
    recent_bars = filter_usable_bars(
        filter_lookback_window(bars, min(max_lookback, _MAX_LOOKBACK_DAYS), end_time)
    )
    hot_keys = find_hot_keys(recent_bars, ["ticker"])
    age_days = F.call_function(
        "div", time_literal(end_time) - F.col("datetime"), days(1)
    )
    bars_with_age = recent_bars.withColumn("days_old", age_days)
    lookback_bars = hot_keys.join(bars_with_age, analysis_keys, ["bar_id"]).where(
        F.col("days_old") < F.col("lookback_days")
    )

    # An analysis key never has more bars than its ticker, so only check for skew if a ticker is hot.
    series = (Series.of if hot_keys else Series.bounded)(
        lookback_bars, _ANALYSIS_KEY, get_time_order_columns(bars)
    )
    average = Average("periodo_mms")
    bars_with_average = with_variable_period_average(series, average)
    bar_struct = F.struct(*series.order, "close", average.value.alias("mms"), "status")
    results = (
        bars_with_average.withColumn("status", average.status)
        .groupBy(*_ANALYSIS_KEY)
        .agg(
            F.max(bar_struct).alias("last"),
            F.count("*").alias("bar_count"),
            F.count_if(is_alert()).alias("alert_count"),
        )
        .select(
            *_ANALYSIS_KEY,
            "last.datetime",
            last_bar_status(F.col("last.status")).alias("status"),
            "last.close",
            "last.mms",
            "bar_count",
            "alert_count",
        )
    )
    return salted_join(
        members, results, _ANALYSIS_KEY, spread_by="watchlist_id", how="left"
    )
