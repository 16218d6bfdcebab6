"""Market-wide reports: breadth, top deviations, and sketch-based activity estimates."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY, SELL, Average
from crossline.functions.metrics import status_counts
from crossline.operators.bars import build_bar_series, is_last_per_datetime
from crossline.operators.signals import label
from crossline.operators.skew import top_n_per_key
from crossline.settings import PERIOD, require_positive

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2000
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total row count.
_COUNTERS_PER_SHARE = 40


def market_breadth(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Count the tickers above, below, equal to and crossing their moving average, per bar timestamp."""
    average = Average(period)
    gap = F.col("gap")
    return (
        label(build_bar_series(bars), average)
        .frame.where(is_last_per_datetime())
        .withColumn("gap", average.gap)
        .groupBy("datetime")
        .agg(
            F.count("*").alias("ticker_count"),
            F.count_if(gap > 0).alias("above_count"),
            F.count_if(gap < 0).alias("below_count"),
            F.count_if(gap == 0).alias("equal_count"),
            *status_counts(BUY, SELL),
        )
    )


def top_deviations(bars: DataFrame, count: int = 10, period: int = PERIOD) -> DataFrame:
    """Return the top ``count`` tickers per UTC day, ranked by ``abs(close - mms) / mms`` at their last bar."""
    average = Average(period)
    day = F.to_date("datetime")
    daily_closes = (
        label(build_bar_series(bars), average)
        .frame.where(~F.to_date("next_time").eqNullSafe(day))
        .where((F.col("units") > 0) & (average.total > 0))
        .select(
            day.alias("bar_date"),
            "ticker",
            "close",
            "mms",
            _relative_deviation(average).alias("deviation"),
        )
    )
    order_columns = [F.abs("deviation").desc(), F.asc("ticker")]
    return top_n_per_key(
        daily_closes, ["bar_date"], order_columns, count, "place"
    ).select("bar_date", "place", "ticker", "close", "mms", "deviation")


def compute_deviation_quantiles(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Estimate quantiles of ``abs(close - mms) / mms`` per UTC day, with a rank error of at most 0.05%."""
    average = Average(period)
    estimates = F.percentile_approx(
        F.abs(_relative_deviation(average)),
        list(_QUANTILES.values()),
        _QUANTILE_ACCURACY,
    )
    return (
        label(build_bar_series(bars), average)
        .frame.where(average.total > 0)
        .groupBy(F.to_date("datetime").alias("bar_date"))
        .agg(
            F.count("*").alias("bar_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def summarise_daily_alerts(alerts: DataFrame) -> DataFrame:
    """Compute the alert count and a 16 KiB HyperLogLog sketch of tickers, per UTC day and status."""
    # Hash the tickers first: the sketch ignores empty strings, which are valid tickers.
    ticker_sketch = F.hll_sketch_agg(F.xxhash64("ticker"), _DISTINCT_SKETCH_BITS)
    return alerts.groupBy(F.to_date("datetime").alias("day"), "status").agg(
        F.count("*").alias("alert_count"), ticker_sketch.alias("ticker_sketch")
    )


def roll_up_alert_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries into alert counts and approximate distinct ticker counts per day, week and month."""
    grains = F.create_map(
        F.lit("day"),
        F.col("day"),
        F.lit("week"),
        F.trunc("day", "week"),
        F.lit("month"),
        F.trunc("day", "month"),
    )
    return (
        summaries.select("*", F.explode(grains).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "status")
        .agg(
            F.sum("alert_count").alias("alert_count"),
            F.hll_sketch_estimate(F.hll_union_agg("ticker_sketch")).alias(
                "ticker_estimate"
            ),
        )
    )


def find_most_traded_tickers(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with at least ``min_share`` of the feed's rows per UTC arrival date, in a single pass.

    Only one sketch per day and task is shuffled. Its error is under a tenth of ``min_share``,
    so no ticker with that share is missed and none with only half of it is reported.
    """
    require_positive(min_share=min_share)
    share_threshold = 0.75 * min_share
    top_k = math.ceil(1 / share_threshold)
    max_items_tracked = math.ceil(_COUNTERS_PER_SHARE / min_share)
    return (
        ticks.groupBy(F.to_date("received_at").alias("feed_date"))
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(f"approx_top_k(ticker, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
        )
        .select(
            "feed_date", "day_rows", F.inline("leaders").alias("ticker", "row_estimate")
        )
        .where(F.col("row_estimate") >= share_threshold * F.col("day_rows"))
        .select("feed_date", "ticker", "day_rows", "row_estimate")
    )


def _relative_deviation(average: Average) -> Column:
    """Compute ``(close - mms) / mms`` from integers, so that equal deviations tie exactly."""
    return F.try_divide(average.gap, average.total)
