"""Backfill the results of many runs without labelling each run's lookback range separately.

A run differs from the continuous series only during its *warm-up*: the first ``period`` bars of its
range, while the moving average window is still filling. The archive is therefore labelled once, and
each run joins to two bars per ticker: the first in its range, which holds the warm-up closes, and
the last. Counts in between are differences of running counts. The cost scales with archive size plus
output size, rather than archive size times the number of overlapping runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import (
    Average,
    last_bar_status,
    crossover_status,
    is_alert,
)
from crossline.functions.prices import mean_price
from crossline.functions.times import days, epoch_periods
from crossline.operators.averages import add_average_columns
from crossline.operators.bars import build_bar_series
from crossline.operators.running import running_count
from crossline.operators.skew import broadcast_if_small
from crossline.settings import LOOKBACK_DAYS, PERIOD, require_positive

_JOIN_BUCKET_MINUTES = 240


def backfill_run_statuses(
    bars: DataFrame,
    runs: DataFrame,
    period: int = PERIOD,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Analyse the range ``(run_at - lookback, run_at]`` for each ticker and each ``run_at`` in ``runs``.

    Returns the last bar's ``datetime``, ``close``, ``mms`` and ``status`` and the range's
    ``bar_count`` and ``alert_count``.
    """
    require_positive(lookback_days=lookback_days)
    intervals = _build_boundary_intervals(
        _label_archive(bars, period), days(lookback_days)
    )
    boundary_bars = (
        _range_join_runs(intervals, runs.select("run_at"))
        .groupBy("ticker", "run_at")
        .agg(
            F.any_value("first", True).alias("first"),
            F.any_value("last", True).alias("last"),
        )
    )
    first = F.col("first")
    last = F.col("last")
    warmup = F.col("opening")
    bar_count = last["position"] - first["position"] + 1
    is_warmed_up = bar_count > period
    warmup_units = F.slice(
        first["units_ahead"], 1, F.least(bar_count, F.lit(period)).cast("int")
    )
    warmup_mms = mean_price(warmup["total"], warmup["count"])
    post_warmup_alerts = F.when(
        is_warmed_up, last["alerts"] - first["alerts"]
    ).otherwise(0)
    return boundary_bars.withColumn(
        "opening", _label_warmup_window(warmup_units)
    ).select(
        "run_at",
        "ticker",
        "last.datetime",
        "last.close",
        F.when(is_warmed_up, last["mms"]).otherwise(warmup_mms).alias("mms"),
        last_bar_status(
            F.when(is_warmed_up, last["status"]).otherwise(warmup["status"])
        ).alias("status"),
        bar_count.alias("bar_count"),
        (warmup["alerts"] + post_warmup_alerts).alias("alert_count"),
    )


def _label_archive(bars: DataFrame, period: int) -> DataFrame:
    average = Average(period)

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        warmup_window = window.rowsBetween(0, period - 1)
        return (
            add_average_columns(
                df,
                window,
                [average],
                previous_time=F.lag("datetime").over(window),
                next_time=F.lead("datetime").over(window),
            )
            .withColumns({"mms": average.value, "status": average.status})
            .withColumn("_alert", is_alert().cast("int"))
            .withColumns(
                {
                    "units_ahead": F.collect_list("units").over(warmup_window),
                    "alerts_ahead": F.sum("_alert").over(warmup_window)
                    - F.col("_alert"),
                }
            )
        )

    labelled = build_bar_series(bars).rolling(
        add_window_columns, before=period, after=period
    )
    return labelled.running(
        position=running_count(), alerts=running_count(is_alert())
    ).frame


def _build_boundary_intervals(labelled: DataFrame, lookback: Column) -> DataFrame:
    """Emit two rows per bar, with the ``[since, until)`` run times for which it is the ``first`` or ``last`` bar."""
    time = F.col("datetime")
    alerts_through_warmup = (F.col("alerts") + F.col("alerts_ahead")).alias("alerts")
    first = F.struct("position", alerts_through_warmup, "units_ahead")
    last = F.struct("position", "alerts", "datetime", "close", "mms", "status")
    is_first = F.col("as_first")
    return labelled.withColumn(
        "as_first", F.explode(F.array(F.lit(True), F.lit(False)))
    ).select(
        "ticker",
        F.greatest(time, F.when(is_first, F.col("previous_time") + lookback)).alias(
            "since"
        ),
        F.least(time + lookback, F.when(~is_first, F.col("next_time"))).alias("until"),
        F.when(is_first, first).alias("first"),
        F.when(~is_first, last).alias("last"),
    )


def _range_join_runs(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    """Range join ``intervals`` to ``runs`` using an equi-join on the time buckets each interval overlaps."""
    since = F.col("since")
    until = F.col("until")
    run_at = F.col("run_at")

    def to_bucket(time: Column) -> Column:
        return epoch_periods(time, _JOIN_BUCKET_MINUTES)

    return (
        intervals.withColumn(
            "bucket", F.explode(F.sequence(to_bucket(since), to_bucket(until)))
        )
        .join(
            broadcast_if_small(runs.withColumn("bucket", to_bucket(run_at))), "bucket"
        )
        .where((run_at >= since) & (run_at < until))
    )


def _label_warmup_window(units: Column) -> Column:
    """Aggregate the warm-up closes into a struct of ``total``, ``count``, ``alerts`` and ``status``."""
    zero = F.lit(0).cast("long")
    initial = _named_struct(
        total=zero, count=zero, side=F.lit(0.0), previous_side=F.lit(0.0), alerts=zero
    )

    def count_alerts(acc: Column) -> Column:
        side = acc["side"]
        return acc["alerts"] + ((side != acc["previous_side"]) & (side != 0)).cast(
            "long"
        )

    def accumulate(acc: Column, close: Column) -> Column:
        return _named_struct(
            total=acc["total"] + close,
            count=acc["count"] + 1,
            side=F.signum(close * acc["count"] - acc["total"]),
            previous_side=acc["side"],
            alerts=count_alerts(acc),
        )

    def finish(acc: Column) -> Column:
        status = crossover_status(acc["side"], acc["previous_side"])
        return _named_struct(
            total=acc["total"],
            count=acc["count"],
            alerts=count_alerts(acc),
            status=status,
        )

    return F.aggregate(units, initial, accumulate, finish)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])
