"""Backtests of a long-only strategy that buys one share on a BUY alert and sells it on SELL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY, SELL, Average, is_alert
from crossline.functions.prices import from_units
from crossline.operators.averages import (
    future_close_units,
    with_averages,
    with_future_closes,
)
from crossline.operators.bars import build_bar_series, get_time_order_columns
from crossline.operators.running import (
    RunningAggregate,
    running_count,
    running_last,
    running_max,
    running_sum,
)
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.settings import HORIZONS, PERIOD


def signal_outcomes(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS, period: int = PERIOD
) -> DataFrame:
    """Measure how often and how far the close moved in the signalled direction, per ticker, status and horizon."""
    average = Average(period)
    units = F.col("units")
    future_units = F.col("later")
    outcomes = [
        F.struct(F.lit(h).alias("horizon"), future_close_units(h).alias("later"))
        for h in horizons
    ]
    is_hit = F.when(F.col("status") == BUY, future_units > units).otherwise(
        future_units < units
    )
    return (
        with_future_closes(build_bar_series(bars), average, horizons)
        .frame.withColumn("status", average.status)
        .where(is_alert() & (units > 0))
        .select("ticker", "status", units, F.inline(F.array(*outcomes)))
        .where(future_units.isNotNull())
        .groupBy("ticker", "status", "horizon")
        .agg(
            F.count("*").alias("alert_count"),
            F.count_if(is_hit).alias("hit_count"),
            F.avg(future_units / units).alias("mean_ratio"),
        )
    )


def compute_round_trips(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Pair each entry BUY with its exit SELL. Exit columns are null for open positions."""
    average = Average(period)
    in_position = F.coalesce("held", F.lit(False))
    is_entry = (F.col("status") == BUY) & ~in_position
    is_exit = (F.col("status") == SELL) & in_position
    trades = (
        label(_build_close_series(bars), average)
        .running(held=_position_flag(average), position=running_count())
        .where(is_entry | is_exit)
        .running(trip_no=running_count(is_entry))
    )

    def get_entry_value(column: str) -> Column:
        return F.max(F.when(is_entry, F.col(column)))

    def get_exit_value(column: str) -> Column:
        return F.max(F.when(is_exit, F.col(column)))

    return trades.frame.groupBy(
        "ticker", F.col("trip_no").cast("int").alias("trip_no")
    ).agg(
        get_entry_value("datetime").alias("entry_at"),
        from_units(get_entry_value("units")).alias("entry_close"),
        get_exit_value("datetime").alias("exit_at"),
        from_units(get_exit_value("units")).alias("exit_close"),
        (get_exit_value("position") - get_entry_value("position")).alias("bars_held"),
        from_units(get_exit_value("units") - get_entry_value("units")).alias("gain"),
    )


def performance(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Compute the strategy's gain and maximum drawdown, and the buy-and-hold gain, per ticker."""
    average = Average(period)
    gain = _position_gain("held")
    equity = F.col("equity")
    equity_curves = (
        with_averages(_build_close_series(bars), [average])
        .running(held=_position_flag(average))
        .running(equity=running_sum(gain))
        .running(peak=running_max(F.greatest(equity, F.lit(0))))
    )
    return equity_curves.frame.groupBy("ticker").agg(
        F.count("*").alias("bar_count"),
        F.count_if("held").alias("held_count"),
        from_units(F.sum(gain)).alias("signal_gain"),
        from_units(F.max(F.col("peak") - equity)).alias("max_drawdown"),
        from_units(F.sum(_move())).alias("hold_gain"),
    )


def run_walk_forward(
    bars: DataFrame,
    periods: Sequence[int] = (5, 10, 20, 50),
    default_period: int = PERIOD,
) -> DataFrame:
    """Evaluate the previous week's most profitable period out of sample, per ticker and UTC week.

    Ties go to the shortest period. Weeks without bars are skipped.
    """
    averages = [Average(period) for period in sorted({*periods, default_period})]
    weekly_gains = (
        with_averages(_build_close_series(bars), averages)
        .running(
            **{
                f"held_{average.period}": _position_flag(average)
                for average in averages
            }
        )
        .frame.groupBy(
            "ticker", F.trunc(F.to_date("datetime"), "week").alias("week_start")
        )
        .agg(
            F.map_from_arrays(
                F.lit([average.period for average in averages]),
                F.array(
                    *[
                        F.sum(_position_gain(f"held_{average.period}"))
                        for average in averages
                    ]
                ),
            ).alias("gains")
        )
    )
    gains, chosen = F.col("gains"), F.col("chosen")
    best_candidate = F.array_min(
        F.array(
            *[
                F.struct((-gains[p]).alias("loss"), F.lit(p).alias("period"))
                for p in periods
            ]
        )
    )
    # Window partitions stay small even for hot tickers, as there is only one row per ticker and week.
    week_window = Window.partitionBy("ticker").orderBy("week_start")
    return (
        weekly_gains.withColumn("chosen", F.lag(best_candidate).over(week_window))
        .where(chosen.isNotNull())
        .select(
            "ticker",
            "week_start",
            chosen["period"].alias("periodo_mms"),
            from_units(-chosen["loss"]).alias("train_gain"),
            from_units(F.element_at(gains, chosen["period"])).alias("test_gain"),
            from_units(gains[default_period]).alias("default_gain"),
        )
    )


def _build_close_series(bars: DataFrame) -> Series:
    """Build a series with only the backtest's columns, since hot tickers are materialised between steps."""
    return build_bar_series(
        bars.select("ticker", *get_time_order_columns(bars), "close")
    )


def _position_flag(average: Average) -> RunningAggregate:
    """Return a running flag for whether the last alert before a bar was BUY; null before the first alert.

    A series starts equal to its average and every move off the average raises an alert, so it is
    enough to check whether the last nonzero gap before the bar was positive.
    """
    gap = average.previous_gap
    return running_last(F.when(gap != 0, gap > 0))


def _move() -> Column:
    return F.coalesce(F.col("units") - F.col("previous_units"), F.lit(0))


def _position_gain(flag_column: str) -> Column:
    return F.when(F.col(flag_column), _move()).otherwise(0)
