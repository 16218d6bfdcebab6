"""Goodness of fit and forecast accuracy of moving averages against closing prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY, SELL, Average
from crossline.functions.metrics import mae, rmse
from crossline.functions.prices import from_units, mean_price
from crossline.operators.averages import (
    future_close_units,
    with_averages,
    with_future_closes,
)
from crossline.operators.bars import build_bar_series
from crossline.operators.running import running_count
from crossline.settings import HORIZONS, PERIOD


def period_sweep(
    bars: DataFrame, periods: Sequence[int] = (5, 10, 20, 50, 200)
) -> DataFrame:
    """Compute alert counts, MAE and RMSE per ticker and period, using a single sort."""
    averages = [Average(period) for period in periods]
    metrics = [
        F.struct(
            F.lit(average.period).alias("periodo_mms"),
            F.count("*").alias("bar_count"),
            F.count_if(average.status == BUY).alias("buy_count"),
            F.count_if(average.status == SELL).alias("sell_count"),
            mae(average.error).alias("mae"),
            rmse(average.error).alias("rmse"),
        )
        for average in averages
    ]
    return _aggregate_and_unpivot(
        with_averages(build_bar_series(bars), averages).frame, metrics
    )


def forecast_errors(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS, period: int = PERIOD
) -> DataFrame:
    """Compute the errors of moving-average and naive (last close) forecasts, per ticker and horizon."""
    average = Average(period)

    def build_metrics(horizon: int) -> Column:
        future_units = future_close_units(horizon)
        mms_error = mean_price(
            future_units * average.count - average.total, average.count
        )
        naive_error = from_units(future_units - F.col("units"))
        return F.struct(
            F.lit(horizon).alias("horizon"),
            F.count(future_units).alias("pair_count"),
            mae(mms_error).alias("mms_mae"),
            rmse(mms_error).alias("mms_rmse"),
            mae(naive_error).alias("naive_mae"),
            rmse(naive_error).alias("naive_rmse"),
        )

    pairs = with_future_closes(build_bar_series(bars), average, horizons).frame
    return _aggregate_and_unpivot(pairs, [build_metrics(h) for h in horizons]).where(
        F.col("pair_count") > 0
    )


def reversion_fit(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Fit a least-squares regression of the next price change on ``close - mms``, per ticker.

    A negative slope indicates mean reversion.
    """
    average = Average(period)
    future_units = future_close_units(1)
    pairs = with_future_closes(build_bar_series(bars), average, [1]).frame.select(
        "ticker",
        F.when(future_units.isNotNull(), average.error).alias("x"),
        from_units(future_units - F.col("units")).alias("y"),
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    return pairs.groupBy("ticker").agg(
        F.count("y").alias("pair_count"),
        F.when(x_varies, F.regr_slope("y", "x")).alias("slope"),
        F.when(x_varies, F.regr_intercept("y", "x")).alias("intercept"),
        F.when(x_varies & y_varies, F.regr_r2("y", "x")).alias("r2"),
    )


def trend_spells(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Return each ticker's streaks of consecutive bars ``above``, ``below`` or ``equal`` to the average."""
    average = Average(period)
    sign_changed = ~F.signum(average.gap).eqNullSafe(F.signum(average.previous_gap))
    side = (
        F.when(F.col("sign") > 0, "above")
        .when(F.col("sign") < 0, "below")
        .otherwise("equal")
    )
    return (
        with_averages(build_bar_series(bars), [average])
        .running(spell_no=running_count(sign_changed))
        .frame.groupBy("ticker", F.col("spell_no").cast("int").alias("spell_no"))
        .agg(
            F.max(average.gap).alias("sign"),
            F.min("datetime").alias("started_at"),
            F.max("datetime").alias("ended_at"),
            F.count("*").alias("bar_count"),
            F.max(F.abs(average.error)).alias("max_gap"),
        )
        .select(
            "ticker",
            "spell_no",
            side.alias("side"),
            "started_at",
            "ended_at",
            "bar_count",
            "max_gap",
        )
    )


def _aggregate_and_unpivot(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Aggregate all metrics into one wide row per ticker, then unpivot, to avoid duplicating bars."""
    wide = df.groupBy("ticker").agg(F.array(*metrics).alias("results"))
    return wide.select("ticker", F.inline("results"))
