"""Label prices BUY, SELL, HOLD or NEUTRO based on moving average crossovers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import (
    Average,
    last_bar_status,
    crossover_status,
    is_alert,
)
from crossline.operators.averages import (
    WindowColumnsBuilder,
    with_averages,
    with_exponential_average,
)
from crossline.operators.bars import (
    build_bar_series,
    build_deduplicated_series,
    resample_bars,
)
from crossline.operators.series import Series
from crossline.operators.trades import build_trade_series
from crossline.schemas import VALUE_COLUMNS
from crossline.settings import PERIOD, PRICE_DECIMALS

_EMA_TOLERANCE = 0.0000005


def label(
    series: Series,
    average: Average,
    *,
    price: str = "close",
    mark_last: bool = False,
    neighbours: WindowColumnsBuilder = lambda window: {},
    lookahead: int = 1,
) -> Series:
    """Add ``mms``, ``status`` and ``next_time`` (the next row's timestamp) to a series.

    With ``mark_last``, a HOLD on the last row of a series becomes NEUTRO. ``neighbours`` and
    ``lookahead`` are passed to :func:`~crossline.operators.averages.with_averages`. The column
    expressions of ``average`` can be used on the result.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {"next_time": F.lead(series.order[0]).over(window), **neighbours(window)}

    labelled = with_averages(
        series, [average], price, build_window_columns, max(lookahead, 1)
    ).with_columns(mms=average.value, status=average.status)
    if not mark_last:
        return labelled
    status = F.col("status")
    return labelled.with_columns(
        status=F.when(F.isnull("next_time"), last_bar_status(status)).otherwise(status)
    )


def signals(
    bars: DataFrame,
    period: int = PERIOD,
    *,
    min_periods: int = 1,
    mark_last: bool = True,
    keys: Sequence[str] = ("ticker",),
    order: Sequence[str] | None = None,
    decimals: int = PRICE_DECIMALS,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return the usable bars with ``mms`` (the mean of the last ``period`` closes) and ``status``.

    The window is row-based, so nights and gaps do not reset the average. With ``min_periods=period``
    it is null, and raises no alert, until the window is full. For ``keys``, ``order`` and
    ``sized_like``, see :meth:`Series.of <crossline.operators.series.Series.of>`.
    """
    average = Average(period, min_periods, decimals)
    labelled = label(
        build_bar_series(bars, keys, order, sized_like), average, mark_last=mark_last
    )
    return labelled.frame.select(*_get_non_label_columns(bars), "mms", "status")


def alerts(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Return only the BUY and SELL rows of :func:`signals`."""
    return signals(bars, period, mark_last=False).where(is_alert())


def with_previous_bar(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Return BUY/SELL/HOLD signals with the prior bar's ``prev_datetime``, ``prev_close`` and ``prev_mms``."""
    average = Average(period)
    labelled = label(
        build_bar_series(bars),
        average,
        neighbours=lambda window: {
            "prev_datetime": F.lag("datetime").over(window),
            "prev_close": F.lag("close").over(window),
        },
    )
    return labelled.frame.select(
        *_get_non_label_columns(bars),
        "mms",
        "status",
        "prev_datetime",
        "prev_close",
        average.previous_value.alias("prev_mms"),
    )


def trade_signals(ticks: DataFrame, period: int = PERIOD) -> DataFrame:
    """Deduplicate trades and label each against the mean of its ticker's last ``period`` trade prices."""
    labelled = label(
        build_trade_series(ticks), Average(period), price="price", mark_last=True
    )
    return labelled.frame.select(*ticks.columns, "mms", "status")


def compute_dual_average_signals(
    bars: DataFrame, fast_period: int = 5, period: int = PERIOD
) -> DataFrame:
    """Label bars by whether ``fast_mms``, rather than the close, crossed ``mms``."""
    fast, slow = Average(fast_period), Average(period)
    return with_averages(build_bar_series(bars), [fast, slow]).frame.select(
        *_get_non_label_columns(bars),
        fast.value.alias("fast_mms"),
        slow.value.alias("mms"),
        fast.status_against(slow).alias("status"),
    )


def compute_ema_signals(bars: DataFrame, period: int = PERIOD) -> DataFrame:
    """Label bars against ``ema``, an exponential moving average over the ticker's full history.

    A close within half a fixed-point price unit of the average is treated as equal to it.
    """

    def apply_tolerance(gap_column: str) -> Column:
        return F.when(F.abs(gap_column) > _EMA_TOLERANCE, F.col(gap_column)).otherwise(
            0.0
        )

    averaged = with_exponential_average(build_bar_series(bars), period)
    status = crossover_status(
        apply_tolerance("ema_gap"), apply_tolerance("previous_ema_gap")
    )
    return averaged.frame.select(
        *_get_non_label_columns(bars), "ema", status.alias("status")
    )


def compute_interval_signals(
    bars: DataFrame, intervals: Sequence[int] = (60, 120, 1440), period: int = PERIOD
) -> DataFrame:
    """Resample the last loaded version of each bar to ``intervals`` minutes and label each series."""
    keys = ["ticker", "interval_minutes"]
    resampled = build_deduplicated_series(bars).regroup(
        keys, ["datetime"], lambda df: resample_bars(df, intervals)
    )
    labelled = label(resampled, Average(period), mark_last=True)
    return labelled.frame.select(*keys, "datetime", *VALUE_COLUMNS, "mms", "status")


def _get_non_label_columns(bars: DataFrame) -> list[str]:
    """Return the column names of ``bars``, excluding labels from an earlier analysis."""
    return [name for name in bars.columns if name not in ("mms", "status")]
