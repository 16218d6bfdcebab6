"""Moving averages over a :class:`~crossline.operators.series.Series`."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import Average
from crossline.functions.prices import from_units, to_units
from crossline.operators.running import (
    RunningAggregate,
    running_count,
    running_last,
    running_sum,
)
from crossline.operators.series import Series
from crossline.settings import SettingsError

WindowColumnsBuilder = Callable[[WindowSpec], Mapping[str, Column]]

_MAX_WEIGHT_DIGITS = 250


def add_average_columns(
    frame: DataFrame,
    window: WindowSpec,
    averages: Sequence[Average],
    price: str = "close",
    **neighbours: Column,
) -> DataFrame:
    """Add ``units``, ``previous_units`` and the other columns required by ``averages``.

    Intended as a :meth:`Series.rolling` transform with a lookback of the longest period.
    ``neighbours`` are extra window columns computed in the same pass; they may reference ``units``.

    Each rolling sum is the running sum of values entering the window minus those leaving it, so the
    per-row cost is independent of the period and all averages share one sort.
    """
    units = F.col("units")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_columns = {
        "_seen": F.row_number().over(window),
        "previous_units": F.lag(units).over(window),
        **{a.leaving_column: F.lag(units, a.period, 0).over(window) for a in averages},
        **neighbours,
    }
    rolling_sums = {
        a.total_column: F.sum(units - F.col(a.leaving_column)).over(cumulative_window)
        for a in averages
    }
    with_units = frame.withColumn("units", to_units(F.col(price), averages[0].decimals))
    return with_units.withColumns(window_columns).withColumns(rolling_sums)


def with_averages(
    series: Series,
    averages: Sequence[Average],
    price: str = "close",
    neighbours: WindowColumnsBuilder = lambda window: {},
    ahead: int = 0,
) -> Series:
    """Add the columns required to evaluate ``averages`` on a series.

    The columns returned by ``neighbours(window)`` may look back up to the longest period and forward
    up to ``ahead`` rows.
    """
    return series.rolling(
        lambda frame, window: add_average_columns(
            frame, window, averages, price, **neighbours(window)
        ),
        before=max(average.period for average in averages),
        after=ahead,
    )


def with_future_closes(
    series: Series, average: Average, horizons: Sequence[int]
) -> Series:
    """Add the columns required by ``average`` and by :func:`future_close_units` for each of the ``horizons``."""
    return with_averages(
        series,
        [average],
        neighbours=lambda window: {
            f"_later_{h}": F.lead("units", h).over(window) for h in horizons
        },
        ahead=max(horizons),
    )


def future_close_units(horizon: int) -> Column:
    """Return the close ``horizon`` rows ahead, in units, or null if the series ends before that."""
    return F.col(f"_later_{horizon}")


def with_variable_period_average(series: Series, average: Average) -> DataFrame:
    """Like :func:`with_averages`, but ``average.period`` names one of the series' key columns.

    Window frame bounds must be constant, so the rolling sum is a difference of running sums. The row
    one period earlier is the previous row with the same row number modulo the period. The added
    ``in_last_window`` column flags the rows covered by the series' final average.
    """
    units = F.col("units")
    cumulative_sum = F.col("_summed")
    numbered = (
        series.with_columns(units=to_units(F.col("close"), average.decimals))
        .running(
            **_count_and_lag_aggregates(),
            _summed=running_sum(units.cast("decimal(19, 0)")),
        )
        .with_columns(_phase=F.col("_seen") % F.col(average.period))
    )

    def add_window_columns(frame: DataFrame, window: WindowSpec) -> DataFrame:
        return frame.withColumns(
            {
                average.total_column: cumulative_sum
                - F.lag(cumulative_sum, 1, 0).over(window),
                average.leaving_column: F.lag(units, 1, 0).over(window),
                "in_last_window": F.lead(units).over(window).isNull(),
            }
        )

    by_phase = numbered.regroup([*series.keys, "_phase"], ["_seen"])
    return by_phase.rolling(add_window_columns, before=1, after=1).frame


def with_exponential_average(series: Series, period: int) -> Series:
    """Add the exponential moving average ``ema``, ``ema_gap`` (close minus EMA) and ``previous_ema_gap``.

    With ``decay = 1 - 2 / (period + 1)`` the gap follows ``gap = decay * (previous gap + move)``,
    which is a weighted running sum of price moves. The weights are unbounded, so to avoid overflow the
    sum restarts in blocks, each carrying over the previous block's final gap. The carry-over decays by
    about 250 orders of magnitude per block, far below double precision.
    """
    if period < 2:
        raise SettingsError(
            f"an exponential average needs a period of at least 2, not {period}"
        )
    decay = (period - 1) / (period + 1)
    block_size = int(_MAX_WEIGHT_DIGITS / -math.log10(decay))
    units = F.col("units")
    index = F.col("_seen") - 1
    offset = index % block_size

    moves = (
        series.with_columns(units=to_units(F.col("close")))
        .running(**_count_and_lag_aggregates())
        .with_columns(_move=from_units(units - F.coalesce("previous_units", units)))
    )
    block_window = (
        Window.partitionBy(*series.keys, index - offset)
        .orderBy(*series.order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    weighted_sum = F.sum(F.col("_move") * F.pow(F.lit(decay), -offset)).over(
        block_window
    )
    local_gap = F.col("_weighted") * F.pow(F.lit(decay), offset + 1)
    previous_block_gap = running_last(
        F.when(offset == block_size - 1, local_gap), include_current=False
    )
    carry_over = F.coalesce("_inherited", F.lit(0.0)) * F.pow(F.lit(decay), offset + 1)
    return (
        moves.with_columns(_weighted=weighted_sum)
        .running(_inherited=previous_block_gap)
        .with_columns(ema_gap=local_gap + carry_over)
        .with_columns(
            ema=from_units(units) - F.col("ema_gap"),
            previous_ema_gap=F.col("ema_gap") / decay - F.col("_move"),
        )
    )


def _count_and_lag_aggregates() -> dict[str, RunningAggregate]:
    return {
        "_seen": running_count(),
        "previous_units": running_last(F.col("units"), include_current=False),
    }
