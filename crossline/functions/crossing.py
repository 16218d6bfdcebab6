"""Column expressions for moving averages and crossover detection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossline.functions.prices import mean_price
from crossline.settings import PERIOD, PRICE_DECIMALS, SettingsError, require_positive

BUY = "BUY"
SELL = "SELL"
HOLD = "HOLD"
NEUTRO = "NEUTRO"


def crossover_status(gap: Column, previous_gap: Column) -> Column:
    """Return BUY when one series crosses above another, SELL when it crosses below, otherwise HOLD.

    A gap is any value with the same sign as the first series minus the second. A null gap yields HOLD.
    """
    return (
        F.when((gap > 0) & (previous_gap <= 0), BUY)
        .when((gap < 0) & (previous_gap >= 0), SELL)
        .otherwise(HOLD)
    )


def last_bar_status(status: Column) -> Column:
    """Return the display status for the last bar of a series, replacing HOLD with NEUTRO."""
    return F.when(status == HOLD, NEUTRO).otherwise(status)


def is_alert(status_column: str = "status") -> Column:
    """Return true where the status is BUY or SELL."""
    return F.col(status_column).isin(BUY, SELL)


@dataclass(frozen=True)
class Average:
    """Fixed-point expressions for a simple moving average over the last ``period`` rows.

    ``period`` is an integer or the name of a column holding each series' period. The average is
    null until the window has ``min_periods`` rows. The expressions depend on the columns added by
    the operators in :mod:`crossline.operators.averages`.
    """

    period: int | str = PERIOD
    min_periods: int = 1
    decimals: int = PRICE_DECIMALS

    def __post_init__(self) -> None:
        require_positive(min_periods=self.min_periods)
        if not isinstance(self.period, str):
            require_positive(period=self.period)
            if self.min_periods > self.period:
                raise SettingsError("min_periods cannot be greater than period")

    @property
    def total_column(self) -> str:
        """Name of the column holding the rolling sum, in price units."""
        return f"_total_{self.period}"

    @property
    def leaving_column(self) -> str:
        """Name of the column holding the price units just evicted from the window (0 during warm-up)."""
        return f"_leaving_{self.period}"

    @cached_property
    def count(self) -> Column:
        """Number of rows in the window."""
        return self._capped(F.col("_seen"))

    @cached_property
    def total(self) -> Column:
        """Rolling sum over the window, in price units."""
        return self._once_filled(F.col(self.total_column), self.count)

    @cached_property
    def value(self) -> Column:
        """The moving average as a price."""
        return self._per_row(self.total, self.count)

    @cached_property
    def gap(self) -> Column:
        """``(price - average) * count`` in integer price units, so its sign is exact."""
        return F.col("units") * self.count - self.total

    @cached_property
    def error(self) -> Column:
        """``price - average`` as a price."""
        return self._per_row(self.gap, self.count)

    @cached_property
    def previous_value(self) -> Column:
        """The previous row's average; null for the first row of a series."""
        return self._per_row(self._previous_total, self._previous_count)

    @cached_property
    def previous_gap(self) -> Column:
        """The previous row's gap; null for the first row of a series."""
        return F.col("previous_units") * self._previous_count - self._previous_total

    @cached_property
    def status(self) -> Column:
        """Crossover status (BUY, SELL or HOLD) of the price against the average."""
        return crossover_status(self.gap, self.previous_gap)

    @cached_property
    def is_warming_up(self) -> Column:
        """True until both this row's window and the previous row's are full."""
        return F.col("_seen") == self.count

    def status_against(self, other: Average) -> Column:
        """Return the crossover status (BUY, SELL or HOLD) of this average against ``other``."""
        return crossover_status(
            self.total * other.count - other.total * self.count,
            self._previous_total * other._previous_count
            - other._previous_total * self._previous_count,
        )

    @cached_property
    def _previous_count(self) -> Column:
        return self._capped(F.col("_seen") - 1)

    @cached_property
    def _previous_total(self) -> Column:
        total = F.col(self.total_column) - F.col("units") + F.col(self.leaving_column)
        return self._once_filled(total, self._previous_count)

    def _capped(self, row_count: Column) -> Column:
        period = (
            F.col(self.period) if isinstance(self.period, str) else F.lit(self.period)
        )
        return F.least(row_count, period)

    def _once_filled(self, total: Column, count: Column) -> Column:
        return F.when(count >= self.min_periods, total)

    def _per_row(self, units: Column, count: Column) -> Column:
        return mean_price(units, count, self.decimals)
