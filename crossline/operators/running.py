"""Running aggregates that can be computed in chunks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate from the start of a series up to the current row.

    ``accumulate`` is its window function. ``summarise(value, sort_key)`` is the same aggregate over
    unordered rows, and ``combine(left, right)`` merges the results of two consecutive row ranges.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool = True

    def over(self, window: WindowSpec) -> Column:
        """Return the running aggregate within each window partition."""
        frame_end = Window.currentRow if self.include_current else -1
        running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return self.accumulate(self.value).over(running_window)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of ``value``, which must not be null."""
    return RunningAggregate(
        value,
        F.sum,
        lambda values, _: F.sum(values),
        lambda left, right: F.coalesce(left, F.lit(0)) + right,
    )


def running_count(condition: Column | None = None) -> RunningAggregate:
    """Return the cumulative count of rows, or of those matching ``condition`` if given."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column, include_current: bool = True) -> RunningAggregate:
    """Return the cumulative maximum of ``value``."""
    return RunningAggregate(
        value, F.max, lambda values, _: F.max(values), F.greatest, include_current
    )


def running_last(value: Column, include_current: bool = True) -> RunningAggregate:
    """Return the most recent non-null value (forward fill)."""
    return RunningAggregate(
        value,
        lambda values: F.last(values, ignorenulls=True),
        lambda values, sort_key: F.max_by(values, F.when(values.isNotNull(), sort_key)),
        lambda left, right: F.coalesce(right, left),
        include_current,
    )
