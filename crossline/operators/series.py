"""Ordered per-key windows that stay parallel under data skew.

``Window.partitionBy("ticker")`` sends all rows of a ticker to one task. A :class:`Series` counts
the rows per key once. Non-hot keys then use that plain window: one shuffle and one sort. Hot keys, which
are too large for one task, are split into chunks with identical results. The count also sets the
number of tasks, so task size stays stable as the number of keys grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crossline.operators.pieces import HotKeyChunks, WindowStep
from crossline.operators.running import RunningAggregate
from crossline.operators.skew import HotKeys, deduplicate_by_key, find_hot_keys
from crossline.settings import require_positive

TASK_ROWS_SETTING = "spark.crossline.seriesTaskRows"

_DEFAULT_TASK_ROWS = 250_000


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys``, in ascending order of the ``order`` columns.

    The order columns must not be null and should be unique within a key. The underlying DataFrame
    must be deterministic, returning the same rows each time it is evaluated.
    """

    ordinary: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeyChunks | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sized_like: DataFrame | None = None,
    ) -> Series:
        """Create series of any length. This triggers one small job to count the rows per key.

        ``sized_like`` is a cheaper DataFrame to count instead, with at least as many rows per key.
        """
        hot_keys = find_hot_keys(df if sized_like is None else sized_like, keys)
        return cls.split(df, keys, order, hot_keys).in_small_tasks(
            hot_keys.ordinary_rows
        )

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], hot_keys: HotKeys
    ) -> Series:
        """Create series using hot keys already detected on ``keys`` or a subset of them."""
        if not hot_keys:
            return cls.bounded(df, keys, order)
        is_hot = hot_keys.is_hot()
        chunks = HotKeyChunks(
            df.where(is_hot), tuple(keys), tuple(order), hot_keys.piece_rows
        )
        return cls(df.where(~is_hot), tuple(keys), tuple(order), chunks)

    @classmethod
    def bounded(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Create series known to be short, such as the bars of one payload, without skew handling."""
        return cls(df, tuple(keys), tuple(order))

    @property
    def frame(self) -> DataFrame:
        """All rows, for both hot and non-hot keys."""
        return self.ordinary.unionByName(self.hot.rows) if self.hot else self.ordinary

    def in_small_tasks(self, row_count: int) -> Series:
        """Deal the ordinary keys, which have up to ``rows`` rows, to tasks of about ``spark.crossline.seriesTaskRows``.

        This takes the place of the shuffle that their windows need. Spark would size that by compressed
        bytes, which gives a task millions of prices to sort. A table that makes no more tasks than there
        are cores is left to Spark.
        """
        spark = self.ordinary.sparkSession
        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
        require_positive(**{TASK_ROWS_SETTING: rows_per_task})
        num_partitions = math.ceil(row_count / rows_per_task)
        if num_partitions <= spark.sparkContext.defaultParallelism:
            return self
        return replace(
            self, ordinary=self.ordinary.repartition(num_partitions, *self.keys)
        )

    def where(self, condition: Column) -> Series:
        """Keep the rows that match ``condition``."""
        return self._row_by_row(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that do not require a window over the whole series."""
        return self._row_by_row(lambda df: df.withColumns(columns))

    def without_copies(self) -> Series:
        """Deduplicate by the key and order columns; rows that match on them must be exact duplicates.

        Non-hot keys reuse the shuffle and sort that their windows already need. Hot keys are deduplicated
        on the map side, since the duplicates may be the cause of the skew.
        """
        is_duplicate = F.lit(True)
        for name in self.order:
            is_duplicate &= F.lag(name).over(self._window()).eqNullSafe(F.col(name))
        ordinary = (
            self.ordinary.withColumn("_copy", is_duplicate)
            .where("NOT _copy")
            .drop("_copy")
        )
        hot = self.hot and replace(
            self.hot, frame=deduplicate_by_key(self.hot.rows, self.keys + self.order)
        )
        return replace(self, ordinary=ordinary, hot=hot)

    def union(self, other: Series) -> Series:
        """Union with series that were split by the same hot keys, filling missing columns with null."""
        if bool(self.hot) != bool(other.hot):
            raise ValueError("the series were not split by the same hot keys")
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        hot = self.hot and replace(
            self.hot, frame=union_by_name(self.hot.rows, other.hot.rows)
        )
        return replace(
            self, ordinary=union_by_name(self.ordinary, other.ordinary), hot=hot
        )

    def regroup(
        self,
        keys: Sequence[str],
        order: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Series:
        """Apply a per-key ``transform``, which must not add rows, and regroup by finer-grained ``keys``."""
        keys, order = tuple(keys), tuple(order)
        hot = self.hot and HotKeyChunks(
            transform(self.hot.rows), keys, order, self.hot.piece_rows
        )
        return Series(transform(self.ordinary), keys, order, hot)

    def rolling(
        self, add_columns: WindowStep, before: int = 0, after: int = 0
    ) -> Series:
        """Apply ``add_columns(df, window)`` to add columns computed over a bounded window.

        They may depend on at most ``before`` preceding rows and ``after`` following rows.
        """
        return replace(
            self,
            ordinary=add_columns(self.ordinary, self._window()),
            hot=self.hot and self.hot.rolling(add_columns, before, after),
        )

    def with_previous(self, **columns: str) -> Series:
        """Add columns lagged by one row, given as ``new_name=source_column``; null on a series' first row."""

        def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: F.lag(source).over(window) for name, source in columns.items()}
            )

        return self.rolling(add_lag_columns, before=1)

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add running aggregates, which depend on all preceding rows of the series."""
        window = self._window()
        return replace(
            self,
            ordinary=self.ordinary.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            ),
            hot=self.hot and self.hot.running(aggregates),
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _row_by_row(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        hot = self.hot and replace(self.hot, frame=transform(self.hot.frame))
        return replace(self, ordinary=transform(self.ordinary), hot=hot)
