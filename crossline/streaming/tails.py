"""Moving average state persisted between micro-batches.

The *tail* of a series is its last ``period`` rows. This is the only history needed to compute the
averages and statuses of later rows, so the state is bounded per series and needs no TTL. Each
micro-batch reads the tails of its own tickers and rewrites only those that received new rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.crossing import Average
from crossline.operators.averages import with_averages, with_variable_period_average
from crossline.operators.series import Series
from crossline.sources.table_set import DraftVersion, Table
from crossline.sources.workspace import cached


class SeriesTailState:
    """State table holding the tail of each series identified by ``keys``.

    Rows follow ``schema``, and each series has one row per ``datetime``.
    """

    def __init__(self, schema: str, keys: Sequence[str] = ("ticker",)) -> None:
        self.keys = list(keys)
        # A tail never shrinks, so upserting by row number overwrites every row of the previous tail.
        self.table = Table("tail", f"{schema}, place INT", key=(*keys, "place"))

    def followed_by(
        self, df: DataFrame, draft: DraftVersion, tickers: DataFrame | None = None
    ) -> DataFrame:
        """Union ``df`` with the stored tails of its tickers, flagging the rows from ``df`` as ``is_new``.

        ``tickers`` is an optional DataFrame that has the same tickers as ``df`` but is cheaper to compute.
        """
        tails = draft.read_tickers_of(
            self.table, df if tickers is None else tickers
        ).drop("place")
        new_rows = df.select(*tails.columns, F.lit(True).alias("is_new"))
        return new_rows.unionByName(tails.withColumn("is_new", F.lit(False)))

    @contextmanager
    def label(
        self, series: Series, average: Average, draft: DraftVersion
    ) -> Iterator[DataFrame]:
        """Save the updated tails of ``series`` and yield its new rows with ``mms``, ``status`` and ``error``."""
        signals = _with_average(series, average).select(
            *self.table.columns[:-1],
            "is_new",
            "in_last_window",
            average.value.alias("mms"),
            average.status.alias("status"),
            average.error.alias("error"),
        )
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("datetime"))
        tail_cols = {
            "place": F.row_number().over(newest_first),
            "has_grown": F.first("is_new").over(newest_first),
        }
        with cached(signals):
            draft.add(
                self.table,
                signals.where("in_last_window")
                .withColumns(tail_cols)
                .where("has_grown"),
            )
            yield signals.where("is_new")


def _with_average(series: Series, average: Average) -> DataFrame:
    if isinstance(average.period, str):
        return with_variable_period_average(series, average)
    return with_averages(
        series,
        [average],
        neighbours=lambda window: {
            "in_last_window": F.lead("units", average.period).over(window).isNull()
        },
        ahead=average.period,
    ).frame
