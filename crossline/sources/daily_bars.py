"""Bar storage that supports reading the bars around a batch of updates without a full scan.

Bars are partitioned by day, with an index of bar counts per ticker and day. Cumulative counts over
the index identify the days that hold a given number of bars before and after an update, regardless
of gaps in the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.operators.bars import get_distinct_epoch_days, filter_usable_bars
from crossline.operators.skew import lookup_join
from crossline.schemas import BAR_KEY
from crossline.sources.table_set import DraftVersion, Table, Version
from crossline.sources.workspace import stage

_TICKER_DAY_KEY = ("ticker", "day")


class DailyBarStore:
    """Reads and writes ``table``, partitioned by day and keyed by ticker and timestamp, and its index."""

    def __init__(self, table: Table) -> None:
        self.table = table
        self._index = Table(
            f"{table.name}_per_day",
            "ticker STRING, day DATE, bar_count BIGINT",
            key=_TICKER_DAY_KEY,
        )

    def replace(self, draft: DraftVersion, bars: DataFrame) -> None:
        """Overwrite the table with ``bars`` and rebuild its index."""
        draft.replace(
            self._index, _per_day(draft.replace(self.table, bars), "bar_count")
        )

    def around(self, version: Version, updates: DataFrame, reach: int) -> DataFrame:
        """Read full days covering at least ``reach`` bars before and after each update, where available."""
        if self.table.name not in version.folders:
            return version.read(self.table)
        required_days = stage(
            self._days_around(version, filter_usable_bars(updates), reach),
            "nearby-days",
        )
        stored_bars = version.read(
            self.table, get_distinct_epoch_days(required_days, "day")
        ).withColumn("day", F.to_date("datetime"))
        return stage(
            lookup_join(
                stored_bars, required_days, _TICKER_DAY_KEY, spread_by="datetime"
            ).drop("day"),
            "nearby-bars",
        )

    def upsert(
        self, draft: DraftVersion, changes: DataFrame, nearby_bars: DataFrame
    ) -> DataFrame:
        """Upsert ``changes`` and return them as stored. ``nearby_bars`` is their :meth:`around` result."""
        upserted_bars = draft.add(self.table, changes)
        current_keys = (
            upserted_bars.select(*BAR_KEY)
            .union(nearby_bars.select(*BAR_KEY))
            .distinct()
        )
        draft.add(
            self._index,
            _per_day(current_keys, "bar_count").subtract(
                _per_day(nearby_bars, "bar_count")
            ),
        )
        return upserted_bars

    def _days_around(
        self, version: Version, updates: DataFrame, reach: int
    ) -> DataFrame:
        """Find the days to read per ticker. Windows have one row per day, so skew cannot inflate them."""
        index = version.read_tickers_of(self._index, updates)
        daily_counts = index.join(
            _per_day(updates, "update_count"), list(_TICKER_DAY_KEY), "full"
        ).fillna(0)
        asc_window, desc_window = (
            Window.partitionBy("ticker").orderBy(sort_order("day"))
            for sort_order in (F.asc, F.desc)
        )
        cumulative_count = F.col("through")
        preceding_count = F.col("through") - F.col("bar_count")
        has_updates = F.col("update_count") > 0
        bars_since_update = preceding_count - F.max(
            F.when(has_updates, cumulative_count)
        ).over(asc_window)
        bars_until_update = (
            F.min(F.when(has_updates, preceding_count)).over(desc_window)
            - cumulative_count
        )
        return (
            daily_counts.withColumn("through", F.sum("bar_count").over(asc_window))
            .withColumn("bars_between", F.least(bars_since_update, bars_until_update))
            .where(F.col("bars_between") < reach)
            .select(*_TICKER_DAY_KEY)
        )


def _per_day(bars: DataFrame, count_column: str) -> DataFrame:
    return bars.groupBy("ticker", F.to_date("datetime").alias("day")).agg(
        F.count("*").alias(count_column)
    )
