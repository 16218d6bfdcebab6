"""Filter, clean, union and resample bars."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.prices import finite_or_null, is_finite
from crossline.functions.times import days, period_start, time_literal
from crossline.operators.series import Series
from crossline.schemas import PRICE_COLUMNS
from crossline.settings import LOOKBACK_DAYS, require_positive

ARRIVAL_ORDER = ("received_at", "update_id")

_MAX_SKIPPED_GAPS = 8
_MAX_PUSHDOWN_TICKERS = 200


def normalize_bars(
    df: DataFrame, rename: Mapping[str, str] | None = None, keep: Iterable[str] = ()
) -> DataFrame:
    """Rename source columns, then select those in ``keep`` and the seven bar columns cast to their schema types."""
    return df.withColumnsRenamed(dict(rename or {})).select(
        *keep,
        F.col("ticker").cast("string"),
        F.col("datetime").cast("timestamp_ntz"),
        *[F.col(name).cast("double") for name in PRICE_COLUMNS],
        F.col("volume").cast("long"),
    )


def is_usable_bar() -> Column:
    """Return a predicate for bars that can be averaged: those with a timestamp and a finite close."""
    return F.col("datetime").isNotNull() & is_finite("close")


def filter_usable_bars(bars: DataFrame) -> DataFrame:
    """Drop bars without a timestamp or a finite close; nulls in other columns are allowed."""
    return bars.where(is_usable_bar())


def get_time_order_columns(bars: DataFrame) -> list[str]:
    """Return the sort columns for a ticker's bars: ``datetime``, then ``bar_id`` if present."""
    return [name for name in ("datetime", "bar_id") if name in bars.columns]


def build_bar_series(
    bars: DataFrame,
    keys: Sequence[str] = ("ticker",),
    order: Sequence[str] | None = None,
    sized_like: DataFrame | None = None,
) -> Series:
    """Build one series of usable bars per ticker, ordered by :func:`get_time_order_columns` by default."""
    sizing_df = bars if sized_like is None else sized_like
    return Series.of(
        filter_usable_bars(bars), keys, order or get_time_order_columns(bars), sizing_df
    )


def build_deduplicated_series(bars: DataFrame) -> Series:
    """Like :func:`build_bar_series`, but keep only the last loaded bar per ticker and timestamp."""
    return deduplicate_by_datetime(build_bar_series(bars))


def deduplicate_by_datetime(series: Series) -> Series:
    """Keep the last bar per ``datetime`` in each series. Requires no additional shuffle or sort."""
    with_next_time = series.rolling(
        lambda df, window: df.withColumn("next_time", F.lead("datetime").over(window)),
        after=1,
    )
    return with_next_time.where(is_last_per_datetime())


def is_last_per_datetime() -> Column:
    """Return a predicate for the last bar per ``datetime`` in a series. Requires the ``next_time`` column."""
    return ~F.col("next_time").eqNullSafe(F.col("datetime"))


def filter_tickers(df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Filter to the given tickers by exact string match; None keeps all rows."""
    return df if tickers is None else df.where(F.col("ticker").isin(list(tickers)))


def filter_matching_tickers(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the tickers in ``reference_df``. Small ticker sets are pushed down to the scan."""
    tickers = reference_df.select("ticker").distinct()
    collected_tickers = [ticker for ticker, in tickers.take(_MAX_PUSHDOWN_TICKERS + 1)]
    if len(collected_tickers) <= _MAX_PUSHDOWN_TICKERS:
        return filter_tickers(df, collected_tickers)
    return df.join(tickers, "ticker", "left_semi")


def get_max_timestamp(df: DataFrame, column: str = "datetime") -> str | None:
    """Return the column's maximum timestamp as a string for ``time_literal``, or None if there is none."""
    return df.agg(F.max(column).cast("string")).first()[0]


def get_distinct_epoch_days(df: DataFrame, column: str = "datetime") -> list[int]:
    """Collect the distinct UTC dates as sorted epoch days. The result size is bounded by the date range."""
    rows = df.select(F.unix_date(F.to_date(column))).dropna().distinct().collect()
    return sorted(epoch_day for epoch_day, in rows)


def build_day_range_filter(bars: DataFrame) -> Column:
    """Build a predicate covering at least the UTC dates present in ``bars``.

    It consists of a few literal ranges split at the largest gaps, so it can be pushed down to the scan
    and stays selective despite an outlier date.
    """
    epoch_days = get_distinct_epoch_days(bars)
    if not epoch_days:
        return F.lit(False)
    gaps = [
        (day + 1, next_day)
        for day, next_day in pairwise(epoch_days)
        if next_day > day + 1
    ]
    largest_gaps = heapq.nlargest(
        _MAX_SKIPPED_GAPS, gaps, key=lambda gap: gap[1] - gap[0]
    )
    bounds = [
        epoch_days[0],
        *chain.from_iterable(sorted(largest_gaps)),
        epoch_days[-1] + 1,
    ]
    timestamp_bounds = [
        F.date_from_unix_date(F.lit(bound)).cast("timestamp_ntz") for bound in bounds
    ]
    time = F.col("datetime")
    ranges = zip(timestamp_bounds[::2], timestamp_bounds[1::2])
    return reduce(or_, [(time >= start) & (time < end) for start, end in ranges])


def filter_lookback_window(
    bars: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """Keep the bars in ``(as_of - lookback_days, as_of]``; ``as_of`` defaults to the latest bar's timestamp.

    The bounds are literals, so predicate pushdown can skip older files.
    """
    require_positive(lookback_days=lookback_days)
    end = time_literal(get_max_timestamp(bars) if as_of is None else as_of)
    return bars.where(
        (F.col("datetime") > end - days(lookback_days)) & (F.col("datetime") <= end)
    )


def union_bars(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def resample_bars(bars: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Resample bars to each of the ``intervals`` (in minutes), identified by ``interval_minutes``.

    Expects at most one bar per ticker and timestamp. Null and non-finite values are ignored.
    """
    for interval in intervals:
        require_positive(interval_minutes=interval)
        bars = bars.withColumn(f"_start_{interval}", period_start("datetime", interval))
    periods = F.array(
        *[
            F.struct(
                F.lit(interval).alias("interval_minutes"),
                F.col(f"_start_{interval}").alias("_start"),
            )
            for interval in intervals
        ]
    )
    return (
        bars.select("*", F.inline(periods))
        .groupBy("ticker", "interval_minutes", "_start")
        .agg(
            F.min_by("open", F.when(is_finite("open"), F.col("datetime"))).alias(
                "open"
            ),
            F.max(finite_or_null(F.col("high"))).alias("high"),
            F.min(finite_or_null(F.col("low"))).alias("low"),
            F.max_by("close", F.when(is_finite("close"), F.col("datetime"))).alias(
                "close"
            ),
            F.sum("volume").alias("volume"),
        )
        .withColumnRenamed("_start", "datetime")
    )
