"""Data quality checks for the bar archive: invalid and suspect bars, gaps, and provider mismatches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.prices import finite_or_null, is_finite, to_units
from crossline.functions.times import minutes
from crossline.operators.bars import build_bar_series, is_usable_bar, filter_usable_bars
from crossline.operators.skew import broadcast_if_small
from crossline.schemas import BAR_KEY
from crossline.settings import INTERVAL_MINUTES, LOOKBACK_DAYS, require_positive

# The epsilon stops floating-point error from flagging a close that is exactly 0.001 out of range.
_RANGE_TOLERANCE = 0.001 + 5e-10


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return bars that cannot be used in a moving average, with a ``reasons`` array."""
    is_close_missing = F.isnull("close") | F.isnan("close")
    reasons = _failure_reasons(
        {
            "missing_time": F.isnull("datetime"),
            "missing_close": is_close_missing,
            "infinite_close": ~is_close_missing & ~is_finite("close"),
        }
    )
    return bars.where(~is_usable_bar()).withColumn("reasons", reasons)


def find_suspect_bars(bars: DataFrame) -> DataFrame:
    """Return usable bars that fail a sanity check, with a ``reasons`` array."""
    close = F.col("close")
    range_excess = F.greatest(
        close - finite_or_null(F.col("high")), finite_or_null(F.col("low")) - close
    )
    reasons = _failure_reasons(
        {
            "repeated_time": F.col("previous_time") == F.col("datetime"),
            "nonpositive_close": close <= 0,
            "outside_range": range_excess > _RANGE_TOLERANCE,
            "negative_volume": F.col("volume") < 0,
        }
    )
    ordered = build_bar_series(bars).with_previous(previous_time="datetime").frame
    return ordered.select(*bars.columns, reasons.alias("reasons")).where(
        F.size("reasons") > 0
    )


def missing_bars(
    bars: DataFrame, sessions: DataFrame, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Return each range of consecutive empty trading slots between a ticker's first and last filled slot.

    Slot numbers are contiguous across nights and holidays, so a gap is a jump in a ticker's slot
    numbers. This avoids cross joining tickers with the calendar.
    """
    gaps = _gaps(bars, build_trading_slots(sessions, interval_minutes))
    missing_count = (F.col("last_no") - F.col("first_no") + 1).cast("long")
    return gaps.select(
        "ticker", "first_missing", "last_missing", missing_count.alias("missing_count")
    )


def refetch_plan(
    bars: DataFrame,
    sessions: DataFrame,
    request_days: int = LOOKBACK_DAYS,
    interval_minutes: int = INTERVAL_MINUTES,
) -> DataFrame:
    """Plan the fewest requests needed to backfill all :func:`missing_bars`.

    Each request covers one ticker and at most ``request_days``. Greedily starting each request on the
    earliest uncovered day is optimal. That step is sequential, but runs after aggregating to one row
    per ticker and trading day.
    """
    require_positive(request_days=request_days)
    slots = build_trading_slots(sessions, interval_minutes)
    day_bounds = slots.groupBy("session_date").agg(
        F.min("slot_no").alias("opening"), F.max("slot_no").alias("closing")
    )
    missing_in_day = (
        F.least("last_no", "closing") - F.greatest("first_no", "opening") + 1
    )
    daily_requests = (
        _gaps(bars, slots)
        .withColumn(
            "session_date",
            F.explode(
                F.sequence(F.to_date("first_missing"), F.to_date("last_missing"))
            ),
        )
        .join(broadcast_if_small(day_bounds), "session_date")
        .groupBy("ticker", "session_date")
        .agg(
            _request_struct(
                F.col("session_date"), F.col("session_date"), F.sum(missing_in_day)
            ).alias("request")
        )
    )

    def merge_request(acc: Column, day: Column) -> Column:
        last = F.element_at(acc, -1)
        merged = _request_struct(
            last["first_day"],
            day["last_day"],
            last["missing_count"] + day["missing_count"],
        )
        can_merge = F.datediff(day["last_day"], last["first_day"]) < request_days
        earlier_requests = F.slice(acc, 1, F.size(acc) - 1)
        return F.when(can_merge, F.array_append(earlier_requests, merged)).otherwise(
            F.array_append(acc, day)
        )

    plan = F.aggregate(
        F.slice("days", 2, F.size("days")), F.slice("days", 1, 1), merge_request
    )
    return (
        daily_requests.groupBy("ticker")
        .agg(F.sort_array(F.collect_list("request")).alias("days"))
        .select("ticker", F.posexplode(plan).alias("place", "request"))
        .select("ticker", (F.col("place") + 1).alias("request_no"), "request.*")
    )


def build_trading_slots(
    sessions: DataFrame, interval_minutes: int = INTERVAL_MINUTES
) -> DataFrame:
    """Expand sessions into sequentially numbered bar start times. Assumes at most one session per day."""
    step = minutes(interval_minutes)
    step_count = F.call_function("div", F.col("closes_at") - F.col("opens_at"), step)
    calendar_window = Window.orderBy("datetime")
    return (
        sessions.withColumn("k", F.explode(F.sequence(F.lit(0), step_count)))
        .withColumn("datetime", F.col("opens_at") + step * F.col("k"))
        .where(F.col("datetime") < F.col("closes_at"))
        .select(
            "datetime",
            "session_date",
            F.row_number().over(calendar_window).alias("slot_no"),
            F.lag("datetime").over(calendar_window).alias("previous_slot"),
            F.lead("datetime").over(calendar_window).alias("next_slot"),
        )
    )


def reconcile_closes(
    bars: DataFrame, file_bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return bars found only in the archive or only in the files, or whose closes differ beyond ``tolerance``.

    Uses the most recently loaded close from each source. A single aggregation deduplicates and matches both.
    """
    archive = filter_usable_bars(bars).select(
        *BAR_KEY, F.struct("bar_id", "close").alias("archive")
    )
    files = file_bars.select(
        *BAR_KEY, F.struct("file_id", "line_no", "close").alias("file")
    )
    archive_close = F.col("archive_close")
    file_close = F.col("file_close")
    abs_diff = F.abs(to_units(archive_close) - to_units(file_close))
    finding = (
        F.when(file_close.isNull(), "only_archive")
        .when(archive_close.isNull(), "only_file")
        .when(abs_diff > to_units(F.lit(float(tolerance))), "differs")
    )
    return (
        archive.unionByName(files, allowMissingColumns=True)
        .groupBy(*BAR_KEY)
        .agg(
            F.max("archive")["close"].alias("archive_close"),
            F.max("file")["close"].alias("file_close"),
        )
        .withColumn("finding", finding)
        .where(F.isnotnull("finding"))
    )


def _failure_reasons(checks: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )


def _gaps(bars: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the timestamp and slot number of each gap's first and last slot."""
    series = build_bar_series(bars)
    calendar = broadcast_if_small(slots)
    filled_slots = series.regroup(
        series.keys, series.order, lambda df: df.join(calendar, "datetime")
    )
    return (
        filled_slots.with_previous(previous_no="slot_no", first_missing="next_slot")
        .frame.where("slot_no > previous_no + 1")
        .withColumns(
            {"first_no": F.col("previous_no") + 1, "last_no": F.col("slot_no") - 1}
        )
        .selectExpr(
            "ticker",
            "first_missing",
            "previous_slot AS last_missing",
            "first_no",
            "last_no",
        )
    )


def _request_struct(
    first_day: Column, last_day: Column, missing_count: Column
) -> Column:
    return F.struct(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        missing_count.alias("missing_count"),
    )
