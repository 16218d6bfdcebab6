"""Apply new, late and revised bars to stored bars and signals.

Each stored row carries the ``received_at`` and ``update_id`` of its source update; both are null for
archived bars. An update is applied only if it arrived later, which makes the merge idempotent and
independent of delivery order and batching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from crossline.functions.crossing import Average
from crossline.functions.prices import to_units
from crossline.operators.bars import ARRIVAL_ORDER, filter_usable_bars
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.operators.skew import last_per_key
from crossline.schemas import BAR_KEY
from crossline.settings import PERIOD


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently received usable update for each ticker and timestamp."""
    return last_per_key(filter_usable_bars(updates), BAR_KEY, ARRIVAL_ORDER)


def mark_as_archived(bars: DataFrame) -> DataFrame:
    """Set the arrival columns to null so that any update supersedes these bars."""
    return bars.withColumns(
        {
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "update_id": F.lit(None).cast("long"),
        }
    )


def get_effective_updates(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that change ``stored``, with the replaced row as ``old`` (null for inserts)."""
    joined = get_latest_updates(updates).join(
        _pack_old_values(stored), list(BAR_KEY), "left"
    )
    return joined.where(_is_newer_update())


def compute_signal_upserts(
    stored: DataFrame, updates: DataFrame, period: int = PERIOD, mark_last: bool = True
) -> DataFrame:
    """Return the rows to upsert into a signal table so that it matches a full recomputation.

    Each row includes ``old_mms`` and ``old_status``, null for a new bar. ``relabelled`` is false where
    an update replaced a bar without changing its rounded close, moving average or status.

    An update affects its own bar, the next ``period`` bars, and the previous bar, which may no longer
    be the last. ``stored`` therefore only needs ``period + 1`` bars on either side of each update.
    """
    update_columns = ["close", *ARRIVAL_ORDER]
    updates = filter_usable_bars(updates).select(*BAR_KEY, *update_columns)
    old = F.col("old")
    merged = (
        get_latest_updates(updates)
        .join(_pack_old_values(stored), list(BAR_KEY), "full")
        .withColumn("_replaced", _is_newer_update())
        .withColumns(
            {
                c: F.when(F.col("_replaced"), F.col(c)).otherwise(old[c])
                for c in update_columns
            }
        )
    )
    series = Series.of(
        merged,
        ["ticker"],
        ["datetime"],
        stored.select("ticker").union(updates.select("ticker")),
    )
    is_unchanged = (
        F.col("units").eqNullSafe(to_units(old["close"]))
        & F.col("mms").eqNullSafe(old["mms"])
        & F.col("status").eqNullSafe(old["status"])
    )

    def flag_affected_rows(window: WindowSpec) -> dict[str, Column]:
        return {
            "_affected": F.bool_or("_replaced").over(window.rowsBetween(-period, 1))
        }

    return (
        label(
            series, Average(period), mark_last=mark_last, neighbours=flag_affected_rows
        )
        .frame.where(F.col("_replaced") | (F.col("_affected") & ~is_unchanged))
        .select(
            *BAR_KEY,
            *update_columns,
            "mms",
            "status",
            old["mms"].alias("old_mms"),
            old["status"].alias("old_status"),
            (~is_unchanged).alias("relabelled"),
        )
    )


def _pack_old_values(stored: DataFrame) -> DataFrame:
    value_columns = [name for name in stored.columns if name not in BAR_KEY]
    return stored.select(*BAR_KEY, F.struct(*value_columns).alias("old"))


def _is_newer_update() -> Column:
    stored_arrival = F.struct(
        *[F.col("old")[name].alias(name) for name in ARRIVAL_ORDER]
    )
    # Nulls sort first in struct comparisons, so an update is newer than an archived or missing row.
    return F.struct(*ARRIVAL_ORDER) > stored_arrival
