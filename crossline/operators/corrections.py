"""Compute the alerts raised or withdrawn by each late or revised bar update.

The effect of an update depends on all earlier ones, so a ticker's updates are replayed in order. A ticker
with too many for one task is bisected repeatedly. The second half is initialised with the final state of
the first, which can be computed without replaying it, and each half keeps only the bars near its own
updates. The resulting partitions can be processed independently.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import BUY, SELL
from crossline.functions.prices import to_units
from crossline.operators.bars import ARRIVAL_ORDER, filter_usable_bars
from crossline.operators.running import running_count
from crossline.operators.series import Series
from crossline.operators.skew import last_per_key
from crossline.schemas import BAR_KEY
from crossline.session import add_library_to_worker_path
from crossline.settings import PERIOD
from crossline.sources.workspace import stage

CORRECTIONS = "update_id BIGINT, received_at TIMESTAMP_NTZ, ticker STRING, datetime TIMESTAMP_NTZ, status STRING, action STRING"
MAX_REPLAYED_UPDATES = 1 << 15

_PART = ["ticker", "part"]
_TIME = pa.timestamp("us")


def alert_corrections(
    stored_bars: DataFrame, updates: DataFrame, period: int = PERIOD
) -> DataFrame:
    """Return one row per update and alert it ``raised`` or marked ``withdrawn``, on any bar.

    ``stored_bars`` holds the bars before the updates are applied, at least ``period`` on either side of
    each update. An update is ignored unless it arrived after the current version of its bar.
    """
    add_library_to_worker_path(updates.sparkSession)
    columns = [
        *BAR_KEY,
        *ARRIVAL_ORDER,
        to_units(F.col("close")).alias("units"),
        F.lit(0).cast("long").alias("part"),
    ]
    series = Series.of(
        filter_usable_bars(updates).select(*columns), ["ticker"], ARRIVAL_ORDER
    ).without_copies()
    df = series.running(turn=running_count()).frame.unionByName(
        stored_bars.select(*columns), allowMissingColumns=True
    )

    ticker_counts = (
        updates.select("ticker")
        .union(stored_bars.select("ticker"))
        .groupBy("ticker")
        .count()
    )
    partition_size = (
        1 << (ticker_counts.agg(F.max("count")).first()[0] or 0).bit_length()
    )
    while partition_size > MAX_REPLAYED_UPDATES:
        partition_size //= 2
        df = _bisect_partitions(stage(df, "parts"), partition_size, period)
    return df.groupBy(*_PART).applyInArrow(
        lambda part: _replay_updates(part, period), CORRECTIONS
    )


def _bisect_partitions(df: DataFrame, partition_size: int, period: int) -> DataFrame:
    """Split each partition in two. ``turn`` is set on updates and null on a partition's initial bars."""
    is_update = F.isnotnull("turn")
    right_part = 2 * F.col("part") + 1
    update_part = F.expr(f"(turn - 1) DIV {partition_size}")
    targets = F.when(~is_update, F.array(right_part - 1, right_part)).when(
        update_part < right_part, F.array(right_part)
    )
    versions = df.withColumn("part", F.explode(targets)).drop("turn")
    updates = df.where(is_update).withColumn("part", update_part)
    merged = updates.unionByName(
        last_per_key(versions, [*_PART, "datetime"], ARRIVAL_ORDER),
        allowMissingColumns=True,
    )

    staged = stage(merged.withColumn("is_update", is_update), "halves")
    series = Series.of(staged, _PART, ["datetime", "is_update", "update_id"])
    blocks = series.running(rank=running_count(~is_update)).frame.withColumn(
        "block", F.expr(f"rank DIV {period + 1}")
    )
    nearby = (
        blocks.where(is_update)
        .selectExpr(*_PART, "explode(sequence(block - 1, block + 1)) AS block")
        .distinct()
    )
    context_bars = blocks.where(~is_update).join(nearby, [*_PART, "block"], "left_semi")
    return updates.unionByName(context_bars.select(*df.columns))


def _replay_updates(part: pa.Table, period: int) -> pa.Table:
    part = part.sort_by(
        [("turn", "ascending"), ("datetime", "ascending")], null_placement="at_start"
    )
    columns = (
        part[name].cast(pa.int64()).to_pylist()
        for name in ("turn", "datetime", "units", *ARRIVAL_ORDER)
    )
    times, closes, arrivals, changes = [], [], {}, []
    for row_index, (sequence_no, time, close, *arrival) in enumerate(zip(*columns)):
        if time in arrivals and arrival <= arrivals[time]:
            continue
        index = bisect_left(times, time)
        replaced = int(time in arrivals)
        before = (
            _find_alerts(times, closes, index, period + replaced, period)
            if sequence_no
            else set()
        )
        (
            times[index : index + replaced],
            closes[index : index + replaced],
            arrivals[time],
        ) = ([time], [close], arrival)
        after = (
            _find_alerts(times, closes, index, period + 1, period)
            if sequence_no
            else set()
        )
        changes += [
            (row_index, *alert, "raised" if alert in after else "withdrawn")
            for alert in before ^ after
        ]

    row_indices, alert_times, statuses, actions = zip(*changes) if changes else [()] * 4
    return (
        part.select(["update_id", "received_at", "ticker"])
        .take(pa.array(row_indices, pa.int64()))
        .append_column("datetime", pa.array(alert_times, _TIME))
        .append_column("status", pa.array(statuses, pa.string()))
        .append_column("action", pa.array(actions, pa.string()))
    )


def _find_alerts(
    times: list[int], closes: list[int], first: int, count: int, period: int
) -> set[tuple[int, str]]:
    """Return the time and status of each alert in the ``count`` bars starting at index ``first``."""
    start = max(first - period, 0)
    window = closes[start : first + count]
    prefix_sums = [0, *accumulate(window)]
    gaps = [
        (
            start + i,
            window[i] * min(i + 1, period)
            - prefix_sums[i + 1]
            + prefix_sums[max(i + 1 - period, 0)],
        )
        for i in range(max(first - 1, 0) - start, len(window))
    ]
    return {
        (times[index], BUY if gap > 0 else SELL)
        for (_, previous_gap), (index, gap) in pairwise(gaps)
        if gap != 0 and gap * previous_gap <= 0
    }
