"""As-of join: match each row to the nearest preceding or following row of another series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.times import epoch_micros
from crossline.operators.running import running_last
from crossline.operators.series import Series

_UNION_SORT_COLUMNS = ("_time", "_is_left", "_tie")


def asof_join(
    left: Series, right: Series, columns: Sequence[str | Column], forward: bool = False
) -> DataFrame:
    """Join each ``left`` row to the last ``right`` row at or before its timestamp.

    With ``forward``, use the first row at or after its timestamp. The added ``match`` struct holds the
    given ``columns`` of that row, or null if the key has no such row. Both series must be split by the
    same hot keys, and ordered by a timestamp and an integer tiebreaker.

    The two series are unioned and the latest right row is forward-filled, so the cost is linear
    regardless of how many rows share a key or timestamp.
    """

    def align_for_union(
        series: Series, is_left: bool, *selected: str | Column
    ) -> Series:
        time, tiebreaker = map(F.col, series.order)
        if forward:
            time, tiebreaker = -epoch_micros(time), F.bitwise_not(tiebreaker)
        sort_columns = [
            expr.alias(name)
            for expr, name in zip(
                (time, F.lit(is_left), tiebreaker), _UNION_SORT_COLUMNS
            )
        ]
        return series.regroup(
            series.keys,
            _UNION_SORT_COLUMNS,
            lambda df: df.select(*selected, *sort_columns),
        )

    candidates = align_for_union(
        right, False, *right.keys, F.struct(*columns).alias("_offer")
    )
    merged = (
        align_for_union(left, True, "*")
        .union(candidates)
        .running(match=running_last(F.col("_offer")))
    )
    return merged.frame.where("_is_left").drop("_offer", *_UNION_SORT_COLUMNS)
