"""Alert throttling: after an alert is sent, suppress that ticker's alerts for a cooldown period.

Whether an alert is sent depends on which earlier alerts were sent, so the rule is sequential. A full
cooldown period without alerts resets the state, so a ticker's alerts can be sessionized into
independent *bursts*. Short bursts are folded as arrays. For longer bursts, the chain of sent alerts
is traversed by pointer doubling, in a number of iterations logarithmic in its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossline.functions.times import minutes
from crossline.operators.asof import asof_join
from crossline.operators.running import running_count, running_last
from crossline.operators.series import Series
from crossline.operators.skew import salted_join
from crossline.settings import require_positive
from crossline.sources.workspace import stage

MAX_FOLDED_BURST = 2000

_BURST = ["ticker", "_burst"]
_ALERT = ["ticker", "_position"]


def apply_cooldown(
    alerts: Series, columns: Sequence[str], quiet_minutes: int = 120
) -> DataFrame:
    """Return the ``columns`` of each sent alert, plus the ``suppressed_count`` of alerts following it.

    An alert is sent if it occurs at least ``quiet_minutes`` after its ticker's last sent alert;
    suppressed alerts do not extend the cooldown.
    """
    require_positive(quiet_minutes=quiet_minutes)
    cooldown = minutes(quiet_minutes)
    time = F.col("datetime")
    numbered = alerts.running(
        _position=running_count(), _previous=running_last(time, include_current=False)
    ).running(_burst=running_count(time >= F.col("_previous") + cooldown))
    bursts = stage(
        numbered.frame.select(
            *_BURST, "_position", "datetime", F.struct(*columns).alias("_alert")
        ),
        "bursts",
    )
    long_bursts = (
        bursts.groupBy(*_BURST)
        .agg(F.min("_position").alias("_start"), F.max("_position").alias("_end"))
        .where(F.col("_end") - F.col("_start") >= MAX_FOLDED_BURST)
    )
    if long_bursts.isEmpty():
        sent = _select_sent_by_fold(bursts, cooldown)
    else:
        with_bounds = stage(
            salted_join(bursts, long_bursts, _BURST, "_position", how="left"), "bursts"
        )
        sent = _select_sent_by_fold(
            with_bounds.where(F.isnull("_end")), cooldown
        ).unionByName(
            _select_sent_by_pointer_doubling(
                with_bounds.where(F.isnotnull("_end")), cooldown
            )
        )
    # Sent alerts are at least one cooldown apart, so a burst's time span bounds the window partition size.
    next_sent = F.lead("_position").over(
        Window.partitionBy(*_BURST).orderBy("_position")
    )
    suppressed_count = F.coalesce(next_sent - 1, "_end") - F.col("_position")
    return sent.select("_alert.*", suppressed_count.alias("suppressed_count"))


def _select_sent_by_fold(bursts: DataFrame, cooldown: Column) -> DataFrame:
    def append_if_eligible(sent: Column, alert: Column) -> Column:
        cooldown_elapsed = (
            alert["datetime"] >= F.element_at(sent, -1)["datetime"] + cooldown
        )
        return F.when(cooldown_elapsed, F.concat(sent, F.array(alert))).otherwise(sent)

    sorted_alerts = F.sort_array(
        F.collect_list(F.struct("_position", "datetime", "_alert"))
    )
    return (
        bursts.groupBy(*_BURST)
        .agg(sorted_alerts.alias("_all"), F.max("_position").alias("_end"))
        .select(
            *_BURST,
            "_end",
            F.inline(F.aggregate("_all", F.slice("_all", 1, 1), append_if_eligible)),
        )
    )


def _select_sent_by_pointer_doubling(bursts: DataFrame, cooldown: Column) -> DataFrame:
    """Select the sent alerts by following pointers that jump 1, then 2, 4, ... sent alerts ahead."""
    alert_times = Series.of(
        bursts.select(*_BURST, "_position", "datetime"),
        _BURST,
        ["datetime", "_position"],
    )
    cooldown_ends = alert_times.with_columns(datetime=F.col("datetime") + cooldown)
    successors = asof_join(
        cooldown_ends, alert_times, [F.col("_position").alias("_to")], forward=True
    )
    pointers = stage(successors.select(*_ALERT, "match._to").dropna(), "hops")
    sent = bursts.where(F.col("_position") == F.col("_start")).select(*_ALERT)
    while not pointers.isEmpty():
        sent = stage(
            sent.union(sent.join(pointers, _ALERT).select("ticker", "_to")), "sent"
        )
        next_pointers = pointers.toDF("ticker", "_via", "_to")
        doubled_pointers = salted_join(
            pointers.toDF(*_ALERT, "_via"),
            next_pointers,
            ["ticker", "_via"],
            "_position",
        )
        pointers = stage(doubled_pointers.select(*_ALERT, "_to"), "hops")
    return bursts.join(sent, _ALERT, "left_semi").drop("_start")
