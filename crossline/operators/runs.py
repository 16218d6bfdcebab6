"""Transform the payloads of scheduled runs into per-run bars and signals, and a merged history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.functions.crossing import Average
from crossline.functions.prices import is_finite
from crossline.functions.times import epoch_to_datetime
from crossline.operators.bars import filter_usable_bars
from crossline.operators.series import Series
from crossline.operators.signals import label
from crossline.operators.skew import last_per_key
from crossline.schemas import BAR_KEY, RUN_KEY, VALUE_COLUMNS
from crossline.settings import BAR_ARRAY_FIELD
from crossline.sources.payloads import decode_payloads, explode_bars

PAYLOAD_ORDER = ("datetime", "bar_no")


def get_final_attempts(payloads: DataFrame) -> DataFrame:
    """Return the last request per run and ticker; earlier ones were superseded by a retry."""
    return last_per_key(payloads, RUN_KEY, ["request_id"])


def decode_final_responses(
    payloads: DataFrame, array_field: str = BAR_ARRAY_FIELD
) -> DataFrame:
    """Decode the last response per run and ticker into ``error``, ``bars`` and ``reason``."""
    decoded = decode_payloads(get_final_attempts(payloads), array_field)
    return decoded.select(*RUN_KEY, "error", "bars", "reason")


def extract_run_bars(responses: DataFrame, run: str = "run_at") -> DataFrame:
    """Extract the usable bars from decoded responses, with their ``run`` column and position ``bar_no``."""
    return filter_usable_bars(explode_bars(responses, run, "ticker"))


def label_runs(
    responses: DataFrame, average: Average, mark_last: bool = False, run: str = "run_at"
) -> DataFrame:
    """Label bars as a separate series for each ticker and value of the ``run`` column.

    Each series comes from a single payload, so it always fits in one task. Its window reuses the
    shuffle that selected the final attempts.
    """
    series = Series.bounded(
        extract_run_bars(responses, run), [run, "ticker"], PAYLOAD_ORDER
    )
    return label(series, average, mark_last=mark_last).frame


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return ``bar_count``, ``newest_bar`` and, if there are no bars, ``skip_reason`` per run and ticker."""
    bar_times = F.transform(
        "bars",
        lambda bar: F.when(is_finite(bar["close"]), epoch_to_datetime(bar["date"])),
    )
    bar_count = F.coalesce(F.array_size("_times"), F.lit(0))
    return responses.withColumn("_times", F.array_compact(bar_times)).select(
        *RUN_KEY,
        bar_count.cast("long").alias("bar_count"),
        F.array_max("_times").alias("newest_bar"),
        F.coalesce("reason", F.when(bar_count == 0, "no_usable_bars")).alias(
            "skip_reason"
        ),
    )


def get_latest_versions(history: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate bars from overlapping runs, keeping the latest version by the ``order`` columns.

    Stored labels are dropped: each run restarts its average, so they do not form one series.
    """
    return last_per_key(history.drop("mms", "status"), BAR_KEY, order)


def merge_bars_across_runs(responses: DataFrame) -> DataFrame:
    """Return each bar's latest values, with the ``first_run_at`` and ``last_run_at`` that contained it."""
    latest_values = F.max_by(F.struct(*VALUE_COLUMNS), F.struct("run_at", "bar_no"))
    return (
        extract_run_bars(responses)
        .groupBy(*BAR_KEY)
        .agg(
            *[latest_values[name].alias(name) for name in VALUE_COLUMNS],
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
    )


def compute_history_upserts(
    stored_bars: DataFrame, incoming_bars: DataFrame
) -> DataFrame:
    """Return the upserts that merge one result of :func:`merge_bars_across_runs` into another.

    An older or repeated run never overwrites values; it can only move ``first_run_at`` earlier.
    """
    is_newer = F.isnull("old.last_run_at") | (
        F.col("new.last_run_at") > F.col("old.last_run_at")
    )
    merged_values = [
        F.when(is_newer, F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for name in (*VALUE_COLUMNS, "last_run_at")
    ]
    first_run_at = F.least("new.first_run_at", "old.first_run_at")
    return (
        incoming_bars.alias("new")
        .join(stored_bars.alias("old"), list(BAR_KEY), "left")
        .where(is_newer | (first_run_at < F.col("old.first_run_at")))
        .select(*BAR_KEY, *merged_values, first_run_at.alias("first_run_at"))
    )
