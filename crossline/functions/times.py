"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossline.settings import MARKET_TIME_ZONE

RUN_STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"

_EPOCH = "1970-01-01 00:00:00"
_LAST_SECOND_OF_9999 = 253_402_300_799


def time_literal(value: datetime | str | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``F.lit`` would interpret a ``datetime`` in the local time zone."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


def microsecond() -> Column:
    """Return a one-microsecond interval, the resolution of Spark timestamps."""
    return F.expr("INTERVAL '0.000001' SECOND")


def minutes(count: int) -> Column:
    """Return a fixed-length interval of ``count`` minutes."""
    return F.expr(f"INTERVAL '{int(count)}' MINUTE")


def days(count: int) -> Column:
    """Return a fixed-length interval of ``count`` 24-hour days."""
    return minutes(count * 24 * 60)


def epoch_to_datetime(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside the years 1970 to 9999."""
    return F.when(
        seconds.between(0, _LAST_SECOND_OF_9999),
        time_literal(_EPOCH) + seconds.cast("interval second"),
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch (BIGINT)."""
    return F.call_function("div", timestamp - time_literal(_EPOCH), microsecond())


def epoch_periods(timestamp: Column, interval_minutes: int) -> Column:
    """Return the number of complete intervals (BIGINT) between the Unix epoch and a UTC timestamp."""
    return F.call_function(
        "div", timestamp - time_literal(_EPOCH), minutes(interval_minutes)
    )


def period_start(timestamp: Column | str, interval_minutes: int) -> Column:
    """Return the start of the left-closed, epoch-aligned window containing ``timestamp``.

    Uses Spark's tumbling window, so rows with a null timestamp are dropped and a projection can
    use only one window duration.
    """
    return F.window(timestamp, f"{int(interval_minutes)} minutes")["start"]


def market_time(utc_timestamp: Column, time_zone: str = MARKET_TIME_ZONE) -> Column:
    """Convert a UTC timestamp to the exchange's local time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_timestamp)


def format_iso_datetime(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``; ``date_format`` would shift times in a DST gap."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "T")


def format_run_stamp(timestamp: Column) -> Column:
    """Format a timestamp as :data:`RUN_STAMP_FORMAT` for use in file names."""
    return F.translate(format_iso_datetime(timestamp), "T:", "_-")
