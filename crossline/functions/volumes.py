"""Conversion of decimal trading volumes to integer share counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "DECIMAL(38, 18)"
EXACT_DOUBLE_LIMIT = float(2**53)
_BIGINT_LIMIT = float(2**63)


def volume_to_bigint(double_volume: Column, decimal_volume: Column) -> Column:
    """Truncate a volume to BIGINT, returning null if it is not a number or overflows 64 bits.

    ``double_volume`` and ``decimal_volume`` hold the same value as a double and as ``EXACT_TYPE``. The
    decimal is evaluated only where the double would lose precision.
    """
    magnitude = F.abs(double_volume)
    return F.when(magnitude < EXACT_DOUBLE_LIMIT, double_volume.cast("long")).when(
        magnitude <= _BIGINT_LIMIT, decimal_volume.try_cast("long")
    )
