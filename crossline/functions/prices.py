"""Fixed-point price arithmetic.

The floating-point mean of identical prices can differ from that price, which would trigger false
alerts on a flat series. Prices are therefore compared as *units*: integer millionths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossline.settings import PRICE_DECIMALS


def is_finite(value: Column | str) -> Column:
    """Return true for finite values and false (never null) for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null."""
    return F.when(is_finite(value), value)


def to_units(price: Column, decimals: int = PRICE_DECIMALS) -> Column:
    """Convert a price to integer units (BIGINT), rounding its decimal form half-up to ``decimals`` places.

    The slower decimal arithmetic is used only near a rounding tie; for all other prices, rounding
    the scaled double to the nearest integer gives the same result.
    """
    scale = 10**decimals
    scaled = price * float(scale)
    rounded = F.rint(scaled)
    scaled_decimal = price.cast(f"decimal(24, {decimals})") * scale
    return F.when(F.abs(scaled - rounded) < 0.49, rounded.cast("long")).otherwise(
        scaled_decimal.cast("long")
    )


def from_units(units: Column, decimals: int = PRICE_DECIMALS) -> Column:
    """Convert integer units to a price."""
    return units / float(10**decimals)


def mean_price(units: Column, count: Column, decimals: int = PRICE_DECIMALS) -> Column:
    """Return ``units / count`` as a price, using a single division so equal means yield identical doubles."""
    return F.try_divide(units.cast("double"), count * float(10**decimals))
