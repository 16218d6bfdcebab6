"""Pure-Python reference implementation of the crossover rules, using exact fractions, for testing the Spark operators."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction


def to_exact_price(price: float) -> Fraction:
    return Fraction(Decimal(repr(price)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


def label(
    closes: Sequence[float], period: int, mark_last: bool = True
) -> list[tuple[float, str]]:
    """Return the simple moving average and signal status for each close."""
    prices = [to_exact_price(close) for close in closes]
    labels, previous_deviation = [], None
    for end, price in enumerate(prices, 1):
        window = prices[max(0, end - period) : end]
        mean = sum(window) / len(window)
        status = "NEUTRO" if mark_last and end == len(prices) else "HOLD"
        if previous_deviation is not None and price > mean and previous_deviation <= 0:
            status = "BUY"
        if previous_deviation is not None and price < mean and previous_deviation >= 0:
            status = "SELL"
        labels.append((float(mean), status))
        previous_deviation = price - mean
    return labels
