"""Default analysis settings and validation helpers shared by all entry points."""

from __future__ import annotations

from collections.abc import Callable, Mapping

PERIOD = 20
LOOKBACK_DAYS = 5
INTERVAL_MINUTES = 30
GRACE_MINUTES = 10
RECENT_ALERTS = 5
HORIZONS = (1, 5, 20)
PRICE_DECIMALS = 6
MARKET_TIME_ZONE = "America/Sao_Paulo"
BAR_ARRAY_FIELD = "historicalData"
SNAPSHOT_PREFIX = "analise"
COMPACT_PREFIX = "alerts"


class SettingsError(ValueError):
    """Raised when a setting is missing or invalid."""


def require_text(**settings: str | None) -> None:
    """Raise ``SettingsError`` unless every given setting is a non-blank string."""
    missing = [
        name for name, value in settings.items() if not (value and value.strip())
    ]
    if missing:
        raise SettingsError(f"missing setting: {', '.join(missing)}")


def require_positive(**settings: float | None) -> None:
    """Raise ``SettingsError`` unless every given setting is a positive number."""
    for name, value in settings.items():
        if value is None or value <= 0:
            raise SettingsError(f"{name} must be positive, not {value!r}")


def resolve_choice(choices: Mapping[str, Callable], name: str) -> Callable:
    """Return the callable for ``name``, or raise ``SettingsError`` listing the valid choices."""
    if name not in choices:
        raise SettingsError(f"{name!r} is not one of: {', '.join(sorted(choices))}")
    return choices[name]
