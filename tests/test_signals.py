"""Tests for moving averages and crossover signals."""

from __future__ import annotations

import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossline.analytics.dashboard import error_metrics, latest_status
from crossline.operators.signals import compute_ema_signals, signals
from crossline.settings import SettingsError
from tests import brute_force
from tests.support import make_bars_df, collect_column, frame, slot_time


def labels(signals_df) -> dict[str, list[tuple]]:
    by_ticker = {}
    for row in signals_df.orderBy("datetime").collect():
        by_ticker.setdefault(row.ticker, []).append((row.mms, row.status))
    return by_ticker


@pytest.mark.parametrize(
    ("closes", "averages", "statuses"),
    [
        (
            [10, 11, 9, 10, 12, 8],
            [10, 10.5, 10, 10, 31 / 3, 10],
            "HOLD BUY SELL HOLD BUY SELL",
        ),
        ([10, 12, 11, 13, 14], [10, 11, 11, 12, 38 / 3], "HOLD BUY HOLD BUY NEUTRO"),
        ([5], [5], "NEUTRO"),
        (
            [10, None, math.nan, 8, math.inf, 7, None],
            [10, 9, 25 / 3],
            "HOLD SELL NEUTRO",
        ),
        ([None], [], ""),
    ],
    ids=[
        "alert on the last bar",
        "touch and second buy",
        "lone bar",
        "missing closes",
        "no closes",
    ],
)
def test_signals_match_hand_computed_values(spark, closes, averages, statuses):
    actual = labels(signals(make_bars_df(spark, A=closes), period=3)).get("A", [])
    assert actual == list(zip(averages, statuses.split()))


def test_error_metrics_match_hand_computed_values(spark):
    metrics = error_metrics(
        make_bars_df(spark, A=[10, 11, 9, 10, 12, 8]), period=3
    ).first()
    assert (metrics.mae, metrics.rmse) == pytest.approx((0.861111, 1.156703), abs=1e-6)


def test_constant_prices_never_alert(spark):
    prices = {
        f"T{price}": [price] * 40
        for price in (0.1, 32.28, 39.91, 65.65, 999_999.999999)
    }
    bars_df = make_bars_df(spark, **prices)
    for ticker, actual in labels(signals(bars_df)).items():
        assert actual == list(zip(prices[ticker], ["HOLD"] * 39 + ["NEUTRO"]))
    assert {(row.mae, row.rmse) for row in error_metrics(bars_df).collect()} == {
        (0.0, 0.0)
    }
    assert set(collect_column(compute_ema_signals(bars_df), "status")) == {"HOLD"}


def test_min_periods_suppresses_alerts_during_warmup(spark):
    bars_df = make_bars_df(spark, A=[*range(1, 23), 1])
    actual = labels(signals(bars_df, min_periods=20, mark_last=False))["A"]
    assert actual[:19] == [(None, "HOLD")] * 19
    assert actual[19:] == [
        (10.5, "HOLD"),
        (11.5, "HOLD"),
        (12.5, "HOLD"),
        (12.4, "SELL"),
    ]


def test_prices_use_decimal_half_up_rounding(spark):
    closes = [
        1.0000005,
        2.0000025,
        25.6900005,
        -1.0000005,
        0.00000049,
        8.0000015,
        999999.9999995,
    ]
    actual = collect_column(signals(make_bars_df(spark, A=closes), period=1), "mms")
    assert actual == [float(brute_force.to_exact_price(close)) for close in closes]


def test_price_changes_below_decimal_precision_are_ignored(spark):
    bars_df = make_bars_df(spark, A=[10.0, 10.001])
    assert collect_column(signals(bars_df), "status") == ["HOLD", "BUY"]
    assert collect_column(signals(bars_df, decimals=2), "status") == ["HOLD", "NEUTRO"]


def test_partition_keys_and_order_columns_are_configurable(spark):
    rows = [
        ("X", "A", slot_time(0), 2, 5.0),
        ("X", "A", slot_time(0), 1, 9.0),
        ("Y", "A", slot_time(0), 3, 1.0),
    ]
    bars_df = frame(
        spark,
        rows,
        "venue STRING, ticker STRING, datetime TIMESTAMP_NTZ, n INT, close DOUBLE",
    )
    signals_df = signals(bars_df, keys=["venue", "ticker"], order=["datetime", "n"])
    assert collect_column(signals_df, "status", ["n"]) == ["HOLD", "SELL", "NEUTRO"]


@pytest.mark.parametrize(
    "wrong", [{"period": 0}, {"min_periods": 0}, {"period": 3, "min_periods": 4}]
)
def test_invalid_periods_are_rejected(spark, wrong):
    with pytest.raises(SettingsError):
        signals(make_bars_df(spark, A=[1.0]), **wrong)


PRICES = st.one_of(st.sampled_from([0.0, 0.1, 0.2, 0.3, 39.91]), st.floats(-1e6, 1e6))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(PRICES, min_size=1, max_size=30), min_size=5, max_size=20),
    st.integers(1, 8),
)
def test_signals_match_exact_arithmetic_reference(spark, series, period):
    closes = {f"T{i:02}": prices for i, prices in enumerate(series)}
    bars_df = make_bars_df(spark, **closes)
    expected = {
        ticker: brute_force.label(prices, period) for ticker, prices in closes.items()
    }
    assert labels(signals(bars_df, period)) == expected
    assert labels(latest_status(bars_df, period)) == {
        ticker: rows[-1:] for ticker, rows in expected.items()
    }


def test_ema_state_carries_across_blocks(spark, tiny_pieces):
    rng = Random(1)
    closes = [round(rng.uniform(5, 15), 2) for _ in range(1200)]
    expected = [closes[0]]
    for close in closes[1:]:
        expected.append(expected[-1] + (close - expected[-1]) * 2 / 3)
    actual = collect_column(
        compute_ema_signals(make_bars_df(spark, A=closes), period=2), "ema"
    )
    assert actual == pytest.approx(expected, rel=1e-12)
