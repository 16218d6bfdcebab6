"""Test timestamp conversion, resampling and bar filtering."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import (
    epoch_micros,
    epoch_to_datetime,
    format_iso_datetime,
    time_literal,
)
from crossline.operators.backfill import backfill_run_statuses
from crossline.operators.bars import (
    filter_tickers,
    filter_lookback_window,
    normalize_bars,
    build_day_range_filter,
)
from crossline.operators.trades import resample_ohlcv
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bars_df,
    collect_column,
    frame,
    slot_time,
)


def test_epoch_seconds_convert_to_utc_datetime(spark):
    epoch_df = frame(
        spark, [(-1,), (0,), (1764253800,), (1764253800000,)], "date BIGINT"
    )
    converted_df = epoch_df.withColumn("time", epoch_to_datetime(F.col("date")))
    expected = [None, datetime(1970, 1, 1), datetime(2025, 11, 27, 14, 30), None]
    assert collect_column(converted_df, "time", ["date"]) == expected


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    dst_gap_time = datetime(2025, 9, 28, 3, 0, 0, 1)
    time_col = time_literal(dst_gap_time)
    actual = (
        spark.range(1)
        .select(format_iso_datetime(time_col), epoch_micros(time_col))
        .first()
    )
    assert actual == ("2025-09-28T03:00:00", 1_759_028_400_000_001)


def test_resampling_uses_left_closed_intervals_and_skips_empty_ones(spark):
    trades = [
        (2, slot_time(0), 12.0, 2),
        (1, slot_time(0), 10.0, 1),
        (3, slot_time(1) - timedelta(microseconds=1), 9.0, 3),
        (4, slot_time(1), 11.0, None),
        (5, slot_time(3.5), 8.0, 5),
        (5, slot_time(3.5), 8.0, 5),
        (6, slot_time(2), math.nan, 1),
        (7, None, 1.0, 1),
    ]
    ticks = frame(
        spark,
        [(seq, "A", *trade, slot_time(9)) for seq, *trade in trades],
        schemas.TICKS_SCHEMA,
    )
    assert_same_rows(
        resample_ohlcv(ticks).collect(),
        [
            ("A", slot_time(0), 10.0, 12.0, 9.0, 9.0, 6, 3),
            ("A", slot_time(1), 11.0, 11.0, 11.0, 11.0, None, 1),
            ("A", slot_time(3), 8.0, 8.0, 8.0, 8.0, 5, 1),
        ],
    )
    assert collect_column(resample_ohlcv(ticks, 60), "trade_count") == [4, 1]


def test_lookback_excludes_its_start_and_includes_its_end(spark):
    filtered_df = filter_lookback_window(
        make_bars_df(spark, A=[1.0] * 60), lookback_days=1, as_of=slot_time(50)
    )
    assert collect_column(filtered_df, "datetime") == [
        slot_time(slot) for slot in range(3, 51)
    ]


def test_ticker_filter_uses_exact_string_match(spark):
    bars = make_bars_df(spark, **{"A": [1.0], "a": [1.0], " A": [1.0]})
    assert collect_column(filter_tickers(bars, ["A", "B"]), "ticker") == ["A"]
    assert filter_tickers(bars, None).count() == 3


def test_source_columns_are_renamed_cast_and_pruned(spark):
    source_df = frame(
        spark,
        [("x", "A", "2025-11-27 13:00:00", 1, 2, None, 2, 500.0)],
        "note STRING, ticker STRING, time STRING, open INT, high INT, low INT, last INT, volume DOUBLE",
    )
    bars = normalize_bars(source_df, {"time": "datetime", "last": "close"})
    assert bars.columns == list(schemas.BAR_COLUMNS)
    assert_same_rows(bars.collect(), [("A", slot_time(0), 1.0, 2.0, None, 2.0, 500)])


def test_day_range_filter_keeps_target_days_and_skips_large_gaps(spark):
    def make_days_df(day_offsets):
        return frame(
            spark,
            [(slot_time(48 * offset),) for offset in day_offsets],
            "datetime TIMESTAMP_NTZ",
        )

    target_days = [-20_000, *range(300, 360, 3)]
    filtered_df = make_days_df([-20_000, *range(400)]).where(
        build_day_range_filter(make_days_df(target_days))
    )
    assert set(make_days_df(target_days).collect()) <= set(filtered_df.collect())
    assert filtered_df.count() < 60


@pytest.mark.parametrize("period", [1, 2, 7, 60])
def test_backfill_matches_recomputing_each_lookback_window(spark, period):
    rng = Random(period)
    closes = [rng.choice([None, 9.0, 10.0, 10.0, 11.0]) for _ in range(120)]
    run_times = [slot_time(i / 2) for i in range(-3, 345, 5)]
    expected = []
    for run_at in run_times:
        window_bars = [
            (slot_time(i), close)
            for i, close in enumerate(closes)
            if close and run_at - timedelta(days=1) < slot_time(i) <= run_at
        ]
        if window_bars:
            labels = brute_force.label([close for _, close in window_bars], period)
            alert_count = sum(status in ("BUY", "SELL") for _, status in labels)
            expected.append(
                (
                    run_at,
                    "A",
                    *window_bars[-1],
                    *labels[-1],
                    len(window_bars),
                    alert_count,
                )
            )
    runs = frame(spark, [(run_time,) for run_time in run_times], "run_at TIMESTAMP_NTZ")
    result_df = backfill_run_statuses(
        make_bars_df(spark, A=closes), runs, period, lookback_days=1
    )
    assert_same_rows(result_df.collect(), expected)
