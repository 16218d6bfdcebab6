"""Tests that check named queries on small inputs against hand-calculated results.

Most cases use ``VOLATILE_CLOSES``. With a period of 6 or more, these closes produce:

    close   10    12   11    15   7     17
    mms     10    11   11    12   11    12
    status  HOLD  BUY  HOLD  BUY  SELL  BUY
"""

from __future__ import annotations

from datetime import date, timedelta
from math import nan, sqrt

import pytest

from crossline.plans.catalog import discover_queries
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    make_response_body,
    slot_time,
    write_tables,
)

VOLATILE_CLOSES = [10.0, 12.0, 11.0, 15.0, 7.0, 17.0]
BARS = make_bar_rows(A=VOLATILE_CLOSES, FLAT=[5.0] * 3)
SLOTS_PER_DAY = 48
PAYLOADS = [
    (1, slot_time(4), "A", None, "HTTP 500"),
    (2, slot_time(4), "A", make_response_body([10, 12, 11]), None),
    (3, slot_time(4), "B", None, "HTTP 429"),
    (4, slot_time(6), "A", make_response_body([12, 11, 15], first_slot=1), None),
    (5, slot_time(6), "B", "{}", None),
    (6, slot_time(8), "B", make_response_body([4, 2], first_slot=7), None),
    (7, slot_time(10), "A", None, "HTTP 429"),
]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query_name, expected, **tables):
        result_df = discover_queries()[query_name](
            spark, write_tables(tmp_path, **(tables or {"bars": BARS}))
        )
        assert_same_rows(result_df.collect(), expected)

    return assert_query_result


def make_bar_rows_at_slots(*bars):
    """Build archive rows from ``(ticker, slot, close)`` tuples given in load order."""
    return [
        (bar_id, ticker, slot_time(slot), *[close] * 4, 100)
        for bar_id, (ticker, slot, close) in enumerate(bars)
    ]


def make_tick_rows(*trades):
    """Build tick rows for ticker A from ``(seq, slot, price)`` tuples, with no arrival delay."""
    return [
        (seq, "A", slot_time(slot), price, 1, slot_time(slot))
        for seq, slot, price in trades
    ]


def make_session_rows(*days, slots=2):
    return [
        (
            session_date(day),
            slot_time(day * SLOTS_PER_DAY),
            slot_time(day * SLOTS_PER_DAY + slots),
        )
        for day in days
    ]


def session_date(day_offset):
    return slot_time(day_offset * SLOTS_PER_DAY).date()


def make_csv(*rows):
    return "\r\n".join(
        [
            "time,open,high,low,close,volume",
            *[f"{slot_time(slot)},,,,{close},7.9" for slot, close in rows],
        ]
    )


def test_crossover_events(expect):
    expected = [
        (1, "A", slot_time(1), "BUY", 12.0, 11.0, slot_time(0), 10.0, 10.0),
        (3, "A", slot_time(3), "BUY", 15.0, 12.0, slot_time(2), 11.0, 11.0),
        (4, "A", slot_time(4), "SELL", 7.0, 11.0, slot_time(3), 15.0, 12.0),
        (5, "A", slot_time(5), "BUY", 17.0, 12.0, slot_time(4), 7.0, 11.0),
    ]
    expect("crossover_events", expected)


def test_dual_averages_first_diverge_on_sixth_bar(expect):
    expect("dual_average_crossovers", [(5, "A", slot_time(5), "BUY", 17.0, 12.4, 12.0)])


def test_tick_signals_deduplicate_trades_and_order_by_time_and_seq(expect):
    ticks = make_tick_rows(
        (9, 0, 10.0), (2, 1, 11.0), (1, 1, 12.0), (1, 1, 12.0), (3, 2, nan)
    )
    expected = [
        (9, "A", slot_time(0), 10.0, 10.0, "HOLD"),
        (1, "A", slot_time(1), 12.0, 11.0, "BUY"),
    ]
    expect(
        "tick_signals",
        [*expected, (2, "A", slot_time(1), 11.0, 11.0, "NEUTRO")],
        ticks=ticks,
    )


def test_resampled_bars_are_aligned_to_midnight(expect):
    expected = [
        ("A", 60, slot_time(0), 10.0, 12.0, 10.0, 12.0, 200, 12.0, "HOLD"),
        ("A", 60, slot_time(2), 11.0, 15.0, 11.0, 15.0, 200, 13.5, "BUY"),
        ("A", 60, slot_time(4), 7.0, 17.0, 7.0, 17.0, 200, 44 / 3, "NEUTRO"),
        ("A", 120, slot_time(-2), 10.0, 12.0, 10.0, 12.0, 200, 12.0, "HOLD"),
        ("A", 120, slot_time(2), 11.0, 17.0, 7.0, 17.0, 400, 14.5, "BUY"),
        ("A", 1440, slot_time(-26), 10.0, 17.0, 7.0, 17.0, 600, 17.0, "NEUTRO"),
    ]
    expect("multi_interval_signals", expected, bars=make_bar_rows(A=VOLATILE_CLOSES))


def test_union_bars(expect):
    update = (8, slot_time(1), "B", None, None, None, None, nan, None)
    expected = [
        ("bars", 0, 0, "A", slot_time(0), 1.0, 1.0, 1.0, 1.0, 100),
        ("bar_updates", 8, 0, *update[2:]),
        ("bar_files", 5, 3, "C", slot_time(2), None, None, None, 2.5, 7),
    ]
    files = [(5, "C", make_csv((1, "n/d"), (2, 2.5)))]
    expect(
        "union_bars",
        expected,
        bars=make_bar_rows(A=[1.0]),
        bar_updates=[update],
        bar_files=files,
    )


def test_watched_bars_count_distinct_watchlists(expect):
    watchlists = [
        (1, ["A", "A", None, "b"], 0, 0),
        (2, ["A", " B"], None, None),
        (3, None, 20, 5),
    ]
    bars = make_bar_rows(A=[None], B=[1.0])
    expect("watched_bars", [(*bars[0], 2)], bars=bars, watchlists=watchlists)


def test_recent_alerts_keep_latest_five(expect):
    alternating_alerts = [
        (6, "SELL", 1.0, 13 / 7),
        (5, "BUY", 3.0, 2.0),
        (4, "SELL", 1.0, 1.8),
        (3, "BUY", 3.0, 2.0),
    ]
    expected = [
        ("A", 7 - slot, slot, slot_time(slot), *alert)
        for slot, *alert in [*alternating_alerts, (2, "SELL", 1.0, 5 / 3)]
    ]
    expect("recent_alerts", expected, bars=make_bar_rows(A=[1.0, 3.0] * 3 + [1.0]))


LATEST_TWO_LIST_ALERTS = [
    (1, "B", 11, slot_time(5), "BUY", 17.0, 12.0),
    (2, "a", 5, slot_time(5), "BUY", 17.0, 12.0),
    (3, "B", 10, slot_time(4), "SELL", 7.0, 11.0),
    (4, "a", 4, slot_time(4), "SELL", 7.0, 11.0),
    (5, "B", 9, slot_time(3), "BUY", 15.0, 12.0),
]


def test_recent_alerts_overall_break_timestamp_ties_by_ticker(expect):
    expect(
        "recent_alerts_overall",
        LATEST_TWO_LIST_ALERTS,
        bars=make_bar_rows(a=VOLATILE_CLOSES, B=VOLATILE_CLOSES),
    )


def test_watchlist_digest_filters_by_ticker_and_ignores_watchlist_settings(expect):
    watchlists = [
        (1, ["a", "B", "B", None], 0, -1),
        (2, ["C"], 1, 1),
        (3, ["A"], 20, 5),
    ]
    expected = [(1, *alert) for alert in LATEST_TWO_LIST_ALERTS] + [
        (2, 1, "C", 13, slot_time(1), "SELL", 2.0, 3.0)
    ]
    expect(
        "watchlist_digest",
        expected,
        bars=make_bar_rows(a=VOLATILE_CLOSES, B=VOLATILE_CLOSES, C=[4.0, 2.0]),
        watchlists=watchlists,
    )


def test_trend_chart_keeps_endpoints_alerts_and_earliest_extremum(expect):
    points = [
        (0, 1.0, 1.0, "HOLD"),
        (1, 3.0, 2.0, "BUY"),
        (3, 11.0, 5.0, "HOLD"),
        (5, 8.0, 6.5, "HOLD"),
    ]
    expected = [(slot, "A", slot_time(slot), *values) for slot, *values in points]
    expect(
        "trend_chart_points",
        expected,
        bars=make_bar_rows(A=[1.0, 3.0, 5.0, 11.0, 11.0, 8.0]),
    )


def test_market_breadth_counts_latest_bar_per_ticker_and_timestamp(expect):
    bars = make_bar_rows_at_slots(
        ("A", 0, 4.0),
        ("A", 1, 2.0),
        ("A", 1, 9.0),
        ("B", 0, 4.0),
        ("B", 1, 2.0),
        ("B", 2, 1.0),
    )
    expected = [
        (slot_time(0), 2, 0, 0, 2, 0, 0),
        (slot_time(1), 2, 1, 1, 0, 1, 1),
        (slot_time(2), 1, 0, 1, 0, 0, 0),
    ]
    expect("market_breadth", expected, bars=bars)


def test_top_deviations_rank_by_magnitude_then_ticker(expect):
    bars = make_bar_rows(UP=[1.0, 3.0], DOWN=[3.0, 1.0], FLAT=[5.0], ZERO=[4.0, 0.0])
    ranked_rows = [
        (1, "DOWN", 1.0, 2.0, -0.5),
        (2, "UP", 3.0, 2.0, 0.5),
        (3, "FLAT", 5.0, 5.0, 0.0),
    ]
    expect(
        "top_deviations", [(session_date(0), *row) for row in ranked_rows], bars=bars
    )


def test_overall_error_metrics_weight_bars_equally(expect):
    ticker_rows = [
        ("ticker", "A", 6, 13 / 6, sqrt(51 / 6)),
        ("ticker", "FLAT", 3, 0.0, 0.0),
    ]
    expect("error_metrics", [*ticker_rows, ("all", "", 9, 13 / 9, sqrt(51 / 9))])


def test_period_sweep(expect):
    expected = [
        ("A", period, 6, 3, 1, 13 / 6, sqrt(51 / 6)) for period in (10, 20, 50, 200)
    ]
    expected += [("FLAT", period, 3, 0, 0, 0.0, 0.0) for period in (5, 10, 20, 50, 200)]
    expect(
        "period_sweep",
        [*expected, ("A", 5, 6, 3, 1, (8 + 4.6) / 6, sqrt((26 + 4.6**2) / 6))],
    )


def test_forecast_errors(expect):
    expected = [
        ("A", 1, 5, 17 / 5, sqrt(81 / 5), 5.0, sqrt(185 / 5)),
        ("A", 5, 1, 7.0, 7.0, 7.0, 7.0),
    ]
    expect("forecast_errors", [*expected, ("FLAT", 1, 2, 0.0, 0.0, 0.0, 0.0)])


def test_reversion_fit(expect):
    # Deviations from the moving average are 0, 1, 0, 3, -4; the next-bar price changes are 2, -1, 4, -8, 10.
    expect(
        "reversion_fit",
        [("A", 5, -65 / 26, 1.4, 65**2 / (26 * 175.2)), ("FLAT", 2, None, None, None)],
    )


def test_trend_spells(expect):
    expected = [
        ("A", 1, "equal", slot_time(0), slot_time(1), 2, 0.0),
        ("A", 2, "above", slot_time(2), slot_time(3), 2, 6.0),
        ("A", 3, "below", slot_time(4), slot_time(4), 1, 4.0),
    ]
    expect("trend_spells", expected, bars=make_bar_rows(A=[3.0, 3.0, 6.0, 12.0, 1.0]))


def test_signal_outcomes(expect):
    expected = [
        ("A", "BUY", 1, 2, 0, (11 / 12 + 7 / 15) / 2),
        ("A", "SELL", 1, 1, 0, 17 / 7),
    ]
    bars = make_bar_rows(A=VOLATILE_CLOSES, DOWN=[8.0, 6.0, 3.0], ZERO=[8.0, 0.0, -1.0])
    expect("signal_outcomes", [*expected, ("DOWN", "SELL", 1, 1, 1, 0.5)], bars=bars)


def test_round_trips_ignore_buy_while_position_is_open(expect):
    expected = [
        ("A", 1, slot_time(1), 12.0, slot_time(4), 7.0, 3, -5.0),
        ("A", 2, slot_time(5), 17.0, None, None, None, None),
    ]
    expect("signal_round_trips", expected)


def test_signal_performance(expect):
    # Cumulative P&L over the three bars with an open position is -1, 3 and -5.
    expect(
        "signal_performance",
        [("A", 6, 3, -5.0, 8.0, 7.0), ("FLAT", 3, 0, 0.0, 0.0, 0.0)],
    )


def test_walk_forward_skips_empty_weeks_and_prefers_shortest_period(expect):
    # 12.2 is below the five-bar moving average (12.44) and above the longer-period averages.
    bars = make_bar_rows_at_slots(
        *[("A", slot, close) for slot, close in enumerate(VOLATILE_CLOSES)],
        ("A", 14 * SLOTS_PER_DAY, 12.2),
        ("A", 15 * SLOTS_PER_DAY, 10.0),
    )
    expect(
        "walk_forward_period",
        [("A", date(2025, 12, 8), 5, -5.0, -4.8, -7.0)],
        bars=bars,
    )


def test_first_trade_must_be_within_one_day_of_bar_end(expect):
    expected = [
        (1, "A", slot_time(1), "BUY", 12.0, 2, slot_time(2), 12.5, 0.5),
        (3, "A", slot_time(3), "BUY", 15.0, None, None, None, None),
        (4, "A", slot_time(4), "SELL", 7.0, 4, slot_time(4 + SLOTS_PER_DAY), 6.0, 1.0),
        (
            5,
            "A",
            slot_time(5),
            "BUY",
            17.0,
            4,
            slot_time(4 + SLOTS_PER_DAY),
            6.0,
            -11.0,
        ),
    ]
    ticks = make_tick_rows(
        (1, 1.9, 1.0), (3, 2, 13.0), (2, 2, 12.5), (4, 4 + SLOTS_PER_DAY, 6.0)
    )
    expect("alert_first_trade", expected, bars=BARS, ticks=ticks)


def test_intrabar_crosses(expect):
    ticks = make_tick_rows(
        (1, 0.9, 99.0),
        (2, 1, 11.0),
        (3, 1.2, 9.0),
        (4, 1.4, 14.0),
        (5, 2, 20.0),
        (6, 2.5, 8.0),
    )
    expected = [
        ("A", slot_time(1), "BUY", 2, slot_time(1), 11.0, 10.5),
        ("A", slot_time(1), "SELL", 3, slot_time(1.2), 9.0, 9.5),
        ("A", slot_time(2), "SELL", 6, slot_time(2.5), 8.0, 10.0),
    ]
    expect(
        "intrabar_crosses", expected, bars=make_bar_rows(A=[10.0, 12.0]), ticks=ticks
    )


def test_run_ledger(expect):
    run_stats_by_slot = {
        0: (0, 0, 0, 0, None, "no_requests"),
        4: (3, 2, 1, 3, slot_time(2), "ok"),
        6: (2, 2, 1, 3, slot_time(3), "ok"),
        8: (1, 1, 0, 2, slot_time(8), "ok"),
        10: (1, 1, 1, 0, None, "empty"),
    }
    expected = [
        (slot_time(slot), slot_time(slot) - timedelta(hours=3), *stats)
        for slot, stats in run_stats_by_slot.items()
    ]
    expect(
        "run_ledger",
        expected,
        quote_payloads=PAYLOADS,
        job_runs=[(slot_time(0), "manual"), (slot_time(4), "schedule")],
    )


def test_run_error_metrics(expect):
    expected = [
        (slot_time(4), 1, 0, 1, 1, 1 / 3, sqrt(1 / 3)),
        (slot_time(6), 1, 1, 1, 0, (0.5 + 7 / 3) / 3, sqrt((0.25 + 49 / 9) / 3)),
        (slot_time(8), 0, 1, 1, 0, 0.5, sqrt(0.5)),
    ]
    expect("run_error_metrics", expected, quote_payloads=PAYLOADS)


def test_moving_average_reset_repaints_signals(expect):
    expected = [
        ("A", slot_time(1), 1, 0, 1, "BUY", "HOLD"),
        ("A", slot_time(2), 0, 1, 1, "HOLD", "SELL"),
    ]
    expect("signal_repaints", expected, quote_payloads=PAYLOADS)


def test_fetch_outages(expect):
    expected = [
        ("B", slot_time(4), slot_time(6), 2, 1, slot_time(8)),
        ("A", slot_time(10), slot_time(10), 1, 1, None),
    ]
    expect("fetch_outages", expected, quote_payloads=PAYLOADS)


def test_alert_delays(expect):
    expected = [
        ("A", slot_time(1), "BUY", slot_time(4), 3600, True, True),
        ("A", slot_time(2), "SELL", slot_time(6), 5400, True, True),
        ("A", slot_time(3), "BUY", slot_time(6), 3600, True, False),
        ("B", slot_time(8), "SELL", slot_time(8), -1800, True, False),
        ("C", slot_time(20), "BUY", slot_time(21), 0, False, False),
    ]
    expect(
        "alert_delays",
        expected,
        quote_payloads=[
            *PAYLOADS,
            (8, slot_time(21), "C", make_response_body([1] * 20 + [2]), None),
        ],
    )


def test_polling_requests_each_watched_ticker_once(expect):
    expected = [
        (slot_time(6), "A", 1, None, 3, slot_time(3), None),
        (slot_time(6), "C", 2, "HTTP 404", 0, None, "request_failed"),
    ]
    watchlists = [(1, ["A", "C"], 20, 5), (2, ["A"], 20, 5)]
    expect(
        "live_quote_polling",
        expected,
        quote_payloads=PAYLOADS[:5],
        watchlists=watchlists,
    )


TABLES_WITH_GAPS = {
    "bars": make_bar_rows_at_slots(
        ("A", 0, 1.0),
        ("A", 0.5, 1.0),
        ("A", SLOTS_PER_DAY, None),
        ("A", SLOTS_PER_DAY + 1, 1.0),
        ("A", 6 * SLOTS_PER_DAY + 1, 1.0),
    ),
    "market_sessions": make_session_rows(-1, 0, 1, 4, 5, 6, 7),
}


def test_missing_bar_gaps_span_nights_and_weekends(expect):
    expect(
        "missing_bars",
        [
            ("A", slot_time(1), slot_time(SLOTS_PER_DAY), 2),
            ("A", slot_time(4 * SLOTS_PER_DAY), slot_time(6 * SLOTS_PER_DAY), 5),
        ],
        **TABLES_WITH_GAPS,
    )


def test_refetch_request_covers_five_calendar_days_regardless_of_gaps(expect):
    expect(
        "refetch_plan",
        [
            ("A", 1, session_date(0), session_date(4), 4),
            ("A", 2, session_date(5), session_date(6), 3),
        ],
        **TABLES_WITH_GAPS,
    )


def test_provider_reconciliation_tolerates_half_cent_difference(expect):
    files = [
        (1, "A", make_csv((0, 9), (3, 4))),
        (2, "A", make_csv((0, 1.005), (1, 2), (1, 2.005001))),
    ]
    expected = [
        ("A", slot_time(1), 2.0, 2.005001, "differs"),
        ("A", slot_time(2), 3.0, None, "only_archive"),
        ("A", slot_time(3), None, 4.0, "only_file"),
    ]
    expect(
        "provider_reconciliation",
        expected,
        bars=make_bar_rows(A=[1.0, 2.0, 3.0], B=[1.0]),
        bar_files=files,
    )


def test_repair_prefers_archive_then_files_then_ticks(expect):
    expected = [
        ("A", slot_time(-9), 10.0, "bars", 10.0, "HOLD"),
        ("A", slot_time(0), 12.0, "bars", 11.0, "BUY"),
        ("A", slot_time(1), 8.0, "bar_files", 10.0, "SELL"),
        ("A", slot_time(2), 6.0, "ticks", 9.0, "NEUTRO"),
    ]
    expect(
        "archive_repair_job",
        expected,
        bars=make_bar_rows_at_slots(
            ("A", -9, 10.0),
            ("A", 0, 1.0),
            ("A", 0, 12.0),
            ("A", 1, nan),
            ("B", 0, None),
        ),
        bar_files=[
            (1, "A", make_csv((0, 99), (1, 8), (4, 99))),
            (2, "B", make_csv((1, 5))),
        ],
        ticks=make_tick_rows(
            (1, 1.5, 99.0), (3, 2.1, 99.0), (2, 2.9, 6.0), (4, 4, 99.0)
        ),
        market_sessions=make_session_rows(0, slots=4),
    )


def test_feed_delays_deduplicate_trades(expect):
    def make_tick(seq, delay_minutes, price=1.0):
        return (
            seq,
            "A",
            slot_time(0),
            price,
            1,
            slot_time(0) + timedelta(minutes=delay_minutes),
        )

    ticks = [
        make_tick(1, 1),
        make_tick(2, 40),
        make_tick(3, 50),
        make_tick(3, 50),
        make_tick(4, 50, price=None),
    ]
    expect(
        "stream_feed_delays",
        [(slot_time(0), 1, 0, 60.0, 60.0), (slot_time(1), 2, 1, 2700.0, 3000.0)],
        ticks=ticks,
    )


def test_late_and_revised_bars_raise_and_withdraw_alerts(expect):
    incoming_bars = [(0, 10.0), (2, 12.0), (2, 12.0), (1, 16.0), (1, 10.0)]
    updates = [
        (update_id, slot_time(9 + update_id), "A", slot_time(slot), *[close] * 4, 1)
        for update_id, (slot, close) in enumerate(incoming_bars)
    ]
    changes = [
        (1, 2, "BUY", "raised"),
        *[
            (3, 1, "BUY", "raised"),
            (3, 2, "BUY", "withdrawn"),
            (3, 2, "SELL", "raised"),
        ],
        *[
            (4, 1, "BUY", "withdrawn"),
            (4, 2, "BUY", "raised"),
            (4, 2, "SELL", "withdrawn"),
        ],
    ]
    expected = [
        (update_id, slot_time(9 + update_id), "A", slot_time(slot), *change)
        for update_id, slot, *change in changes
    ]
    expect("stream_alert_corrections", expected, bar_updates=updates)
