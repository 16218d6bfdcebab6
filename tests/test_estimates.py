"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from crossline.analytics.market import (
    roll_up_alert_summaries,
    summarise_daily_alerts,
    find_most_traded_tickers,
)
from crossline.plans import reports
from crossline.plans.shared_sql import ALERTS, LABELLED_BARS
from crossline.sources.tables import read_table
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    _, daily_deviations = run_sql(
        data_dir,
        f"""SELECT datetime::DATE, list_sort(list(abs(d) / s))
            FROM {LABELLED_BARS} WHERE s > 0 GROUP BY 1""",
    )
    estimates = {
        row.bar_date: row
        for row in reports.deviation_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(daily_deviations)
    for day, deviations in daily_deviations:
        count = len(deviations)
        assert estimates[day].bar_count == count
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert (
                deviations[min_rank - 1]
                <= estimates[day][column]
                <= deviations[max_rank - 1]
            )


def test_alerting_tickers_are_counted_once_per_period(spark, data_dir):
    _, expected = run_sql(
        data_dir,
        f"""SELECT grain, date_trunc(grain, datetime)::DATE, status, count(*), count(DISTINCT ticker)
            FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {ALERTS}) GROUP BY ALL""",
    )
    estimates = sorted(reports.alerting_tickers_approx(spark, data_dir).collect())
    assert [row[:4] for row in estimates] == [row[:4] for row in sorted(expected)]
    assert [row[4] for row in estimates] == pytest.approx(
        [row[4] for row in sorted(expected)], rel=0.03
    )


def test_daily_summaries_stay_small_and_accurate_with_many_tickers(spark):
    alerts = spark.range(600_000).selectExpr(
        "string(id % 400000) AS ticker",
        "timestampadd(DAY, id div 300000, TIMESTAMP_NTZ '2025-11-24') AS datetime",
        "'BUY' AS status",
    )
    summaries = summarise_daily_alerts(alerts)
    assert all(len(row.ticker_sketch) < 17 * 1024 for row in summaries.collect())
    weekly_row = roll_up_alert_summaries(summaries).where("grain = 'week'").first()
    assert (weekly_row.alert_count, weekly_row.ticker_estimate) == (
        600_000,
        pytest.approx(400_000, rel=0.03),
    )


def assert_most_traded_is_correct(ticks):
    exact_counts = (
        ticks.groupBy(ticks.received_at.cast("date"), "ticker").count().collect()
    )
    daily_totals = dict(ticks.groupBy(ticks.received_at.cast("date")).count().collect())
    estimates = {
        (row.feed_date, row.ticker): row
        for row in find_most_traded_tickers(ticks).collect()
    }
    for day, ticker, count in exact_counts:
        if row := estimates.pop((day, ticker), None):
            assert row.day_rows == daily_totals[day]
            assert count >= 0.005 * daily_totals[day]
            assert abs(row.row_estimate - count) <= 0.001 * daily_totals[day]
        else:
            assert count < 0.01 * daily_totals[day]
    assert not estimates


def test_finds_most_traded_tickers(spark, data_dir):
    assert_most_traded_is_correct(read_table(spark, data_dir, "ticks"))


def test_finds_most_traded_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    ticks = spark.range(200_000).selectExpr(
        """CASE WHEN id % 100 < 50 THEN 'T' || id % 100 WHEN id % 300 = 77 THEN 'RARE'
                ELSE string(id) END AS ticker""",
        "TIMESTAMP_NTZ '2025-11-24' AS received_at",
    )
    assert_most_traded_is_correct(ticks)
