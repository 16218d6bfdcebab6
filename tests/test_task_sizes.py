"""Tests that adding tickers increases task count rather than task size, without affecting results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crossline.operators.backfill import backfill_run_statuses
from crossline.plans.catalog import discover_queries
from crossline.session import session_options
from crossline.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_bar_rows,
    slot_time,
    get_reference_sql,
    write_tables,
)

ROWS_PER_TICKER = 24
TICKERS_PER_TASK = 16


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_options(
        spark,
        {"spark.crossline.seriesTaskRows": str(ROWS_PER_TICKER * TICKERS_PER_TASK)},
    ):
        yield


@pytest.fixture
def wide_dir(spark, tmp_path):
    """Write synthetic prices for enough tickers to produce four tasks per core."""
    ticker_ids = range(4 * spark.sparkContext.defaultParallelism * TICKERS_PER_TASK)
    bars = make_bar_rows(
        **{
            f"T{n}": [1.0 + (n + slot**2) % 7 for slot in range(ROWS_PER_TICKER)]
            for n in ticker_ids
        }
    )
    ticks = [
        (bar_id, ticker, timestamp, close, volume, timestamp)
        for bar_id, ticker, timestamp, *_, close, volume in bars
    ]
    return write_tables(
        tmp_path,
        bars=bars,
        ticks=ticks,
        job_runs=[(slot_time(5), "manual"), (slot_time(30), "manual")],
    )


def max_tickers_per_task(df):
    with_partition_id_pdf = df.withColumn("task", F.spark_partition_id()).toPandas()
    return with_partition_id_pdf.groupby("task")["ticker"].nunique().max()


def test_backfill_task_size_is_bounded_with_many_tickers(spark, wide_dir):
    statuses_df = backfill_run_statuses(
        read_table(spark, wide_dir, "bars"), read_table(spark, wide_dir, "job_runs")
    )
    assert_matches_sql(statuses_df, wide_dir, get_reference_sql("status_backfill"))
    assert max_tickers_per_task(statuses_df) < 3 * TICKERS_PER_TASK


@pytest.mark.parametrize(
    "name", ["multi_interval_signals", "ohlcv_bars", "alert_first_trade"]
)
def test_aggregation_and_join_task_size_is_bounded_with_many_tickers(
    spark, wide_dir, name
):
    result_df = discover_queries()[name](spark, wide_dir)
    assert_matches_sql(result_df, wide_dir, get_reference_sql(name))
    assert max_tickers_per_task(result_df) < 3 * TICKERS_PER_TASK
