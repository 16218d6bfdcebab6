"""Tests for the side outputs and rerun behavior of jobs that maintain tables."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import time_literal
from crossline.jobs import csv_analysis, repair, tick_analysis, validation, watchlists
from crossline.jobs.backfill import backfill_statuses
from crossline.jobs.upserts import BarStore, RevisionStore, SignalStore
from crossline.plans import jobs_sql
from crossline.plans.shared_sql import label_signals_sql
from crossline.settings import SettingsError
from crossline.sources.table_set import TableSet
from crossline.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_bars_df,
    collect_column,
    frame,
    slot_time,
)


def test_valid_and_invalid_bars_add_up_to_input(spark, awkward_dir, tmp_path):
    bars_df = read_table(spark, awkward_dir, "bars")
    validation.validate_bars(bars_df, str(tmp_path))
    tables = TableSet(spark, str(tmp_path))
    valid_df = tables.read(validation.VALID_BARS)
    invalid_df = tables.read(validation.INVALID_BARS)
    assert_same_rows(
        valid_df.union(invalid_df.drop("reasons")).collect(), bars_df.collect()
    )
    assert invalid_df.agg(F.min(F.size("reasons"))).first()[0] == 1


def test_rejected_payloads_retain_response_body(spark, tmp_path):
    payloads_df = frame(
        spark, [(1, slot_time(0), "A", "{}", None)], schemas.QUOTE_PAYLOADS_SCHEMA
    )
    validation.quarantine_payloads(payloads_df, str(tmp_path))
    rejected_df = TableSet(spark, str(tmp_path)).read(validation.REJECTED_PAYLOADS)
    assert rejected_df.select("body", "reason").collect() == [("{}", "missing")]


def test_csv_rerun_overwrites_snapshot_and_quarantine(spark, tmp_path):
    def run_analysis(*lines):
        files_df = frame(spark, [(1, "A", "\n".join(lines))], schemas.BAR_FILES_SCHEMA)
        snapshot_df = csv_analysis.run_csv_analysis(files_df, str(tmp_path))
        quarantine_df = spark.read.parquet(str(tmp_path / csv_analysis.QUARANTINE))
        return (
            collect_column(snapshot_df, "close"),
            quarantine_df.select("file_id", "line_no", "reason").collect(),
        )

    assert run_analysis(f"{slot_time(0)},,,,1,", "1,2") == (
        [1.0],
        [(1, 2, "wrong_field_count")],
    )
    assert run_analysis(f"{slot_time(0)},,,,2,", f"{slot_time(0)},,,,3,") == ([3.0], [])


def test_tick_rerun_does_not_duplicate_rows(spark, tmp_path):
    trades = [
        (slot_time(0), 1.0),
        (slot_time(1), 2.0),
        (slot_time(2), 1.0),
        (None, 1.0),
        (slot_time(0), math.inf),
    ]
    ticks_df = frame(
        spark,
        [(seq, "A", *trade, 1, slot_time(3)) for seq, trade in enumerate(trades)],
        schemas.TICKS_SCHEMA,
    )
    tick_analysis.run_tick_analysis(ticks_df, str(tmp_path))
    result_df = tick_analysis.run_tick_analysis(
        ticks_df, str(tmp_path), interval_minutes=60, period=2
    )
    assert collect_column(result_df, "status") == ["HOLD", "SELL"]
    quarantine_df = TableSet(spark, str(tmp_path)).read(tick_analysis.QUARANTINE)
    assert collect_column(quarantine_df, "reason", ["seq"]) == [
        "missing_time",
        "invalid_price",
    ]


def test_rejected_watchlists_and_symbols_without_bars_are_reported(spark, tmp_path):
    watchlist_rows = [(1, ["A", "a"], None, None), (2, ["A"], 0, 5), (3, ["A"], 5, -1)]
    alerts_df = watchlists.run_watchlists(
        frame(spark, watchlist_rows, schemas.WATCHLISTS_SCHEMA),
        make_bars_df(spark, A=[1.0, 3.0]),
        str(tmp_path),
    )
    tables = TableSet(spark, str(tmp_path))
    assert alerts_df.collect() == [(1, "A", slot_time(1), "BUY", 3.0, 2.0, 20, 2, 1)]
    assert tables.read(watchlists.SYMBOLS_WITHOUT_BARS).collect() == [(1, "a")]
    rejection_reasons = collect_column(
        tables.read(watchlists.REJECTED_WATCHLISTS), "fault", ["watchlist_id"]
    )
    assert rejection_reasons == ["period_below_one", "lookback_below_one"]


def test_backfill_overwrites_only_selected_runs(spark, tmp_path):
    def run_backfill(closes, *slots):
        runs_df = frame(
            spark,
            [(slot_time(slot), "manual") for slot in slots],
            schemas.JOB_RUNS_SCHEMA,
        )
        statuses_df = backfill_statuses(
            make_bars_df(spark, A=closes), runs_df, str(tmp_path)
        )
        return collect_column(statuses_df, "close", ["run_at"])

    assert run_backfill([1.0, 2.0, 3.0], 0, 1, 2) == [1.0, 2.0, 3.0]
    assert run_backfill([7.0, 8.0, 9.0], 1) == [1.0, 8.0, 3.0]
    assert run_backfill([None, 8.0, 9.0], 0) == [8.0, 3.0]


def make_out_of_order_deliveries(spark, data_dir):
    updates_df = read_table(spark, data_dir, "bar_updates")
    return [
        updates_df.where(F.pmod(F.hash("update_id"), F.lit(3)) == bucket)
        for bucket in range(3)
    ]


def test_bar_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    store = BarStore(spark, str(tmp_path))
    store.load(read_table(spark, awkward_dir, "bars"))
    batches = make_out_of_order_deliveries(spark, awkward_dir)
    for batch_df in batches:
        store.merge(batch_df)
    quarantined_count = store.tables.read(BarStore.QUARANTINE).count()
    store.merge(batches[0])

    assert_matches_sql(store.read(), awkward_dir, jobs_sql.BARS_UPSERT)
    assert store.tables.read(BarStore.QUARANTINE).count() == quarantined_count > 0


def test_incremental_signals_match_full_recomputation(spark, awkward_dir, tmp_path):
    store = SignalStore(spark, str(tmp_path), period=7)
    store.load(read_table(spark, awkward_dir, "bars"))
    batches = make_out_of_order_deliveries(spark, awkward_dir)
    for batch_df in batches:
        store.apply(batch_df)

    assert store.apply(batches[0]).isEmpty()
    recomputed_sql = label_signals_sql(f"({jobs_sql.BARS_UPSERT})", period=7)
    sql = f"SELECT ticker, datetime, close, mms, shown AS status FROM {recomputed_sql}"
    assert_matches_sql(store.read(), awkward_dir, sql)
    with pytest.raises(SettingsError, match="period=7"):
        SignalStore(spark, str(tmp_path), period=8).apply(batches[0])


@pytest.mark.parametrize(
    ("time", "days_needed"),
    [
        (slot_time(48 * 400 + 1), {*range(12, 20), 400}),
        (datetime(1970, 1, 1), {0, 1}),
        (slot_time(48 * 9), {7, 8, 9, 10, 11}),
    ],
    ids=["after a long gap", "in 1970", "in the middle"],
)
def test_update_reads_only_nearby_day_partitions(spark, tmp_path, time, days_needed):
    bars_per_day = {day: 4 if day < 12 else 1 for day in [*range(20), 400]}
    closes = {
        slot_time(48 * day + slot): float((7 * day + 3 * slot) % 11)
        for day in bars_per_day
        for slot in range(bars_per_day[day])
    }
    closes[datetime(1970, 1, 1)] = 5.0
    store = SignalStore(spark, str(tmp_path), period=7)
    store.load(
        frame(
            spark,
            [
                (1, "A", timestamp, *[close] * 4, 1)
                for timestamp, close in closes.items()
            ],
            schemas.BARS,
        )
    )

    # Corrupt the files in partitions that should be pruned, so that reading any of them fails the test.
    first_epoch_day = (slot_time(0) - datetime(1970, 1, 1)).days
    pruned_files = [
        path
        for day in bars_per_day.keys() - days_needed
        for path in tmp_path.rglob(f"*={first_epoch_day + day}/part-*")
    ]
    original_bytes = {path: path.read_bytes() for path in pruned_files}
    for path in pruned_files:
        path.write_bytes(b"?" * len(original_bytes[path]))
    store.apply(
        frame(
            spark,
            [(1, slot_time(0), "A", time, *[40.0] * 4, 1)],
            schemas.BAR_UPDATES_SCHEMA,
        )
    )
    for path in pruned_files:
        path.write_bytes(original_bytes[path])

    expected = brute_force.label(
        [close for _, close in sorted((closes | {time: 40.0}).items())], 7
    )
    assert len(pruned_files) == len(bars_per_day) - len(days_needed)
    assert collect_column(store.read(), "status") == [status for _, status in expected]
    assert collect_column(store.read(), "mms") == pytest.approx(
        [float(mms) for mms, _ in expected]
    )


def test_repair_reports_origin_counts_and_is_idempotent(spark, awkward_dir, tmp_path):
    input_dfs = [
        read_table(spark, awkward_dir, name)
        for name in ("bars", "bar_files", "ticks", "market_sessions")
    ]
    for _ in range(2):
        repaired_df = repair.repair_archive(*input_dfs, str(tmp_path))
    assert_matches_sql(repaired_df, awkward_dir, jobs_sql.ARCHIVE_REPAIR_JOB)
    origins_df = TableSet(spark, str(tmp_path)).read(repair.ORIGINS)
    assert_same_rows(
        origins_df.collect(), repaired_df.groupBy("origin").count().collect()
    )


def test_revision_store_adds_runs_incrementally(spark, awkward_dir, tmp_path):
    payloads_df = read_table(spark, awkward_dir, "quote_payloads")
    run_at = F.col("run_at")
    store = RevisionStore(spark, str(tmp_path))
    for cutoff in (
        "2025-09-27 12:00:00",
        "2025-09-28 12:00:00",
        "2026-01-01",
        "2026-01-01",
    ):
        store.add_runs(payloads_df.where(run_at < time_literal(cutoff)))

    assert_matches_sql(store.read(), awkward_dir, jobs_sql.BAR_REVISIONS)
    with pytest.raises(ValueError, match="never added"):
        store.add_runs(payloads_df.withColumn("run_at", time_literal("2025-01-01")))
