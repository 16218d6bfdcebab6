"""Tests for the scheduled analysis job, its CSV snapshots and their downstream tables."""

from __future__ import annotations

import csv
import logging
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import time_literal
from crossline.jobs import dashboard
from crossline.jobs.analysis import (
    AnalysisSettings,
    RunSummary,
    read_ticker_report,
    run_analysis,
)
from crossline.jobs.history import consolidate_history, load_history
from crossline.session import session_options
from crossline.settings import SettingsError
from crossline.sources.snapshots import REPLACED, read_history, snapshot_name
from crossline.sources.table_set import TableSet
from crossline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_response_body,
    collect_column,
    frame,
    slot_time,
)

OLDER = slot_time(9)
NEWER = slot_time(11)
FAILED = slot_time(13)
OLDER_NAME = "analise_2025-11-27_14-30-00.csv"
NEWER_NAME = "analise_2025-11-27_15-30-00.csv"


@pytest.fixture
def payloads(spark):
    # The truncated response body is synthetic.
    rows = [
        (1, OLDER, "A", make_response_body([10, 12, 11, 13, 14]), None),
        (2, OLDER, "B", '{"historicalData":[', None),
        (3, NEWER, "A", make_response_body([13, 14, 9], first_slot=3), None),
        (4, NEWER, "B", make_response_body([None]), None),
        (5, FAILED, "A", None, "HTTP 429"),
    ]
    return frame(spark, rows, schemas.QUOTE_PAYLOADS_SCHEMA)


def parts(snapshots_dir) -> dict[str, list]:
    return {
        path.name: sorted(path.glob("part-*")) for path in snapshots_dir.glob("*.csv")
    }


@pytest.mark.parametrize(
    ("run_at", "stamp"),
    [
        ("2025-11-27 17:30:00", "2025-11-27_14-30-00"),
        ("2025-11-28 01:00:00", "2025-11-27_22-00-00"),
        ("2018-01-15 12:00:00", "2018-01-15_10-00-00"),
    ],
)
def test_snapshot_name_uses_exchange_time_zone(spark, run_at, stamp):
    name = spark.range(1).select(snapshot_name(time_literal(run_at), "x")).first()[0]
    assert name == f"x_{stamp}.csv"


def test_writes_snapshots_for_runs_with_bars_and_reports_all_runs(
    spark, payloads, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "crossline")
    settings = AnalysisSettings(str(tmp_path), period=3)
    summaries = run_analysis(payloads, settings)

    assert summaries == [
        RunSummary(OLDER, 5, 1),
        RunSummary(NEWER, 3, 1),
        RunSummary(FAILED, 0, 1),
    ]
    assert f"run {NEWER} saved 3 rows" in caplog.text
    assert set(parts(tmp_path)) == {OLDER_NAME, NEWER_NAME}
    assert parts(tmp_path)[NEWER_NAME][0].read_text().splitlines() == [
        "ticker,datetime,open,high,low,close,volume,mms,status",
        "A,2025-11-27 14:30:00,,,,13.0,100,13.0,HOLD",
        "A,2025-11-27 15:00:00,,,,14.0,100,13.5,BUY",
        "A,2025-11-27 15:30:00,,,,9.0,100,12.0,SELL",
    ]
    reasons = collect_column(
        read_ticker_report(spark, settings), "skip_reason", schemas.RUN_KEY
    )
    assert reasons == [None, "malformed", None, "no_usable_bars", "request_failed"]


def test_compact_snapshot_has_one_row_per_ticker(payloads, tmp_path):
    settings = AnalysisSettings(str(tmp_path), period=4, compact=True)
    assert [run.row_count for run in run_analysis(payloads, settings)] == [1, 1, 0]
    contents = {name: files[0].read_text() for name, files in parts(tmp_path).items()}
    header = "ticker,datetime,status,close,mms,periodo_mms"
    assert contents == {
        "alerts_2025-11-27_14-30-00.csv": f"{header}\nA,2025-11-27T15:00:00,HOLD,14.0,12.5,4\n",
        "alerts_2025-11-27_15-30-00.csv": f"{header}\nA,2025-11-27T15:30:00,HOLD,9.0,,4\n",
    }


@pytest.mark.usefixtures("tiny_pieces")
def test_many_retries_are_deduplicated_to_latest_attempt(spark, payloads, tmp_path):
    retries = [
        (100 + attempt, NEWER, "C", make_response_body([attempt]), None)
        for attempt in range(60)
    ]
    run_analysis(
        payloads.union(frame(spark, retries, schemas.QUOTE_PAYLOADS_SCHEMA)),
        AnalysisSettings(str(tmp_path)),
    )
    closes = collect_column(
        read_history(spark, str(tmp_path)), "close", ["run_ts", "ticker", "datetime"]
    )
    assert closes == [10, 12, 11, 13, 14, 13, 14, 9, 59]


def test_rerun_overwrites_only_its_own_snapshot(spark, payloads, tmp_path):
    run_analysis(payloads, AnalysisSettings(str(tmp_path)))
    files_before = parts(tmp_path)
    summaries = run_analysis(
        payloads, AnalysisSettings(str(tmp_path), ["A"], period=1), run_at=NEWER
    )
    files_after = parts(tmp_path)

    assert summaries == [RunSummary(NEWER, 3, 0)]
    assert files_after[OLDER_NAME] == files_before[OLDER_NAME]
    assert files_after[NEWER_NAME] != files_before[NEWER_NAME]
    assert read_history(spark, str(tmp_path)).count() == 8


def test_rerun_without_bars_archives_its_snapshot(spark, payloads, tmp_path):
    settings = AnalysisSettings(str(tmp_path))
    run_analysis(payloads, settings)
    run_analysis(
        frame(
            spark, [(9, NEWER, "A", None, "HTTP 500")], schemas.QUOTE_PAYLOADS_SCHEMA
        ),
        settings,
    )

    assert set(parts(tmp_path)) == {OLDER_NAME}
    assert (
        sum(
            collect_column(read_ticker_report(spark, settings), "bar_count", ["run_at"])
        )
        == 5
    )
    assert spark.read.csv(f"{tmp_path}/analise_*.csv", header=True).count() == 5
    assert [path.name for path in tmp_path.glob("_*")] == [REPLACED]
    assert len(list((tmp_path / REPLACED).glob(f"{NEWER_NAME}-*/part-*"))) == 1


def test_incremental_history_load_writes_only_new_runs(spark, payloads, tmp_path):
    snapshots_dir = str(tmp_path / "snapshots")
    history_dir = str(tmp_path / "history")
    run_analysis(payloads, AnalysisSettings(snapshots_dir), run_at=OLDER)
    initial_files = load_history(
        spark, snapshots_dir, history_dir, only_new=True
    ).inputFiles()
    run_analysis(payloads, AnalysisSettings(snapshots_dir), run_at=NEWER)
    history_df = load_history(spark, snapshots_dir, history_dir, only_new=True)
    assert history_df.count() == 8 and set(initial_files) < set(history_df.inputFiles())


def test_incremental_load_matches_full_refresh(spark, payloads, tmp_path):
    def build_tables(subdir, runs, only_new):
        snapshots_dir = str(tmp_path / f"snapshots-{runs[0]:%H}-{len(runs)}")
        batch_df = payloads.where(F.col("run_at").isin(*map(time_literal, runs)))
        run_analysis(batch_df, AnalysisSettings(snapshots_dir, period=3))
        series_df = consolidate_history(
            spark,
            snapshots_dir,
            f"{tmp_path}/{subdir}/series",
            period=3,
            only_new=only_new,
        )
        version = dashboard.refresh_dashboard(
            batch_df, f"{tmp_path}/{subdir}/board", period=3, only_new=only_new
        )
        return [series_df, *map(version.read, dashboard.TABLES)]

    for runs in ([OLDER], [NEWER], [OLDER, NEWER]):
        incremental_dfs = build_tables("stepwise", runs, only_new=True)
    for actual_df, expected_df in zip(
        incremental_dfs, build_tables("whole", [OLDER, NEWER], only_new=False)
    ):
        assert_same_rows(actual_df.collect(), expected_df.collect())


def test_incremental_load_handles_late_reprocessed_and_removed_runs(spark, tmp_path):
    snapshots_dir = str(tmp_path / "snapshots")

    def process_run(run_at, closes):
        """Process one run and return the close prices in the history table and the consolidated series."""
        payload_df = frame(
            spark,
            [(1, run_at, "A", make_response_body(closes), None)],
            schemas.QUOTE_PAYLOADS_SCHEMA,
        )
        run_analysis(payload_df, AnalysisSettings(snapshots_dir))
        history_df = load_history(
            spark, snapshots_dir, str(tmp_path / "history"), only_new=True
        )
        series_df = consolidate_history(
            spark, snapshots_dir, str(tmp_path / "series"), only_new=True
        )
        return collect_column(
            history_df, "close", ["run_ts", "datetime"]
        ), collect_column(series_df, "close")

    assert process_run(NEWER, [4, 5]) == ([4, 5], [4, 5])
    assert process_run(OLDER, [1, 2, 3]) == ([1, 2, 3, 4, 5], [4, 5, 3])
    assert process_run(NEWER, [6]) == ([1, 2, 3, 6], [6, 2, 3])
    assert process_run(NEWER, []) == ([1, 2, 3], [1, 2, 3])
    assert process_run(NEWER, [7]) == ([1, 2, 3, 7], [7, 2, 3])


def test_dashboard_export_writes_plain_parquet_to_fixed_paths(payloads, tmp_path):
    for batch_df in (payloads.where("request_id = 1"), payloads):
        version = dashboard.refresh_dashboard(
            batch_df, str(tmp_path / "versions"), period=3
        )
        dashboard.export_dashboard(version, str(tmp_path))
    assert [
        pq.read_table(tmp_path / table.name).num_rows for table in dashboard.TABLES
    ] == [6, 1, 3, 8]


@pytest.mark.parametrize(
    "options",
    [
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        {"spark.sql.adaptive.enabled": "false"},
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.shuffle.partitions": "40",
        },
    ],
)
def test_part_files_in_name_order_are_sorted_by_ticker_and_time(
    spark, medium_dir, tmp_path, options
):
    successful_df = read_table(spark, medium_dir, "quote_payloads").where(
        "error IS NULL"
    )
    with session_options(spark, options):
        run_analysis(successful_df, AnalysisSettings(str(tmp_path)))
    assert any(len(files) > 1 for files in parts(tmp_path).values())
    for files in parts(tmp_path).values():
        rows = [
            row
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        ]
        keys = [(row["ticker"], row["datetime"]) for row in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize(
    "wrong",
    [
        {"output": ""},
        {"output": None},
        {"period": 0},
        {"prefix": "../x"},
        {"tickers": []},
    ],
)
def test_missing_or_invalid_settings_are_rejected(wrong):
    with pytest.raises(SettingsError):
        AnalysisSettings(**{"output": "somewhere", **wrong})


def test_failed_write_raises(payloads, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises((Py4JJavaError, PySparkException)):
        run_analysis(payloads, AnalysisSettings(str(tmp_path / "file" / "snapshots")))


def test_history_reads_single_file_snapshots_and_ignores_non_matching_names(
    spark, tmp_path
):
    csv_template = "ticker,datetime,open,high,low,close,volume,mms,status\nA,2025-11-27 13:00:00,,,,2,{},2,HOLD\n"
    (tmp_path / OLDER_NAME).write_text(csv_template.format("5"))
    (tmp_path / NEWER_NAME).write_text(csv_template.format("500.0"))
    for ignored_name in (
        "alerts_2025-11-27_14-30-00.csv",
        "analise_2025-13-01_00-00-00.csv",
        f"{OLDER_NAME}~",
    ):
        (tmp_path / ignored_name).write_text(csv_template.format("7"))
    assert_same_rows(
        read_history(spark, str(tmp_path)).select("volume", "run_ts").collect(),
        [(5, datetime(2025, 11, 27, 14, 30)), (500, datetime(2025, 11, 27, 15, 30))],
    )


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in [",".join(schemas.SIGNAL_COLUMNS), *lines])
    )


def test_history_is_written_without_shuffle(spark, payloads, tmp_path):
    snapshots_dir = str(tmp_path / "snapshots")
    sc = spark.sparkContext
    run_analysis(payloads, AnalysisSettings(snapshots_dir))
    sc.setJobGroup("history", "load the history table")
    try:
        history_df = load_history(spark, snapshots_dir, str(tmp_path / "history"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    assert {
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("history")
    } == {1}
    assert len(history_df.inputFiles()) == sum(
        map(len, parts(tmp_path / "snapshots").values())
    )


def test_history_keeps_duplicate_and_blank_rows_in_their_run_partition(spark, tmp_path):
    snapshots_dir = tmp_path / "analise_all snapshots"
    history_dir = tmp_path / "history"
    # The duplicate and blank lines are synthetic.
    duplicate_line = "A,2025-11-27 13:00:00,,,,2,5,2,HOLD"
    blank_line = ",,,,,,,,"
    write_lines(snapshots_dir / OLDER_NAME / "a.csv", duplicate_line, blank_line)
    write_lines(snapshots_dir / OLDER_NAME / "b.csv", duplicate_line)
    write_lines(snapshots_dir / NEWER_NAME, duplicate_line)
    write_lines(snapshots_dir / "analise_2025-11-27_16-30-00.csv")
    bar = ("A", slot_time(0), None, None, None, 2.0, 5, 2.0, "HOLD")
    older_ts = datetime(2025, 11, 27, 14, 30)
    newer_ts = datetime(2025, 11, 27, 15, 30)
    for _ in range(2):
        history_df = load_history(spark, str(snapshots_dir), str(history_dir))
        assert_same_rows(
            history_df.collect(),
            [
                (*bar, older_ts),
                (*bar, older_ts),
                ("", *[None] * 8, older_ts),
                (*bar, newer_ts),
            ],
        )
    assert {path.name for path in history_dir.glob("run=*")} == {
        "run=2025-11-27_14-30-00",
        "run=2025-11-27_15-30-00",
    }


def test_history_keeps_overlapping_bars_and_consolidation_recomputes_signals(
    spark, payloads, tmp_path
):
    snapshots_dir = str(tmp_path / "snapshots")
    run_analysis(payloads, AnalysisSettings(snapshots_dir, period=3))
    for _ in range(2):
        assert (
            load_history(spark, snapshots_dir, str(tmp_path / "history")).count() == 8
        )
        series_df = consolidate_history(
            spark, snapshots_dir, str(tmp_path / "series"), period=3
        )
        assert collect_column(series_df, "status") == [
            "HOLD",
            "BUY",
            "HOLD",
            "BUY",
            "HOLD",
            "SELL",
        ]


def test_interrupted_refresh_keeps_previous_dashboard_version(
    spark, payloads, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    def get_row_counts():
        version = TableSet(spark, str(tmp_path)).current()
        tables = (
            dashboard.RUN_HISTORY,
            dashboard.TREND,
            dashboard.ERROR_METRICS,
            dashboard.ALERTS,
        )
        return [version.read(table).count() for table in tables]

    dashboard.refresh_dashboard(
        payloads.where("request_id = 1"), str(tmp_path), period=3
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(dashboard, "recent_alerts", raise_connection_error)
        dashboard.refresh_dashboard(payloads, str(tmp_path), period=3)
    assert get_row_counts() == [5, 5, 1, 2]
    dashboard.refresh_dashboard(payloads, str(tmp_path), period=3)
    assert get_row_counts() == [8, 6, 1, 3]
