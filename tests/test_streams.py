"""Tests that streaming output is unaffected by batch boundaries, redelivery and restarts."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from crossline import schemas
from crossline.models.bad_quotes import build_quote_features, fit_and_save_profiles
from crossline.operators import corrections
from crossline.plans import streams, streams_sql
from crossline.session import session_options
from crossline.sources.tables import read_table
from crossline.streaming.bars import (
    TAIL_STATE,
    AlertCorrections,
    LiveSignals,
    RevisedSignals,
    ScreenedSignals,
    StatusBoard,
    WatchlistAlerts,
)
from crossline.streaming.replay import replay
from crossline.streaming.runs import HistoryUpsert, NewAlerts, SnapshotRefresh
from crossline.streaming.trades import (
    ClosedBarSignals,
    FeedDelays,
    FeedSilences,
    LiveBars,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_bars_df,
    collect_column,
    frame,
    slot_time,
)

FEED_AND_RESULT = {
    SnapshotRefresh: ("quote_payloads", streams_sql.STREAM_REFRESH),
    HistoryUpsert: ("quote_payloads", streams_sql.STREAM_HISTORY_UPSERT),
    NewAlerts: ("quote_payloads", streams_sql.STREAM_NEW_ALERTS),
    LiveSignals: ("bar_updates", streams_sql.STREAM_SIGNALS),
    RevisedSignals: ("bar_updates", streams_sql.STREAM_REVISED_SIGNALS),
    AlertCorrections: ("bar_updates", streams_sql.STREAM_ALERT_CORRECTIONS),
    StatusBoard: ("bar_updates", streams_sql.STREAM_STATUS_BOARD),
    WatchlistAlerts: ("bar_updates", streams_sql.STREAM_WATCHLIST_ALERTS),
    LiveBars: ("ticks", streams_sql.STREAM_OHLCV_BARS),
    ClosedBarSignals: ("ticks", streams_sql.STREAM_TICK_SIGNALS),
    FeedDelays: ("ticks", streams_sql.STREAM_FEED_DELAYS),
    FeedSilences: ("ticks", streams_sql.STREAM_FEED_SILENCES),
}
SIDE_INPUT = {WatchlistAlerts: "watchlists", FeedSilences: "market_sessions"}


@pytest.fixture
def build(spark, awkward_dir, tmp_path):
    def build_test_case(job_class):
        table, sql = FEED_AND_RESULT[job_class]
        side_inputs = (
            [read_table(spark, awkward_dir, SIDE_INPUT[job_class])]
            if job_class in SIDE_INPUT
            else []
        )
        job = job_class(
            spark, str(tmp_path / "inbox"), str(tmp_path / "output"), *side_inputs
        )
        return job, read_table(spark, awkward_dir, table), sql

    return build_test_case


def deliver(job, batch_df):
    batch_df.write.mode("append").parquet(job.inbox)
    job.catch_up()


def make_crashing_step(step):
    def run_then_raise(*args):
        step(*args)
        raise ConnectionError

    return run_then_raise


@pytest.mark.parametrize("kind", FEED_AND_RESULT)
def test_batch_replay_and_redelivery_are_idempotent(
    build, awkward_dir, monkeypatch, kind
):
    job, feed_df, sql = build(kind)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "handle", make_crashing_step(job.handle))
        deliver(job, feed_df)
    deliver(job, feed_df)
    job.finish()
    assert_matches_sql(job.result(), awkward_dir, sql)


@pytest.mark.parametrize("kind", [StatusBoard, LiveBars])
def test_failure_before_commit_loses_no_data(build, awkward_dir, monkeypatch, kind):
    job, feed_df, sql = build(kind)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "update", make_crashing_step(job.update))
        deliver(job, feed_df)
    assert job.result().isEmpty()
    job.catch_up()
    assert_matches_sql(job.result(), awkward_dir, sql)


@pytest.mark.parametrize("kind", [HistoryUpsert, RevisedSignals, LiveBars, FeedDelays])
def test_handles_out_of_order_batches(build, awkward_dir, kind):
    job, feed_df, sql = build(kind)
    for bucket in range(3):
        deliver(
            job, feed_df.where(F.pmod(F.hash(job.arrival_column), F.lit(3)) == bucket)
        )
    assert_matches_sql(job.result(), awkward_dir, sql)


def test_tail_state_persists_across_batches_shorter_than_period(build, awkward_dir):
    job, feed_df, sql = build(LiveSignals)
    assert_matches_sql(replay(feed_df, job, deliveries=8), awkward_dir, sql)
    assert job.tables.current().number == 8


@pytest.mark.parametrize("kind", [LiveSignals, LiveBars])
def test_small_batch_writes_few_files_despite_many_shuffle_partitions(
    spark, build, kind
):
    job, feed_df, _ = build(kind)
    with session_options(spark, {"spark.sql.shuffle.partitions": "500"}):
        deliver(job, feed_df)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert len(job.result().inputFiles()) <= spark.sparkContext.defaultParallelism


def test_skewed_ticker_corrections_are_replayed_in_independent_chunks(
    build, awkward_dir, monkeypatch
):
    monkeypatch.setattr(corrections, "MAX_REPLAYED_UPDATES", 16)
    job, feed_df, sql = build(AlertCorrections)
    assert_matches_sql(replay(feed_df, job, deliveries=2), awkward_dir, sql)


def make_updates_df(spark, *bars, first_id=0):
    """Build a bar updates DataFrame from ``(ticker, slot, open, close)`` tuples given in arrival order."""
    rows = [
        (
            update_id,
            slot_time(update_id),
            ticker,
            slot_time(slot),
            open_price,
            None,
            None,
            close,
            1,
        )
        for update_id, (ticker, slot, open_price, close) in enumerate(bars, first_id)
    ]
    return frame(spark, rows, schemas.BAR_UPDATES_SCHEMA)


def test_single_bar_rewrites_state_for_its_ticker_only(spark, tmp_path):
    job = StatusBoard(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), period=3
    )
    deliver(
        job,
        make_updates_df(
            spark,
            *[(f"T{n}", slot, 1.0, 1.0) for slot in range(4) for n in range(1000)],
        ),
    )
    deliver(job, make_updates_df(spark, ("T7", 4, 4.0, 4.0), first_id=4000))

    folders = job.tables.current().folders
    assert list(folders[TAIL_STATE.table.name].values()) == [3000, 3]
    assert list(folders[job.BOARD.name].values()) == [1000, 1]
    assert job.result().where("status = 'BUY'").select(
        "ticker", "mms", "bar_count"
    ).collect() == [("T7", 2.0, 5)]


def test_saved_profiles_prevent_alerts_on_anomalous_closes(spark, tmp_path):
    fit_and_save_profiles(
        build_quote_features(make_bars_df(spark, A=[10.0, 10.1] * 15)),
        str(tmp_path / "model"),
    )
    job = ScreenedSignals(
        spark, *(str(tmp_path / name) for name in ("inbox", "output", "model"))
    )
    # The anomalous closes are synthetic test data.
    deliver(
        job,
        make_updates_df(
            spark, ("A", 40, 10.0, 10.0), ("NEW", 40, 3.0, 30.0), ("NEW", 40, 3.0, 3.1)
        ),
    )
    later_bars = [
        ("A", 41, 10.0, 100.0),
        ("A", 41, 100.0, 100.0),
        ("A", 41, 10.0, 0.0),
        ("A", 41, 90.0, 9.0),
    ]
    deliver(job, make_updates_df(spark, *later_bars, ("A", 40, 10.0, 10.5), first_id=3))
    folders_before = job.tables.current().folders
    deliver(job, make_updates_df(spark, *later_bars, first_id=3))

    assert job.tables.current().folders == folders_before
    assert collect_column(job.result(), "status", ["update_id"]) == [
        "HOLD",
        None,
        "HOLD",
        None,
        None,
        None,
        "SELL",
        None,
    ]
    quarantine_reasons = dict(
        job.tables.read(job.QUARANTINE).select("update_id", "reason").collect()
    )
    assert quarantine_reasons == {
        1: "price_jump",
        3: "price_jump",
        4: "off_level",
        5: "nonpositive_close",
    }
    assert collect_column(
        job.result().where("suspect"), "update_id", ["update_id"]
    ) == [1, 3, 4, 5]


def test_screened_signals_match_feed_with_suspect_quotes_removed(spark, medium_dir):
    quotes_df = streams.stream_screened_signals(spark, medium_dir)
    prices_df = read_table(spark, medium_dir, "bars").where("close > 0 AND close < 1e9")
    with_median_df = quotes_df.join(
        prices_df.groupBy("ticker").agg(F.median("close").alias("usual")), "ticker"
    )
    assert with_median_df.where(
        "NOT suspect AND (close <= 0 OR close >= 5 * usual)"
    ).isEmpty()
    assert with_median_df.where("suspect AND abs(close / usual - 1) <= 0.2").isEmpty()

    suspect_ids = collect_column(quotes_df.where("suspect"), "update_id")
    assert 0 < len(suspect_ids) < quotes_df.count() / 50
    sql = streams_sql.STREAM_SIGNALS.replace(
        "bar_updates WHERE", f"bar_updates WHERE update_id NOT IN {suspect_ids} AND"
    )
    assert_matches_sql(
        quotes_df.where("status IS NOT NULL").select(*LiveSignals.SIGNALS.columns),
        medium_dir,
        sql,
    )


def make_ticks_df(spark, *trades):
    """Build a ticks DataFrame from ``(seq, ticker, event minute, arrival minute)``, using ``seq`` as the price."""
    rows = [
        (
            seq,
            ticker,
            minute_time(event_minute),
            float(seq),
            1,
            minute_time(arrival_minute),
        )
        for seq, ticker, event_minute, arrival_minute in trades
    ]
    return frame(spark, rows, schemas.TICKS_SCHEMA)


def minute_time(minutes):
    return slot_time(0) + timedelta(minutes=minutes)


def test_bar_is_appended_once_watermark_passes(spark, tmp_path):
    job = ClosedBarSignals(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    deliver(job, make_ticks_df(spark, (1, "A", 5, 5), (2, "B", 40, 40)))
    assert job.result().isEmpty()

    deliver(
        job, make_ticks_df(spark, (3, "A", 6, 40), (2, "B", 40, 40), (4, "A", 7, 41))
    )
    assert job.result().collect() == [("A", slot_time(0), 3.0, 2, 3.0, "HOLD")]
    assert collect_column(job.tables.read(job.LATE_TRADES), "seq", ["seq"]) == [4]

    job.finish()
    job.finish()
    assert collect_column(job.result(), "trade_count") == [2, 1]


def test_trade_batch_is_scanned_once(spark, tmp_path):
    job = ClosedBarSignals(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    for batch_id, minute in enumerate((0, 60, 120)):
        ticks_df = make_ticks_df(
            spark, (minute, "A", minute, minute), (minute + 1, "B", minute, minute + 45)
        )
        job.handle(ticks_df.mapInArrow(count_rows, ticks_df.schema), batch_id)
    assert rows_read.value == 6
    assert collect_column(job.result(), "close") == [0, 60, 120]


def test_duplicates_are_dropped_and_invalid_ticks_only_advance_watermark(
    spark, tmp_path
):
    job = ClosedBarSignals(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))
    deliver(job, make_ticks_df(spark))
    deliver(
        job,
        make_ticks_df(spark, *[(1, "A", 5, 5), (2, None, 6, 6), (3, "", -60, 6)] * 2),
    )
    deliver(
        job,
        make_ticks_df(spark, *[(2, None, 6, 6), (3, "", -60, 6), (4, "A", 7, 7)] * 2),
    )
    assert job.result().isEmpty()

    # These invalid ticks are synthetic test data.
    invalid_ticks = [
        (5, "A", None, 1.0),
        (6, "A", minute_time(8), None),
        (7, "A", minute_time(8), float("nan")),
    ]
    deliver(
        job,
        frame(
            spark,
            [(*tick, 1, minute_time(41)) for tick in invalid_ticks],
            schemas.TICKS_SCHEMA,
        ),
    )
    assert_same_rows(
        job.result().collect(),
        [
            ("A", slot_time(0), 4.0, 2, 4.0, "HOLD"),
            (None, slot_time(0), 2.0, 1, 2.0, "HOLD"),
        ],
    )
    assert collect_column(job.tables.read(job.LATE_TRADES), "seq", ["seq"]) == [3]


def test_late_trades_match_delay_metrics_and_redelivery_is_idempotent(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    three_weeks_in_minutes = 3 * 7 * 24 * 60
    jobs = [
        job_class(spark, input_dir, str(tmp_path / job_class.__name__))
        for job_class in (ClosedBarSignals, FeedDelays, LiveBars)
    ]
    signals_job, delays_job, bars_job = jobs

    def deliver_to_all(*trades):
        make_ticks_df(spark, *trades).write.mode("append").parquet(input_dir)
        for job in jobs:
            job.catch_up()
        return [job.tables.current().folders for job in jobs]

    first_batch = [
        (1, "A", 5, 5),
        (2, "A", 6, 45),
        (2, "A", 6, 45),
        (3, "A", three_weeks_in_minutes, three_weeks_in_minutes),
    ]
    assert deliver_to_all(*first_batch) == deliver_to_all(*first_batch[:3])
    deliver_to_all((4, "A", 7, 50))

    assert collect_column(
        signals_job.tables.read(signals_job.LATE_TRADES), "seq", ["seq"]
    ) == [2, 4]
    assert signals_job.tables.current().notes["behind_clock"] == 4
    assert delays_job.result().agg(
        F.sum("trade_count"), F.sum("late_count")
    ).first() == (4, 2)
    assert bars_job.result().orderBy("datetime").first() == (
        "A",
        slot_time(0),
        1.0,
        4.0,
        1.0,
        4.0,
        3,
        3,
    )


def test_feed_silence_is_appended_even_if_ticker_never_resumes(spark, tmp_path):
    day = slot_time(0).date()
    sessions_df = frame(
        spark, [(day, minute_time(0), minute_time(120))], schemas.MARKET_SESSIONS_SCHEMA
    )
    job = FeedSilences(
        spark, str(tmp_path / "inbox"), str(tmp_path / "output"), sessions_df
    )
    deliver(
        job,
        make_ticks_df(
            spark, (1, "GONE", 0, 10), (2, "BACK", 0, 39), (3, "BACK", 0, 69)
        ),
    )
    assert job.result().isEmpty()

    deliver(job, make_ticks_df(spark, (4, "BACK", 0, 100), (5, "OTHER", 0, 120)))
    assert_same_rows(
        job.result().collect(),
        [
            ("GONE", minute_time(10), minute_time(120), day, False),
            ("BACK", minute_time(69), minute_time(100), day, True),
        ],
    )
