"""DuckDB reference queries for the final results of :mod:`crossline.plans.streams`."""

from crossline.plans.ingest_sql import OHLCV_BARS
from crossline.plans.jobs_sql import ANALYSIS_JOB
from crossline.plans.shared_sql import (
    LABELLED_RUNS,
    LATEST_UPDATES,
    WATCHLIST_MEMBERS,
    LATEST_RUN_BARS,
    TRADES,
    USABLE_BAR_PREDICATE,
    OHLCV_COLUMNS,
    label_signals_sql,
)

STREAM_REFRESH = ANALYSIS_JOB

STREAM_HISTORY_UPSERT = f"""
    SELECT ticker, datetime, {OHLCV_COLUMNS}, first_run_at, run_at AS last_run_at FROM {LATEST_RUN_BARS}"""

STREAM_NEW_ALERTS = f"""
    SELECT ticker, datetime, status, run_at, close, mms
    FROM {LABELLED_RUNS} WHERE status <> 'HOLD' AND pos > 20
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime, status ORDER BY run_at, pos) = 1"""

_ACCEPTED_UPDATES = f"""(
    SELECT * FROM bar_updates WHERE {USABLE_BAR_PREDICATE}
    QUALIFY coalesce(datetime > max(datetime) OVER (
        PARTITION BY ticker ORDER BY received_at, update_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""

STREAM_SIGNALS = f"SELECT ticker, datetime, update_id, close, mms, status FROM {label_signals_sql(_ACCEPTED_UPDATES)}"

STREAM_REVISED_SIGNALS = f"""
    SELECT ticker, datetime, update_id, close, mms, status FROM {label_signals_sql(LATEST_UPDATES)}"""

_NUMBERED_UPDATES = f"""(
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY received_at, update_id) AS turn
    FROM bar_updates WHERE {USABLE_BAR_PREDICATE})"""

_SERIES_AFTER_EACH_UPDATE = f"""(
    SELECT ticker, latest.turn, known.datetime, arg_max(known.close, known.turn) AS close
    FROM {_NUMBERED_UPDATES} latest JOIN {_NUMBERED_UPDATES} known USING (ticker)
    WHERE known.turn <= latest.turn GROUP BY ALL)"""

STREAM_ALERT_CORRECTIONS = f"""
    WITH after AS (
        SELECT ticker, turn, datetime, status FROM {label_signals_sql(_SERIES_AFTER_EACH_UPDATE, "ticker, turn")}
        WHERE status <> 'HOLD'),
    before AS (SELECT ticker, turn + 1 AS turn, datetime, status FROM after),
    changes AS (
        SELECT *, 'raised' AS action FROM (FROM after EXCEPT FROM before)
        UNION ALL SELECT *, 'withdrawn' FROM (FROM before EXCEPT FROM after))
    SELECT update_id, received_at, ticker, changes.datetime, status, action
    FROM changes JOIN {_NUMBERED_UPDATES} USING (ticker, turn)"""

STREAM_STATUS_BOARD = f"""
    SELECT ticker, max(datetime) AS datetime, arg_max(close, pos) AS close, arg_max(mms, pos) AS mms,
           arg_max(shown, pos) AS status,
           max(datetime) FILTER (shown IN ('BUY', 'SELL')) AS last_alert_at,
           count(*) AS bar_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
    FROM {label_signals_sql(_ACCEPTED_UPDATES)} GROUP BY ticker"""

_ACCEPTED_UPDATES_PER_WATCHLIST = f"(SELECT * FROM {_ACCEPTED_UPDATES} JOIN {WATCHLIST_MEMBERS} USING (ticker) WHERE periodo_mms >= 1)"

STREAM_WATCHLIST_ALERTS = f"""
    SELECT watchlist_id, ticker, datetime, status, close, mms, periodo_mms
    FROM {label_signals_sql(_ACCEPTED_UPDATES_PER_WATCHLIST, "watchlist_id, ticker", period="periodo_mms")}
    WHERE status <> 'HOLD'"""

STREAM_OHLCV_BARS = OHLCV_BARS

_CLOSED_BARS = f"""(
    SELECT ticker, bar_start AS datetime, last(price ORDER BY ts, seq) AS close, count(*) AS trade_count
    FROM {TRADES} WHERE received_at <= bar_start + INTERVAL 40 MINUTE GROUP BY ticker, bar_start)"""

STREAM_TICK_SIGNALS = f"""
    SELECT ticker, datetime, close, trade_count, mms, status FROM {label_signals_sql(_CLOSED_BARS)}"""

STREAM_FEED_SILENCES = """
    SELECT ticker, received_at AS silent_from,
           coalesce(lead(received_at) OVER w, closes_at) AS silent_to, session_date,
           lead(received_at) OVER w IS NOT NULL AS resumed
    FROM (SELECT DISTINCT ticker, received_at, session_date, closes_at
          FROM ticks JOIN market_sessions ON received_at >= opens_at AND received_at < closes_at)
    WINDOW w AS (PARTITION BY ticker, session_date ORDER BY received_at)
    QUALIFY silent_to > silent_from + INTERVAL 30 MINUTE"""

STREAM_FEED_DELAYS = f"""
    SELECT time_bucket(INTERVAL 30 MINUTE, received_at) AS arrived_from, count(*) AS trade_count,
           count(*) FILTER (received_at > time_bucket(INTERVAL 30 MINUTE, ts) + INTERVAL 40 MINUTE)
               AS late_count,
           avg(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS mean_delay_seconds,
           max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
    FROM {TRADES} GROUP BY arrived_from"""
