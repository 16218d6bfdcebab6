"""DuckDB reference queries for :mod:`crossline.plans.jobs`."""

from crossline.plans.shared_sql import (
    BARS,
    LABELLED_RUNS,
    LATEST_FILE_BARS,
    LATEST_UPDATES,
    WATCHLIST_MEMBERS,
    LATEST_RUN_BARS,
    RUN_BARS,
    STORED_BARS,
    TRADE_BARS,
    OHLCV_COLUMNS,
    label_signals_sql,
    market_time_sql,
)

_RUN_TS = market_time_sql("run_at")
_SIGNAL = f"ticker, datetime, {OHLCV_COLUMNS}, mms, shown AS status"

ANALYSIS_JOB = f"""
    SELECT strftime({_RUN_TS}, 'analise_%Y-%m-%d_%H-%M-%S.csv') AS file_name, {_SIGNAL}
    FROM {LABELLED_RUNS}"""

COMPACT_ALERTS_JOB = f"""
    SELECT strftime({_RUN_TS}, 'alerts_%Y-%m-%d_%H-%M-%S.csv') AS file_name, ticker,
           strftime(datetime, '%Y-%m-%dT%H:%M:%S') AS datetime, status, close, mms, 20 AS periodo_mms
    FROM {label_signals_sql(RUN_BARS, "run_at, ticker", "datetime, bar_no", min_periods=20)} WHERE is_last"""

RUN_HISTORY = f"SELECT {_SIGNAL}, {_RUN_TS} AS run_ts FROM {LABELLED_RUNS}"

CONSOLIDATED_HISTORY = (
    f"SELECT {_SIGNAL}, {_RUN_TS} AS run_ts FROM {label_signals_sql(LATEST_RUN_BARS)}"
)

DASHBOARD_REFRESH = f"""
    SELECT ticker, run_count, count(*) AS bar_count, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
           max(datetime) FILTER (status <> 'HOLD') AS last_alert_at,
           arg_max(status, datetime) FILTER (status <> 'HOLD') AS last_alert
    FROM {label_signals_sql(LATEST_RUN_BARS)}
    JOIN (SELECT ticker, count(DISTINCT run_at) AS run_count FROM {RUN_BARS} GROUP BY 1) USING (ticker)
    GROUP BY ticker, run_count"""

CSV_ANALYSIS_JOB = f"SELECT {_SIGNAL} FROM {label_signals_sql(LATEST_FILE_BARS)}"

TICK_ANALYSIS_JOB = f"SELECT {_SIGNAL} FROM {label_signals_sql(TRADE_BARS)}"

_LOOKBACK_COUNTS = """count(*) OVER w AS bar_count,
    count(*) FILTER (shown IN ('BUY', 'SELL')) OVER w AS alert_count"""

_WATCHLIST_LOOKBACK_BARS = f"""(
    SELECT * FROM {WATCHLIST_MEMBERS} JOIN {BARS} USING (ticker)
    WHERE periodo_mms >= 1
      AND epoch_us((SELECT max(datetime) FROM bars)) - epoch_us(datetime)
          < lookback_days::HUGEINT * 86400000000)"""

WATCHLIST_JOB = f"""
    SELECT watchlist_id, ticker, datetime, shown AS status, close, mms, periodo_mms, {_LOOKBACK_COUNTS}
    FROM {label_signals_sql(_WATCHLIST_LOOKBACK_BARS, "watchlist_id, ticker", "datetime, bar_id", "periodo_mms")}
    WINDOW w AS (PARTITION BY watchlist_id, ticker) QUALIFY is_last"""

_RUN_LOOKBACK_BARS = f"""(
    SELECT * FROM job_runs JOIN {BARS}
    ON datetime > run_at - INTERVAL 120 HOUR AND datetime <= run_at)"""

STATUS_BACKFILL = f"""
    SELECT run_at, ticker, datetime, close, mms, shown AS status, {_LOOKBACK_COUNTS}
    FROM {label_signals_sql(_RUN_LOOKBACK_BARS, "run_at, ticker", "datetime, bar_id")}
    WINDOW w AS (PARTITION BY run_at, ticker) QUALIFY is_last"""

BARS_UPSERT = f"""
    SELECT ticker, datetime, {OHLCV_COLUMNS},
           CASE WHEN count(*) OVER w = 2 THEN 'replaced' WHEN is_update THEN 'inserted'
                ELSE 'kept' END AS merge_action
    FROM (SELECT *, false AS is_update FROM {STORED_BARS}
          UNION ALL BY NAME SELECT *, true AS is_update FROM {LATEST_UPDATES})
    WINDOW w AS (PARTITION BY ticker, datetime) QUALIFY is_update = max(is_update) OVER w"""

SIGNALS_INCREMENTAL = f"""
    SELECT ticker, datetime, a.close, a.mms, a.shown AS status, b.mms AS old_mms, b.shown AS old_status
    FROM {label_signals_sql(f"({BARS_UPSERT})")} a LEFT JOIN {label_signals_sql(STORED_BARS)} b USING (ticker, datetime)
    WHERE b.u IS NULL OR a.u <> b.u OR a.s * b.n <> b.s * a.n OR a.shown <> b.shown"""

BAR_REVISIONS = f"""
    SELECT ticker, datetime, (row_number() OVER w)::INT AS version_no, {OHLCV_COLUMNS},
           run_at AS valid_from, lead(run_at) OVER w AS valid_to
    FROM (
        SELECT * FROM (SELECT * FROM {RUN_BARS}
                       QUALIFY bar_no = max(bar_no) OVER (PARTITION BY run_at, ticker, datetime))
        QUALIFY row({OHLCV_COLUMNS}) IS DISTINCT FROM
                lag(row({OHLCV_COLUMNS})) OVER (PARTITION BY ticker, datetime ORDER BY run_at))
    WINDOW w AS (PARTITION BY ticker, datetime ORDER BY run_at)"""

_REPAIRED_BARS = f"""(
    SELECT * FROM (
        SELECT ticker, datetime, close, 'bars' AS origin, 1 AS choice FROM {STORED_BARS}
        UNION ALL SELECT ticker, datetime, close, 'bar_files', 2 FROM {LATEST_FILE_BARS}
        UNION ALL SELECT ticker, datetime, close, 'ticks', 3 FROM {TRADE_BARS})
    WHERE origin = 'bars' OR ticker IN (SELECT ticker FROM {STORED_BARS}) AND datetime IN (
        SELECT unnest(range(opens_at, closes_at, INTERVAL 30 MINUTE)) FROM market_sessions)
    QUALIFY choice = min(choice) OVER (PARTITION BY ticker, datetime))"""

ARCHIVE_REPAIR_JOB = f"SELECT ticker, datetime, close, origin, mms, shown AS status FROM {label_signals_sql(_REPAIRED_BARS)}"
