"""DuckDB reference queries for :mod:`crossline.plans.quality`."""

from crossline.plans.shared_sql import (
    BARS,
    LABELLED_RUNS,
    LATEST_FILE_BARS,
    PAYLOADS,
    RUN_BARS,
    STORED_BARS,
    market_time_sql,
    units,
)

RUN_LEDGER = f"""
    SELECT run_at, {market_time_sql("run_at")} AS run_ts, coalesce(requests, 0) AS request_count,
           coalesce(tickers, 0) AS ticker_count, ticker_count - coalesce(served, 0) AS skipped_count,
           coalesce(bar_count, 0) AS row_count, newest_bar,
           CASE WHEN requests IS NULL THEN 'no_requests' WHEN bar_count IS NULL THEN 'empty'
                ELSE 'ok' END AS outcome
    FROM (SELECT run_at FROM job_runs UNION SELECT run_at FROM quote_payloads)
    LEFT JOIN (SELECT run_at, count(*) AS requests, count(DISTINCT ticker) AS tickers
               FROM quote_payloads GROUP BY run_at) USING (run_at)
    LEFT JOIN (SELECT run_at, count(*) AS bar_count, count(DISTINCT ticker) AS served,
                      max(datetime) AS newest_bar
               FROM {RUN_BARS} GROUP BY run_at) USING (run_at)"""

RUN_ERROR_METRICS = f"""
    SELECT run_at, count(*) FILTER (shown = 'BUY') AS buy_count,
           count(*) FILTER (shown = 'SELL') AS sell_count,
           count(*) FILTER (shown = 'HOLD') AS hold_count,
           count(*) FILTER (shown = 'NEUTRO') AS neutro_count,
           avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
    FROM {LABELLED_RUNS} GROUP BY run_at"""

SIGNAL_REPAINTS = f"""
    SELECT ticker, datetime, count(*) FILTER (status = 'BUY') AS buy_runs,
           count(*) FILTER (status = 'SELL') AS sell_runs,
           count(*) FILTER (status = 'HOLD') AS hold_runs,
           arg_min(status, run_at) AS first_status, arg_max(status, run_at) AS last_status
    FROM (SELECT * FROM {LABELLED_RUNS}
          QUALIFY pos = max(pos) OVER (PARTITION BY run_at, ticker, datetime))
    GROUP BY ticker, datetime HAVING count(DISTINCT status) > 1"""

ALERT_DELAYS = f"""
    SELECT ticker, datetime, status, run_at,
           date_diff('second', datetime + INTERVAL 30 MINUTE, run_at) AS delay_seconds, pos <= 20 AS warm_up,
           datetime + INTERVAL 30 MINUTE < watched_from AS backlog
    FROM {LABELLED_RUNS}
    JOIN (SELECT ticker, min(run_at) AS watched_from FROM quote_payloads GROUP BY ticker) USING (ticker)
    WHERE status <> 'HOLD'
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime, status ORDER BY run_at, pos) = 1"""

FETCH_OUTAGES = f"""
    SELECT ticker, min(run_at) AS first_run_at, max(run_at) AS last_run_at, count(*) AS run_count,
           count(*) FILTER (error = 'HTTP 429') AS rate_limited_count, recovered_at
    FROM (SELECT *, min(run_at) FILTER (reason IS NULL) OVER (
                        PARTITION BY ticker ORDER BY run_at DESC) AS recovered_at
          FROM {PAYLOADS} WHERE NOT superseded)
    WHERE reason IS NOT NULL GROUP BY ticker, recovered_at"""

MISSING_BARS = f"""
    WITH slots AS (
        SELECT unnest(range(opens_at, closes_at, INTERVAL 30 MINUTE)) AS slot FROM market_sessions),
    filled AS (
        SELECT ticker, datetime, lead(datetime) OVER (PARTITION BY ticker ORDER BY datetime) AS next
        FROM {BARS} WHERE datetime IN (SELECT slot FROM slots))
    SELECT ticker, min(slot) AS first_missing, max(slot) AS last_missing, count(*) AS missing_count
    FROM filled JOIN slots ON slot > datetime AND slot < next GROUP BY ticker, datetime"""

REFETCH_PLAN = f"""
    WITH RECURSIVE missing AS (
        SELECT ticker, session_date FROM ({MISSING_BARS})
        JOIN (SELECT session_date, unnest(range(opens_at, closes_at, INTERVAL 30 MINUTE)) AS slot
              FROM market_sessions) ON slot BETWEEN first_missing AND last_missing),
    requests AS (
        SELECT ticker, 1 AS request_no, min(session_date) AS first_day FROM missing GROUP BY ticker
        UNION ALL
        SELECT ticker, request_no + 1, min(session_date) FROM requests JOIN missing USING (ticker)
        WHERE session_date > first_day + 4 GROUP BY ticker, request_no)
    SELECT ticker, request_no, first_day, max(session_date) AS last_day, count(*) AS missing_count
    FROM requests JOIN missing USING (ticker)
    WHERE session_date BETWEEN first_day AND first_day + 4 GROUP BY ALL"""

PROVIDER_RECONCILIATION = f"""
    SELECT ticker, datetime, a.close AS archive_close, f.close AS file_close,
           CASE WHEN f.close IS NULL THEN 'only_archive' WHEN a.close IS NULL THEN 'only_file'
                WHEN abs({units("a.close")} - {units("f.close")}) > 5000 THEN 'differs' END AS finding
    FROM {STORED_BARS} a FULL JOIN {LATEST_FILE_BARS} f USING (ticker, datetime)
    WHERE finding IS NOT NULL AND ticker IN (SELECT ticker FROM bar_files)"""
