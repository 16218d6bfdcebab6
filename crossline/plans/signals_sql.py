"""DuckDB reference queries for :mod:`crossline.plans.signals`."""

from crossline.plans.shared_sql import (
    ALERTS,
    BARS,
    LABELLED_BARS,
    STORED_BARS,
    TRADES,
    OHLCV_COLUMNS,
    crossover_status_sql,
    label_signals_sql,
)

CROSSOVER_SIGNALS = f"""
    SELECT bar_id, ticker, datetime, {OHLCV_COLUMNS}, mms, shown AS status FROM {LABELLED_BARS}"""

TREND_SERIES = f"SELECT bar_id, ticker, datetime, close, mms FROM {LABELLED_BARS}"

FULL_WINDOW_SIGNALS = f"""
    SELECT bar_id, ticker, datetime, close, mms, status
    FROM {label_signals_sql(BARS, order="datetime, bar_id", min_periods=20)}"""

CROSSOVER_EVENTS = f"""
    SELECT bar_id, ticker, datetime, status, close, mms, lag(datetime) OVER w AS prev_datetime,
           lag(close) OVER w AS prev_close, lag(mms) OVER w AS prev_mms
    FROM {LABELLED_BARS} WINDOW w AS (PARTITION BY ticker ORDER BY pos) QUALIFY status <> 'HOLD'"""

_LAST_FIVE_DAYS = f"""(
    SELECT * FROM {BARS} WHERE datetime > (SELECT max(datetime) FROM bars) - INTERVAL 120 HOUR)"""

LOOKBACK_SIGNALS = f"""
    SELECT bar_id, ticker, datetime, {OHLCV_COLUMNS}, mms, shown AS status
    FROM {label_signals_sql(_LAST_FIVE_DAYS, order="datetime, bar_id")}"""

TICK_SIGNALS = f"""
    SELECT seq, ticker, ts, price, mms, shown AS status
    FROM {label_signals_sql(TRADES, order="ts, seq", price="price")}"""

_RESAMPLED_BARS = f"""(
    SELECT ticker, interval_minutes, start AS datetime,
           arg_min(open, bar_time) FILTER (isfinite(open)) AS open,
           max(high) FILTER (isfinite(high)) AS high, min(low) FILTER (isfinite(low)) AS low,
           arg_max(close, bar_time) AS close, sum(volume)::BIGINT AS volume
    FROM (SELECT *, datetime AS bar_time, time_bucket(to_minutes(interval_minutes), datetime) AS start
          FROM (SELECT *, unnest([60, 120, 1440]) AS interval_minutes FROM {STORED_BARS}))
    GROUP BY ticker, interval_minutes, start)"""

MULTI_INTERVAL_SIGNALS = f"""
    SELECT ticker, interval_minutes, datetime, {OHLCV_COLUMNS}, mms, shown AS status
    FROM {label_signals_sql(_RESAMPLED_BARS, "ticker, interval_minutes")}"""

DUAL_AVERAGE_CROSSOVERS = f"""
    SELECT * FROM (
        SELECT bar_id, ticker, datetime,
               {crossover_status_sql("gap", "lag(gap) OVER (PARTITION BY ticker ORDER BY pos)")} AS status,
               close, fast_mms, mms
        FROM (SELECT slow.*, fast.mms AS fast_mms, fast.s * slow.n - slow.s * fast.n AS gap
              FROM {LABELLED_BARS} slow
              JOIN {label_signals_sql(BARS, order="datetime, bar_id", period=5)} fast USING (bar_id)))
    WHERE status <> 'HOLD'"""

EMA_SIGNALS = f"""
    WITH RECURSIVE ordered AS MATERIALIZED {LABELLED_BARS},
    averaged AS (
        SELECT ticker, pos, u / 1e6 AS ema FROM ordered WHERE pos = 1
        UNION ALL
        SELECT o.ticker, o.pos, a.ema + (o.u / 1e6 - a.ema) * 2 / 21
        FROM averaged a JOIN ordered o ON o.ticker = a.ticker AND o.pos = a.pos + 1)
    SELECT bar_id, ticker, datetime, close, ema,
           {crossover_status_sql("side", "lag(side) OVER (PARTITION BY ticker ORDER BY pos)")} AS status
    FROM (SELECT *, if(abs(u / 1e6 - ema) > 0.0000005, sign(u / 1e6 - ema), 0) AS side
          FROM ordered JOIN averaged USING (ticker, pos))"""

ALERT_COOLDOWN = f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY pos) AS k FROM {ALERTS}),
    walk AS (
        SELECT ticker, k, bar_id AS sent_id, datetime AS sent_at FROM numbered WHERE k = 1
        UNION ALL
        SELECT a.ticker, a.k, if(a.datetime >= sent_at + INTERVAL 2 HOUR, a.bar_id, sent_id),
               if(a.datetime >= sent_at + INTERVAL 2 HOUR, a.datetime, sent_at)
        FROM walk JOIN numbered a ON a.ticker = walk.ticker AND a.k = walk.k + 1)
    SELECT bar_id, ticker, datetime, status, close, suppressed_count
    FROM numbered
    JOIN (SELECT sent_id AS bar_id, count(*) - 1 AS suppressed_count FROM walk GROUP BY sent_id)
    USING (bar_id)"""
