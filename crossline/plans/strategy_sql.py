"""DuckDB reference queries for :mod:`crossline.plans.strategy`."""

from crossline.plans.shared_sql import (
    ALERTS,
    BARS,
    LABELLED_BARS,
    TRADES,
    crossover_status_sql,
    label_signals_sql,
    units,
)


def _signals_by_period_sql(periods: list[int]) -> str:
    bars_by_period = f"(SELECT *, unnest({periods}) AS periodo_mms FROM {BARS})"
    return label_signals_sql(
        bars_by_period, "ticker, periodo_mms", "datetime, bar_id", "periodo_mms"
    )


def _gains_by_period_sql(periods: list[int]) -> str:
    return f"""(
        SELECT *, if(held, u - previous_u, 0) AS gain
        FROM (
            SELECT *, lag(u) OVER w AS previous_u,
                   coalesce(last_value(nullif(status, 'HOLD') IGNORE NULLS) OVER (
                       w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'BUY', false) AS held
            FROM {_signals_by_period_sql(periods)} WINDOW w AS (PARTITION BY ticker, periodo_mms ORDER BY pos)))"""


_HORIZON_PAIRS = f"""(
    SELECT a.*, b.u AS later_u
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM {LABELLED_BARS}) a
    JOIN {LABELLED_BARS} b ON a.ticker = b.ticker AND b.pos = a.pos + a.horizon)"""

PERIOD_SWEEP = f"""
    SELECT ticker, periodo_mms, count(*) AS bar_count, count(*) FILTER (status = 'BUY') AS buy_count,
           count(*) FILTER (status = 'SELL') AS sell_count,
           avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
    FROM {_signals_by_period_sql([5, 10, 20, 50, 200])} GROUP BY ticker, periodo_mms"""

FORECAST_ERRORS = f"""
    SELECT ticker, horizon, count(*) AS pair_count,
           avg(abs(by_mms)) AS mms_mae, sqrt(avg(by_mms * by_mms)) AS mms_rmse,
           avg(abs(by_close)) AS naive_mae, sqrt(avg(by_close * by_close)) AS naive_rmse
    FROM (SELECT *, later_u / 1e6 - mms AS by_mms, (later_u - u) / 1e6 AS by_close FROM {_HORIZON_PAIRS})
    GROUP BY ticker, horizon"""

REVERSION_FIT = f"""
    SELECT ticker, count(y) AS pair_count,
           if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
           if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
           if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r2
    FROM (SELECT ticker, if(is_last, NULL, e) AS x,
                 (lead(u) OVER (PARTITION BY ticker ORDER BY pos) - u) / 1e6 AS y
          FROM {LABELLED_BARS})
    GROUP BY ticker"""

TREND_SPELLS = f"""
    SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY min(pos)))::INT AS spell_no,
           ['below', 'equal', 'above'][sign(d) + 2] AS side, min(datetime) AS started_at,
           max(datetime) AS ended_at, count(*) AS bar_count, max(abs(e)) AS max_gap
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY ticker, sign(d) ORDER BY pos) AS island
          FROM {LABELLED_BARS})
    GROUP BY ticker, sign(d), island"""

SIGNAL_OUTCOMES = f"""
    SELECT ticker, status, horizon, count(*) AS alert_count,
           count(*) FILTER (if(status = 'BUY', later_u > u, later_u < u)) AS hit_count,
           avg(later_u / u) AS mean_ratio
    FROM {_HORIZON_PAIRS} WHERE status <> 'HOLD' AND u > 0 GROUP BY ticker, status, horizon"""

SIGNAL_ROUND_TRIPS = f"""
    SELECT b.ticker, (row_number() OVER (PARTITION BY b.ticker ORDER BY b.pos))::INT AS trip_no,
           b.datetime AS entry_at, b.u / 1e6 AS entry_close, x.datetime AS exit_at,
           x.u / 1e6 AS exit_close, x.pos - b.pos AS bars_held, (x.u - b.u) / 1e6 AS gain
    FROM (SELECT * FROM {_gains_by_period_sql([20])} WHERE status = 'BUY' AND NOT held) b
    ASOF LEFT JOIN (SELECT * FROM {ALERTS} WHERE status = 'SELL') x
        ON b.ticker = x.ticker AND b.pos < x.pos"""

SIGNAL_PERFORMANCE = f"""
    SELECT ticker, count(*) AS bar_count, count(*) FILTER (held) AS held_count,
           sum(gain) / 1e6 AS signal_gain, max(greatest(peak, 0) - equity) / 1e6 AS max_drawdown,
           (arg_max(u, pos) - arg_min(u, pos)) / 1e6 AS hold_gain
    FROM (SELECT *, max(equity) OVER (PARTITION BY ticker ORDER BY pos) AS peak
          FROM (SELECT *, sum(gain) OVER (PARTITION BY ticker ORDER BY pos) AS equity
                FROM {_gains_by_period_sql([20])}))
    GROUP BY ticker"""

WALK_FORWARD_PERIOD = f"""
    SELECT ticker, week_start, periodo_mms, train / 1e6 AS train_gain, test / 1e6 AS test_gain,
           max(test) FILTER (periodo_mms = 20) OVER w / 1e6 AS default_gain
    FROM (SELECT *, lag(test) OVER (PARTITION BY ticker, periodo_mms ORDER BY week_start) AS train
          FROM (SELECT ticker, periodo_mms, date_trunc('week', datetime)::DATE AS week_start,
                       sum(gain) AS test
                FROM {_gains_by_period_sql([5, 10, 20, 50])} GROUP BY ALL))
    WHERE train IS NOT NULL
    WINDOW w AS (PARTITION BY ticker, week_start)
    QUALIFY row_number() OVER (w ORDER BY train DESC, periodo_mms) = 1"""

ALERT_FIRST_TRADE = f"""
    SELECT bar_id, a.ticker, datetime, status, close, seq, ts, price,
           if(status = 'BUY', 1, -1) * ({units("price")} - u) / 1e6 AS slippage
    FROM {ALERTS} a LEFT JOIN {TRADES} t ON a.ticker = t.ticker
        AND ts >= datetime + INTERVAL 30 MINUTE AND ts < datetime + INTERVAL 1470 MINUTE
    QUALIFY row_number() OVER (PARTITION BY bar_id ORDER BY ts, seq) = 1"""

INTRABAR_CROSSES = f"""
    WITH bases AS (
        SELECT ticker, datetime + INTERVAL 30 MINUTE AS known, d,
               sum(u) OVER f AS closes, count(*) OVER f + 1 AS terms
        FROM {LABELLED_BARS}
        WINDOW f AS (PARTITION BY ticker ORDER BY pos ROWS BETWEEN 18 PRECEDING AND CURRENT ROW)
        QUALIFY pos = max(pos) OVER (PARTITION BY ticker, datetime))
    SELECT * FROM (
        SELECT t.ticker, bar_start, {crossover_status_sql("u * terms - (closes + u)", "d")} AS status,
               seq, ts, price, (closes + u) / (terms * 1e6) AS trial_mms
        FROM (SELECT *, {units("price")} AS u FROM {TRADES}) t
        ASOF JOIN bases ON t.ticker = bases.ticker AND ts >= known)
    WHERE status <> 'HOLD'
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_start, status ORDER BY ts, seq) = 1"""
