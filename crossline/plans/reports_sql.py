"""DuckDB reference queries for :mod:`crossline.plans.reports`, excluding approximate results."""

from crossline.plans.shared_sql import ALERTS, BARS, LABELLED_BARS, WATCHLIST_MEMBERS

_ALERT_COLUMNS = "bar_id, datetime, status, close, mms"
_NEWEST_FIRST = "datetime DESC, ticker, bar_id DESC"

LATEST_STATUS = f"""
    SELECT ticker, bar_id, datetime, shown AS status, close, mms, 20 AS periodo_mms
    FROM {LABELLED_BARS} WHERE is_last"""

RECENT_ALERTS = f"""
    SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY pos DESC))::INT AS recency, {_ALERT_COLUMNS}
    FROM {ALERTS} QUALIFY recency <= 5"""

RECENT_ALERTS_OVERALL = f"""
    SELECT (row_number() OVER (ORDER BY {_NEWEST_FIRST}))::INT AS recency, ticker, {_ALERT_COLUMNS}
    FROM {ALERTS} QUALIFY recency <= 5"""

WATCHLIST_DIGEST = f"""
    SELECT watchlist_id,
           (row_number() OVER (PARTITION BY watchlist_id ORDER BY {_NEWEST_FIRST}))::INT AS recency,
           ticker, {_ALERT_COLUMNS}
    FROM {ALERTS} JOIN {WATCHLIST_MEMBERS} USING (ticker) QUALIFY recency <= 5"""

ERROR_METRICS = f"""
    SELECT scope, if(scope = 'all', '', ticker) AS ticker, count(*) AS bar_count,
           avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
    FROM (SELECT *, unnest(['ticker', 'all']) AS scope FROM {LABELLED_BARS}) GROUP BY 1, 2"""

TREND_CHART_POINTS = f"""
    SELECT bar_id, ticker, datetime, close, mms, status FROM {LABELLED_BARS}
    WINDOW w AS (PARTITION BY ticker, datetime::DATE)
    QUALIFY status <> 'HOLD' OR pos = min(pos) OVER w OR pos = max(pos) OVER w
        OR row_number() OVER (w ORDER BY u, pos) = 1 OR row_number() OVER (w ORDER BY -u, pos) = 1"""

MARKET_BREADTH = f"""
    SELECT datetime, count(*) AS ticker_count, count(*) FILTER (d > 0) AS above_count,
           count(*) FILTER (d < 0) AS below_count, count(*) FILTER (d = 0) AS equal_count,
           count(*) FILTER (status = 'BUY') AS buy_count,
           count(*) FILTER (status = 'SELL') AS sell_count
    FROM (SELECT * FROM {LABELLED_BARS} QUALIFY pos = max(pos) OVER (PARTITION BY ticker, datetime))
    GROUP BY datetime"""

TOP_DEVIATIONS = f"""
    SELECT bar_date,
           (row_number() OVER (PARTITION BY bar_date ORDER BY abs(d / s) DESC, ticker))::INT AS place,
           ticker, close, mms, d / s AS deviation
    FROM (SELECT *, datetime::DATE AS bar_date FROM {LABELLED_BARS}
          QUALIFY pos = max(pos) OVER (PARTITION BY ticker, datetime::DATE))
    WHERE u > 0 AND s > 0 QUALIFY place <= 10"""

CO_SIGNAL_PAIRS = f"""
    WITH sets AS (SELECT ticker, list(DISTINCT datetime || status) AS items FROM {ALERTS} GROUP BY 1),
    watched AS (
        SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS watchlist_count
        FROM {WATCHLIST_MEMBERS} a JOIN {WATCHLIST_MEMBERS} b ON a.watchlist_id = b.watchlist_id AND a.ticker < b.ticker
        GROUP BY 1, 2)
    SELECT ticker_a, ticker_b, len(list_intersect(a.items, b.items)) AS shared_count,
           shared_count / len(list_distinct(a.items || b.items)) AS overlap, watchlist_count
    FROM watched JOIN sets a ON a.ticker = ticker_a JOIN sets b ON b.ticker = ticker_b
    WHERE shared_count >= 5 AND overlap >= 0.25"""

CO_SIGNAL_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
        FROM ({CO_SIGNAL_PAIRS})),
    reach AS (
        SELECT DISTINCT ticker, ticker AS other FROM {BARS}
        UNION SELECT ticker, there FROM reach JOIN links ON here = other)
    SELECT ticker, min(other) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker"""
