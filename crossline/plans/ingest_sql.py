"""DuckDB reference queries for :mod:`crossline.plans.ingest`."""

from crossline.plans.shared_sql import (
    BARS,
    FILE_BARS,
    WATCHLIST_MEMBERS,
    PAYLOAD_BARS,
    PAYLOADS,
    TRADE_BARS,
    OHLCV_COLUMNS,
)

QUOTE_SOURCE = """
    SELECT run_at, ticker, if(errors[1] IS NULL, 1, 2) AS attempts,
           if(errors[final] IS NULL, bodies[final], NULL) AS body, errors[final] AS error
    FROM (
        SELECT *, if(errors[1] IS NULL, 1, least(2, len(errors))) AS final
        FROM (SELECT run_at, ticker, list(error ORDER BY request_id) AS errors,
                     list(body ORDER BY request_id) AS bodies
              FROM quote_payloads GROUP BY run_at, ticker))"""

PARSE_QUOTES = f"SELECT request_id, bar_no, run_at, ticker, datetime, {OHLCV_COLUMNS} FROM {PAYLOAD_BARS}"

REJECTED_PAYLOADS = f"""
    SELECT request_id, run_at, ticker, error, reason, superseded
    FROM {PAYLOADS} WHERE reason IS NOT NULL"""

BAR_VALIDATION = f"""
    SELECT bar_id, reason, ticker, datetime, dropped
    FROM (
        SELECT *, true AS dropped, unnest([
            if(datetime IS NULL, 'missing_time', NULL),
            if(close IS NULL OR isnan(close), 'missing_close', NULL),
            if(isinf(close), 'infinite_close', NULL)]) AS reason
        FROM bars
        UNION ALL BY NAME
        SELECT *, false AS dropped, unnest([
            if(bar_id > first_id, 'repeated_time', NULL),
            if(close <= 0, 'nonpositive_close', NULL),
            if((isfinite(high) AND close - high > 0.001) OR (isfinite(low) AND low - close > 0.001),
               'outside_range', NULL),
            if(volume < 0, 'negative_volume', NULL)]) AS reason
        FROM (SELECT *, min(bar_id) OVER (PARTITION BY ticker, datetime) AS first_id FROM {BARS}))
    WHERE reason IS NOT NULL"""

UNION_BARS = f"""
    SELECT 'bars' AS origin, bar_id AS origin_id, 0 AS line_no, ticker, datetime, {OHLCV_COLUMNS} FROM bars
    UNION ALL SELECT 'bar_updates', update_id, 0, ticker, datetime, {OHLCV_COLUMNS} FROM bar_updates
    UNION ALL SELECT 'bar_files', file_id, line_no, ticker, datetime, {OHLCV_COLUMNS} FROM {FILE_BARS}"""

OHLCV_BARS = f"SELECT * FROM {TRADE_BARS}"

WATCHED_BARS = f"""
    SELECT bars.*, watchlist_count
    FROM bars JOIN (SELECT ticker, count(*) AS watchlist_count FROM {WATCHLIST_MEMBERS} GROUP BY ticker)
    USING (ticker)"""
