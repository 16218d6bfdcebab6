"""Schemas for the input tables and the tables shared across jobs.

All timestamps are ``TIMESTAMP_NTZ`` in UTC, except ``run_ts``, which is in the exchange's time zone.
"""

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("ticker", "datetime")
RUN_KEY = ("run_at", "ticker")
BAR_COLUMNS = (*BAR_KEY, *VALUE_COLUMNS)
SIGNAL_COLUMNS = (*BAR_COLUMNS, "mms", "status")

BAR_SCHEMA = (
    "ticker STRING, datetime TIMESTAMP_NTZ, "
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
)
SIGNALS = f"{BAR_SCHEMA}, mms DOUBLE, status STRING"
COMPACT_ALERTS_SCHEMA = "ticker STRING, datetime STRING, status STRING, close DOUBLE, mms DOUBLE, periodo_mms INT"

TICKS_SCHEMA = (
    "seq BIGINT, ticker STRING, ts TIMESTAMP_NTZ, price DOUBLE, size BIGINT, "
    "received_at TIMESTAMP_NTZ"
)
BARS = f"bar_id BIGINT, {BAR_SCHEMA}"
BAR_UPDATES_SCHEMA = f"update_id BIGINT, received_at TIMESTAMP_NTZ, {BAR_SCHEMA}"
QUOTE_PAYLOADS_SCHEMA = (
    "request_id BIGINT, run_at TIMESTAMP_NTZ, ticker STRING, body STRING, error STRING"
)
BAR_FILES_SCHEMA = "file_id BIGINT, ticker STRING, content STRING"
WATCHLISTS_SCHEMA = (
    "watchlist_id BIGINT, tickers ARRAY<STRING>, periodo_mms INT, lookback_days INT"
)
JOB_RUNS_SCHEMA = "run_at TIMESTAMP_NTZ, started_by STRING"
MARKET_SESSIONS_SCHEMA = (
    "session_date DATE, opens_at TIMESTAMP_NTZ, closes_at TIMESTAMP_NTZ"
)

INPUT_TABLE_SCHEMAS = {
    "ticks": TICKS_SCHEMA,
    "bars": BARS,
    "bar_updates": BAR_UPDATES_SCHEMA,
    "quote_payloads": QUOTE_PAYLOADS_SCHEMA,
    "bar_files": BAR_FILES_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "market_sessions": MARKET_SESSIONS_SCHEMA,
}
