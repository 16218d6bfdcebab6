"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These are an independent reference for validating the Spark code, so they favour a literal
implementation of each rule over scalability. Table fragments are parenthesised subqueries.
"""

USABLE_BAR_PREDICATE = "datetime IS NOT NULL AND isfinite(close)"
OHLCV_COLUMNS = "open, high, low, close, volume"


def units(price: str) -> str:
    """Return SQL that converts a price to integer millionths, rounding half-up."""
    return f"({price}::VARCHAR::DECIMAL(24, 6) * 1000000)::BIGINT"


def market_time_sql(utc_time: str) -> str:
    """Return SQL that converts a UTC timestamp to the exchange's time zone."""
    return f"timezone('America/Sao_Paulo', timezone('UTC', {utc_time}))"


def crossover_status_sql(gap: str, previous_gap: str) -> str:
    """Return SQL that derives BUY, SELL or HOLD from the current and previous signed gaps."""
    return f"""CASE WHEN {gap} > 0 AND {previous_gap} <= 0 THEN 'BUY'
                    WHEN {gap} < 0 AND {previous_gap} >= 0 THEN 'SELL' ELSE 'HOLD' END"""


def label_signals_sql(
    relation: str,
    partition_keys: str = "ticker",
    order: str = "datetime",
    period: int | str = 20,
    min_periods: int = 1,
    price: str = "close",
) -> str:
    """Return a subquery that adds the moving average and crossover status to ``relation``.

    Adds the row number ``pos``, the price in millionths ``u``, the window sum ``s`` and count ``n``,
    the scaled gap ``d``, the moving average ``mms``, the error ``e``, the BUY/SELL/HOLD ``status``,
    and the display status ``shown``, which replaces HOLD with NEUTRO on the last row of a series.
    """
    window_spec = f"PARTITION BY {partition_keys} ORDER BY {order}"
    return f"""(
        SELECT *, if(status = 'HOLD' AND is_last, 'NEUTRO', status) AS shown
        FROM (
            SELECT *, {crossover_status_sql("d", "lag(d) OVER w")} AS status, lead(1) OVER w IS NULL AS is_last
            FROM (
                SELECT *, u * n - s AS d, s / (n * 1e6) AS mms, (u * n - s) / (n * 1e6) AS e
                FROM (
                    SELECT *, row_number() OVER ({window_spec}) AS pos, count(*) OVER f AS n,
                           if(count(*) OVER f >= {min_periods}, sum(u) OVER f, NULL)::BIGINT AS s
                    FROM (SELECT *, {units(price)} AS u FROM {relation})
                    WINDOW f AS ({window_spec} ROWS BETWEEN {period} - 1 PRECEDING AND CURRENT ROW)))
            WINDOW w AS ({window_spec})))"""


BARS = f"(SELECT * FROM bars WHERE {USABLE_BAR_PREDICATE})"
LABELLED_BARS = label_signals_sql(BARS, order="datetime, bar_id")
ALERTS = f"(SELECT * FROM {LABELLED_BARS} WHERE status <> 'HOLD')"

STORED_BARS = f"""(
    SELECT * FROM {BARS}
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY bar_id DESC) = 1)"""

LATEST_UPDATES = f"""(
    SELECT * FROM bar_updates WHERE {USABLE_BAR_PREDICATE}
    QUALIFY row_number() OVER (
        PARTITION BY ticker, datetime ORDER BY received_at DESC, update_id DESC) = 1)"""

TRADES = """(
    SELECT DISTINCT *, time_bucket(INTERVAL 30 MINUTE, ts) AS bar_start
    FROM ticks WHERE ts IS NOT NULL AND isfinite(price))"""

TRADE_BARS = f"""(
    SELECT ticker, bar_start AS datetime, first(price ORDER BY ts, seq) AS open,
           max(price) AS high, min(price) AS low, last(price ORDER BY ts, seq) AS close,
           sum(size)::BIGINT AS volume, count(*) AS trade_count
    FROM {TRADES} GROUP BY ticker, bar_start)"""

WATCHLIST_MEMBERS = """(
    SELECT DISTINCT * FROM (
        SELECT watchlist_id, unnest(tickers) AS ticker, coalesce(periodo_mms, 20) AS periodo_mms,
               coalesce(lookback_days, 5) AS lookback_days
        FROM watchlists)
    WHERE ticker IS NOT NULL)"""

PAYLOADS = """(
    SELECT *, request_id < max(request_id) OVER (PARTITION BY run_at, ticker) AS superseded,
           CASE WHEN error IS NOT NULL THEN 'request_failed'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_type(doc, '$.historicalData') IS DISTINCT FROM 'ARRAY' THEN 'missing'
                WHEN json_array_length(doc, '$.historicalData') = 0 THEN 'empty' END AS reason
    FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM quote_payloads))"""


def _json_number(field: str) -> str:
    return f"""if(json_type(bar, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                  json_extract_string(bar, '$.{field}'), NULL)::DOUBLE"""


PAYLOAD_BARS = f"""(
    SELECT request_id, bar_no::INT AS bar_no, run_at, ticker, superseded,
           make_timestamp(if(seconds BETWEEN 0 AND 253402300799, seconds, NULL) * 1000000) AS datetime,
           {_json_number("open")} AS open, {_json_number("high")} AS high,
           {_json_number("low")} AS low, {_json_number("close")} AS close,
           TRY_CAST(trunc({_json_number("volume")}) AS BIGINT) AS volume
    FROM (
        SELECT *, TRY_CAST(if(json_type(bar, '$.date') IN ('BIGINT', 'UBIGINT'),
                              json_extract_string(bar, '$.date'), NULL) AS BIGINT) AS seconds
        FROM (
            SELECT request_id, run_at, ticker, superseded,
                   unnest(elements) AS bar, generate_subscripts(elements, 1) AS bar_no
            FROM (SELECT *, json_extract(doc, '$.historicalData[*]') AS elements
                  FROM {PAYLOADS} WHERE reason IS NULL))))"""

RUN_BARS = (
    f"(SELECT * FROM {PAYLOAD_BARS} WHERE NOT superseded AND {USABLE_BAR_PREDICATE})"
)
LABELLED_RUNS = label_signals_sql(RUN_BARS, "run_at, ticker", "datetime, bar_no")

LATEST_RUN_BARS = f"""(
    SELECT *, min(run_at) OVER (PARTITION BY ticker, datetime) AS first_run_at FROM {RUN_BARS}
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY run_at DESC, bar_no DESC) = 1)"""


def _csv_number(position: int) -> str:
    field_expr = f"fields[{position}]"
    return rf"""if(regexp_full_match({field_expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                   AND isfinite(TRY_CAST({field_expr} AS DOUBLE)), TRY_CAST({field_expr} AS DOUBLE), NULL)"""


FILE_BARS = rf"""(
    SELECT file_id, line_no::INT AS line_no, ticker,
           if(regexp_full_match(fields[1], '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              AND fields[1] >= '0001', TRY_CAST(fields[1] AS TIMESTAMP), NULL) AS datetime,
           {_csv_number(2)} AS open, {_csv_number(3)} AS high, {_csv_number(4)} AS low,
           {_csv_number(5)} AS close, TRY_CAST(trunc({_csv_number(6)}) AS BIGINT) AS volume
    FROM (
        SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields
        FROM (SELECT file_id, ticker, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
              FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM bar_files)))
    WHERE len(fields) = 6 AND {USABLE_BAR_PREDICATE})"""

LATEST_FILE_BARS = f"""(
    SELECT * FROM {FILE_BARS}
    QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY file_id DESC, line_no DESC) = 1)"""
