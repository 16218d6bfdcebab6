"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import importlib.util
import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crossline import schemas
from crossline.plans.catalog import discover_queries

MARKET_OPEN = datetime(2025, 11, 27, 13, 0)
HALF_HOUR = timedelta(minutes=30)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    columns = [name for name, _ in fields]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def slot_time(slot: float) -> datetime:
    return MARKET_OPEN + slot * HALF_HOUR


def epoch_seconds(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def make_bar_rows(**closes: Sequence[float | None]) -> list[tuple]:
    """Build bar rows at 30-minute intervals from each ticker's close prices."""
    bars = [
        (ticker, slot_time(slot), close, close, close, close, 100)
        for ticker, series in closes.items()
        for slot, close in enumerate(series)
    ]
    return [(bar_id, *bar) for bar_id, bar in enumerate(bars)]


def make_bars_df(spark: SparkSession, **closes: Sequence[float | None]) -> DataFrame:
    return frame(spark, reversed(make_bar_rows(**closes)), schemas.BARS)


def make_response_body(closes: Sequence[float | None], first_slot: int = 0) -> str:
    """Build a provider JSON response with the given close prices at 30-minute intervals."""
    bars = [
        {"date": epoch_seconds(slot_time(slot)), "close": close, "volume": 100}
        for slot, close in enumerate(closes, first_slot)
    ]
    return json.dumps({"historicalData": bars})


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("ticker", "datetime")
) -> list:
    return [row[column] for row in df.orderBy(*order_by).collect()]


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a named query, or None if it has none."""
    module = f"{discover_queries()[query_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query_name.upper(), None)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
