"""Queries that ingest raw data as bars and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.jobs.collect import collect_quotes
from crossline.jobs.validation import quarantine_payloads, validate_bars
from crossline.operators import bars
from crossline.operators.trades import resample_ohlcv
from crossline.operators.watchlists import filter_watched_bars
from crossline.schemas import BAR_COLUMNS, RUN_KEY
from crossline.sources import payloads
from crossline.sources.csv_bars import get_valid_lines, parse_lines
from crossline.sources.quote_client import ProviderConfig
from crossline.sources.tables import read_table, table_path
from crossline.sources.texts import repartition_for_parsing
from crossline.sources.workspace import create_scratch_folder


def quote_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect one payload per run and ticker from recorded provider responses, retrying once."""
    return _collect_recorded(spark, data_dir).select(
        *RUN_KEY, "attempts", "body", "error"
    )


def rate_limit_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every run from a provider that initially throttles all requests, honouring its retry delay.

    The provider is simulated with recorded responses. A ticker is skipped after three throttled attempts.
    """
    responses = _collect_recorded(
        spark, data_dir, attempts=3, retry_failures=False, throttled_seconds=180
    )
    return responses.select(*RUN_KEY, "attempts", "answered_at", "body", "error")


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each element of every well-formed payload into a typed bar, tagged with its request."""
    raw_payloads = repartition_for_parsing(
        read_table(spark, data_dir, "quote_payloads")
    )
    return payloads.parse_quotes(raw_payloads).select(
        "request_id", "bar_no", "run_at", *BAR_COLUMNS
    )


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payloads that have no bar array and return them with the rejection reason."""
    raw_payloads = repartition_for_parsing(
        read_table(spark, data_dir, "quote_payloads")
    )
    return quarantine_payloads(
        raw_payloads, create_scratch_folder(spark, "rejected")
    ).drop("body")


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into accepted and rejected bars, and return all validation issues."""
    return validate_bars(
        read_table(spark, data_dir, "bars"), create_scratch_folder(spark, "validation")
    )


def union_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive, the live feed and the valid CSV lines into one bar table."""

    def normalize_with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        line_no = F.col("line_no") if "line_no" in df.columns else F.lit(0)
        lineage_columns = {
            "origin": F.lit(origin),
            "origin_id": F.col(id_column),
            "line_no": line_no,
        }
        return bars.normalize_bars(
            df.withColumns(lineage_columns), keep=lineage_columns
        )

    lines = parse_lines(
        repartition_for_parsing(read_table(spark, data_dir, "bar_files"))
    )
    return bars.union_bars(
        normalize_with_origin(read_table(spark, data_dir, "bars"), "bars", "bar_id"),
        normalize_with_origin(
            read_table(spark, data_dir, "bar_updates"), "bar_updates", "update_id"
        ),
        normalize_with_origin(get_valid_lines(lines), "bar_files", "file_id"),
    )


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw trades into 30-minute bars."""
    return resample_ohlcv(read_table(spark, data_dir, "ticks"))


def watched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived bars for tickers on any watchlist."""
    return filter_watched_bars(
        read_table(spark, data_dir, "bars"), read_table(spark, data_dir, "watchlists")
    )


def _collect_recorded(
    spark: SparkSession, data_dir: str, **settings: float
) -> DataFrame:
    requests = read_table(spark, data_dir, "quote_payloads").select(*RUN_KEY).distinct()
    provider = ProviderConfig(table_path(data_dir, "quote_payloads"), **settings)
    return collect_quotes(requests, provider, create_scratch_folder(spark, "landing"))
