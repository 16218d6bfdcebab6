"""Scheduled analysis job that writes one timestamped CSV snapshot from each run's quote payloads."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.analytics.dashboard import format_compact_alerts
from crossline.functions.crossing import Average
from crossline.functions.times import time_literal
from crossline.operators.bars import filter_tickers
from crossline.operators.runs import (
    PAYLOAD_ORDER,
    summarize_responses,
    get_final_attempts,
    label_runs,
)
from crossline.operators.skew import find_hot_keys, last_per_key
from crossline.schemas import RUN_KEY, SIGNAL_COLUMNS
from crossline.settings import (
    BAR_ARRAY_FIELD,
    COMPACT_PREFIX,
    PERIOD,
    SNAPSHOT_PREFIX,
    SettingsError,
    require_positive,
    require_text,
)
from crossline.sources.payloads import decode_payloads
from crossline.sources.snapshots import (
    FILE_NAME,
    validate_prefix,
    read_snapshots,
    snapshot_name,
    write_snapshots,
)
from crossline.sources.tables import read_runs, overwrite_run_partitions
from crossline.sources.workspace import cached

log = logging.getLogger(__name__)

TICKER_REPORT_SCHEMA = (
    "run_at TIMESTAMP_NTZ, ticker STRING, bar_count BIGINT, newest_bar TIMESTAMP_NTZ, "
    "skip_reason STRING"
)


@dataclass(frozen=True)
class AnalysisSettings:
    """Analysis job settings; ``tickers=None`` selects every requested ticker.

    The ``compact`` format requires a full window and writes one six-column row per ticker. Each
    format has its own default snapshot prefix, which ``prefix`` overrides.
    """

    output: str
    tickers: Sequence[str] | None = None
    period: int = PERIOD
    prefix: str | None = None
    compact: bool = False
    array_field: str = BAR_ARRAY_FIELD

    def __post_init__(self) -> None:
        require_text(output=self.output, array_field=self.array_field)
        require_positive(period=self.period)
        validate_prefix(self.name_prefix)
        if self.tickers is not None and not self.tickers:
            raise SettingsError("tickers is empty; leave it out to analyse all")

    @property
    def name_prefix(self) -> str:
        """Prefix for snapshot file names."""
        default = COMPACT_PREFIX if self.compact else SNAPSHOT_PREFIX
        return default if self.prefix is None else self.prefix

    @property
    def report_location(self) -> str:
        """Path of the report table, which records the bar count or skip reason per run and ticker."""
        return f"{self.output}/{self.name_prefix}_report"


@dataclass(frozen=True)
class RunSummary:
    """Counts of rows written and tickers skipped in one run. An empty run has no snapshot."""

    run_at: datetime
    row_count: int
    skipped_count: int


def run_analysis(
    payloads: DataFrame,
    settings: AnalysisSettings,
    run_at: datetime | str | None = None,
) -> list[RunSummary]:
    """Write a snapshot for the run that started at ``run_at``, or for every run in ``payloads``.

    Tickers with a failed or malformed response are reported and skipped. A rerun overwrites only its
    own snapshot and report; if it now has no bars, its snapshot is removed. Write failures raise.
    ``payloads`` is scanned more than once, so it should be a materialised table.
    """
    if run_at is not None:
        payloads = payloads.where(F.col("run_at") == time_literal(run_at))
    filtered_payloads = filter_tickers(payloads, settings.tickers)
    with cached(
        _range_partition_responses(filtered_payloads, settings)
    ) as responses, cached(summarize_responses(responses)) as report:
        # Materialise the cache first; only then is its partitioning visible to downstream query plans.
        summaries = _summarise_runs(report, settings)
        write_snapshots(
            _build_snapshot_rows(responses, settings), settings.output, summaries
        )
        overwrite_run_partitions(report, settings.report_location)
    for summary in summaries.values():
        _log_run_summary(summary, settings)
    return list(summaries.values())


def read_results(spark: SparkSession, settings: AnalysisSettings) -> DataFrame:
    """Read all snapshots written with these settings, with ``file_name`` as the first column."""
    schema = schemas.COMPACT_ALERTS_SCHEMA if settings.compact else schemas.SIGNALS
    return read_snapshots(spark, settings.output, settings.name_prefix, schema)


def read_ticker_report(spark: SparkSession, settings: AnalysisSettings) -> DataFrame:
    """Read the bar count or ``skip_reason`` for each analysed run and ticker."""
    return read_runs(spark, settings.report_location, TICKER_REPORT_SCHEMA)


def _range_partition_responses(
    payloads: DataFrame, settings: AnalysisSettings
) -> DataFrame:
    """Return the decoded final responses, range-partitioned by ``file_name`` and ticker.

    Retry deduplication, window functions and output ordering all reuse this partitioning, so response
    bodies are shuffled once and bars are never shuffled. Only hot keys (those with many retries) are
    deduplicated beforehand.
    """
    if hot_keys := find_hot_keys(payloads, RUN_KEY):
        payloads = payloads.where(~hot_keys.is_hot()).union(
            get_final_attempts(payloads.where(hot_keys.is_hot()))
        )
    with_file_name = payloads.withColumn(
        FILE_NAME, snapshot_name(F.col("run_at"), settings.name_prefix)
    )
    final_attempts = last_per_key(
        with_file_name.repartitionByRange(FILE_NAME, "ticker"),
        [FILE_NAME, *RUN_KEY],
        ["request_id"],
    )
    return decode_payloads(final_attempts, settings.array_field).select(
        FILE_NAME, *RUN_KEY, "bars", "reason"
    )


def _build_snapshot_rows(responses: DataFrame, settings: AnalysisSettings) -> DataFrame:
    average = Average(
        settings.period, min_periods=settings.period if settings.compact else 1
    )
    labelled = label_runs(
        responses, average, mark_last=not settings.compact, run=FILE_NAME
    )
    sorted_signals = labelled.sortWithinPartitions(FILE_NAME, "ticker", *PAYLOAD_ORDER)
    if settings.compact:
        return format_compact_alerts(
            sorted_signals.where(F.isnull("next_time")),
            settings.period,
            keep=[FILE_NAME],
        )
    return sorted_signals.select(FILE_NAME, *SIGNAL_COLUMNS)


def _summarise_runs(
    report: DataFrame, settings: AnalysisSettings
) -> dict[str, RunSummary]:
    """Return run summaries keyed by snapshot name, oldest first."""
    row_count = (
        F.count_if(F.col("bar_count") > 0) if settings.compact else F.sum("bar_count")
    )
    run_counts = report.groupBy("run_at").agg(row_count, F.count("skip_reason"))
    with_file_name = run_counts.withColumn(
        FILE_NAME, snapshot_name(F.col("run_at"), settings.name_prefix)
    )
    return {
        name: RunSummary(*fields) for *fields, name in sorted(with_file_name.collect())
    }


def _log_run_summary(summary: RunSummary, settings: AnalysisSettings) -> None:
    if summary.skipped_count:
        log.warning(
            "run %s skipped %d tickers; their reasons are in %s",
            summary.run_at,
            summary.skipped_count,
            settings.report_location,
        )
    if summary.row_count:
        log.info("run %s saved %d rows", summary.run_at, summary.row_count)
    else:
        log.warning("run %s had no bars and saved nothing", summary.run_at)
