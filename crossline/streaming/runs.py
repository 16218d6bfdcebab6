"""Streaming jobs that consume complete polling runs of quote payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.crossing import Average, is_alert
from crossline.jobs.analysis import AnalysisSettings, read_results, run_analysis
from crossline.operators.runs import (
    merge_bars_across_runs,
    decode_final_responses,
    compute_history_upserts,
    label_runs,
)
from crossline.operators.skew import top_n_per_key
from crossline.schemas import BAR_KEY
from crossline.settings import PERIOD
from crossline.sources.table_set import DraftVersion, Table
from crossline.sources.workspace import cached
from crossline.streaming.live_job import LiveJob, TableJob


class SnapshotRefresh(LiveJob):
    """Run the scheduled analysis as a stream, writing one CSV snapshot per run even if runs share a micro-batch.

    Snapshots are named after their run, so a replay overwrites the existing snapshot without duplicating it.
    """

    input_schema = schemas.QUOTE_PAYLOADS_SCHEMA
    arrival_column = "run_at"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output: str,
        tickers: Sequence[str] | None = None,
        period: int = PERIOD,
        prefix: str | None = None,
    ) -> None:
        super().__init__(spark, inbox, output)
        self.settings = AnalysisSettings(output, tickers, period, prefix)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        run_analysis(batch, self.settings)

    def result(self) -> DataFrame:
        return read_results(self.spark, self.settings)


class HistoryUpsert(TableJob):
    """Upsert bars into a history table, keeping the latest run's version of each regardless of arrival order."""

    input_schema = schemas.QUOTE_PAYLOADS_SCHEMA
    arrival_column = "run_at"

    BARS = Table(
        "bars",
        f"{schemas.BAR_SCHEMA}, first_run_at TIMESTAMP_NTZ, last_run_at TIMESTAMP_NTZ",
        key=BAR_KEY,
    )

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        with cached(
            merge_bars_across_runs(decode_final_responses(batch))
        ) as incoming_bars:
            existing_bars = draft.read_days_of(self.BARS, incoming_bars)
            draft.add(self.BARS, compute_history_upserts(existing_bars, incoming_bars))

    def result(self) -> DataFrame:
        return self.tables.read(self.BARS)


class NewAlerts(TableJob):
    """Append each alert to a log exactly once, with the first run that detected it.

    Alerts raised during a run's moving average warm-up are ignored. Logged alerts are never retracted.
    """

    input_schema = schemas.QUOTE_PAYLOADS_SCHEMA
    arrival_column = "run_at"

    ALERT_LOG = Table(
        "alert_log",
        "ticker STRING, datetime TIMESTAMP_NTZ, status STRING, run_at TIMESTAMP_NTZ, close DOUBLE, "
        "mms DOUBLE",
    )

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, period: int = PERIOD
    ) -> None:
        super().__init__(spark, inbox, output, period=period)
        self._average = Average(period)

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        alert_key = [*BAR_KEY, "status"]
        detected_alerts = label_runs(
            decode_final_responses(batch), self._average
        ).where(is_alert() & ~self._average.is_warming_up)
        earliest_alerts = top_n_per_key(
            detected_alerts,
            alert_key,
            [F.asc("run_at"), F.asc("bar_no")],
            1,
            "sighting",
        )
        with cached(earliest_alerts.select(*self.ALERT_LOG.columns)) as alerts:
            existing_alerts = draft.read_days_of(self.ALERT_LOG, alerts)
            draft.add(
                self.ALERT_LOG, alerts.join(existing_alerts, alert_key, "left_anti")
            )

    def result(self) -> DataFrame:
        return self.tables.read(self.ALERT_LOG)
