"""Build the four dashboard tables from the same runs and publish them atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline import schemas
from crossline.analytics.dashboard import recent_alerts
from crossline.functions.crossing import Average
from crossline.functions.metrics import mae, rmse
from crossline.functions.times import market_time, time_literal
from crossline.operators.bars import build_bar_series, get_max_timestamp
from crossline.operators.runs import (
    decode_final_responses,
    label_runs,
    get_latest_versions,
)
from crossline.operators.signals import label
from crossline.schemas import BAR_KEY
from crossline.settings import PERIOD, RECENT_ALERTS, require_text
from crossline.sources.table_set import Table, TableSet, Version
from crossline.sources.workspace import cached

TREND = Table(
    "trend", "ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, mms DOUBLE"
)
ERROR_METRICS = Table(
    "error_metrics", "ticker STRING, bar_count BIGINT, mae DOUBLE, rmse DOUBLE"
)
ALERTS = Table("recent_alerts", f"{TREND.schema}, status STRING, recency INT")
RUN_HISTORY = Table(
    "run_history",
    f"{schemas.SIGNALS}, run_at TIMESTAMP_NTZ, run_ts TIMESTAMP_NTZ, bar_no INT",
)
TABLES = (TREND, ERROR_METRICS, ALERTS, RUN_HISTORY)


def refresh_dashboard(
    payloads: DataFrame,
    output: str,
    period: int = PERIOD,
    alert_count: int = RECENT_ALERTS,
    only_new: bool = False,
) -> Version:
    """Rebuild the four tables from all runs and return the published version.

    Readers see the previous version until every table is written. With ``only_new``, only runs after
    the latest stored run are parsed and appended; earlier bars are read from the existing trend table.
    """
    tables = TableSet(payloads.sparkSession, output)
    average = Average(period)
    with tables.update() as draft:
        if (
            watermark := only_new
            and draft.notes.get("period") == period
            and draft.notes.get("newest_run")
        ):
            payloads = payloads.where(F.col("run_at") > time_literal(watermark))
        run_signals = label_runs(
            decode_final_responses(payloads), average, mark_last=True
        )
        write_fn = draft.add if watermark else draft.replace
        bar_versions = write_fn(
            RUN_HISTORY, run_signals.withColumn("run_ts", market_time(F.col("run_at")))
        )
        draft.notes.update(
            period=period,
            newest_run=get_max_timestamp(bar_versions, "run_at") or watermark,
        )
        if watermark:
            bar_versions = bar_versions.unionByName(
                draft.read(TREND), allowMissingColumns=True
            )
        series = build_bar_series(
            get_latest_versions(bar_versions, ["run_at", "bar_no"]),
            sized_like=bar_versions,
        )
        consolidated_signals = label(series, average).frame.select(
            *BAR_KEY, "close", "mms", "status", average.error.alias("error")
        )
        with cached(consolidated_signals):
            draft.replace(TREND, consolidated_signals)
            draft.replace(
                ERROR_METRICS, _compute_ticker_error_metrics(consolidated_signals)
            )
            draft.replace(ALERTS, recent_alerts(consolidated_signals, alert_count))
    return tables.current()


def export_dashboard(dashboard: Version, folder: str) -> None:
    """Export a version's four tables to ``<folder>/<table>`` as plain Parquet for external tools."""
    require_text(folder=folder)
    for table in TABLES:
        dashboard.read(table).write.mode("overwrite").parquet(f"{folder}/{table.name}")


def build_overview(dashboard: Version) -> DataFrame:
    """Return the run count, bar count, error metrics and latest alert for each ticker."""
    run_counts = (
        dashboard.read(RUN_HISTORY)
        .groupBy("ticker")
        .agg(F.count_distinct("run_at").alias("run_count"))
    )
    latest_alerts = dashboard.read(ALERTS).where(F.col("recency") == 1)
    return (
        run_counts.join(dashboard.read(ERROR_METRICS), "ticker")
        .join(latest_alerts.select(*BAR_KEY, "status"), "ticker", "left")
        .withColumnsRenamed({"datetime": "last_alert_at", "status": "last_alert"})
    )


def _compute_ticker_error_metrics(labelled: DataFrame) -> DataFrame:
    error = F.col("error")
    return labelled.groupBy("ticker").agg(
        F.count("*").alias("bar_count"),
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
    )
