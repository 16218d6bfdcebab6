"""Incrementally updated stores for bars, signals and bar versions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.crossing import Average
from crossline.functions.times import time_literal
from crossline.operators.bars import (
    is_usable_bar,
    build_deduplicated_series,
    get_max_timestamp,
    filter_usable_bars,
)
from crossline.operators.revisions import compute_version_changes
from crossline.operators.runs import decode_final_responses, extract_run_bars
from crossline.operators.signals import label
from crossline.operators.skew import last_per_key
from crossline.operators.updates import (
    mark_as_archived,
    compute_signal_upserts,
    get_effective_updates,
)
from crossline.schemas import BAR_COLUMNS, BAR_KEY
from crossline.settings import PERIOD
from crossline.sources.daily_bars import DailyBarStore
from crossline.sources.table_set import Table, TableSet

log = logging.getLogger(__name__)

_ARRIVAL_SCHEMA = "received_at TIMESTAMP_NTZ, update_id BIGINT"


class BarStore:
    """A table of one bar per ticker and timestamp, loaded from the archive and merged with the live feed.

    ``merge_action`` records whether a bar was ``kept`` from the archive, ``replaced`` by an update,
    or ``inserted`` by one. Rows without a timestamp or a finite close are quarantined.
    """

    BARS = Table(
        "bars",
        f"{schemas.BAR_SCHEMA}, merge_action STRING, {_ARRIVAL_SCHEMA}",
        key=BAR_KEY,
    )
    QUARANTINE = Table(
        "quarantine",
        f"origin STRING, origin_id BIGINT, {schemas.BAR_SCHEMA}",
        key=("origin", "origin_id"),
    )

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.tables = TableSet(spark, location)

    def load(self, bars: DataFrame) -> None:
        """Overwrite the store with the last loaded version of each archived bar."""
        latest_bars = mark_as_archived(
            last_per_key(filter_usable_bars(bars), BAR_KEY, ["bar_id"])
        )
        with self.tables.update() as draft:
            draft.replace(
                self.BARS, latest_bars.withColumn("merge_action", F.lit("kept"))
            )
            draft.replace(self.QUARANTINE, self._unusable(bars, "bars", "bar_id"))
        log.info("loaded %s", draft.written)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Merging is idempotent and independent of batch order."""
        action = F.when(F.col("old.merge_action") != "inserted", "replaced").otherwise(
            "inserted"
        )
        with self.tables.update() as draft:
            effective_updates = get_effective_updates(
                draft.read_days_of(self.BARS, updates), updates
            )
            draft.add(self.BARS, effective_updates.withColumn("merge_action", action))
            draft.add(
                self.QUARANTINE, self._unusable(updates, "bar_updates", "update_id")
            )
        log.info("merged %s", draft.written)

    def read(self) -> DataFrame:
        """Return the current bars with their ``merge_action``."""
        return self.tables.read(self.BARS).select(*BAR_COLUMNS, "merge_action")

    @staticmethod
    def _unusable(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        lineage_columns = {"origin": F.lit(origin), "origin_id": F.col(id_column)}
        return df.where(~is_usable_bar()).withColumns(lineage_columns)


class SignalStore:
    """A signal table that always equals a full recomputation over the merged bars."""

    SIGNALS = Table(
        "signals",
        "ticker STRING, datetime TIMESTAMP_NTZ, close DOUBLE, mms DOUBLE, status STRING, "
        f"old_mms DOUBLE, old_status STRING, relabelled BOOLEAN, {_ARRIVAL_SCHEMA}",
        key=BAR_KEY,
        daily="datetime",
    )
    _STORED = DailyBarStore(SIGNALS)
    _SIGNAL = (*BAR_KEY, "close", "mms", "status")

    def __init__(
        self, spark: SparkSession, location: str, period: int = PERIOD
    ) -> None:
        self.tables = TableSet(spark, location)
        self._period = period

    def load(self, bars: DataFrame) -> None:
        """Rebuild the signals from the last loaded version of each archived bar."""
        labelled_bars = label(
            build_deduplicated_series(bars), Average(self._period), mark_last=True
        ).frame
        change_defaults = {
            "old_mms": F.lit(None),
            "old_status": F.lit(None),
            "relabelled": F.lit(False),
        }
        with self.tables.update() as draft:
            draft.notes["period"] = self._period
            self._STORED.replace(
                draft, mark_as_archived(labelled_bars).withColumns(change_defaults)
            )

    def apply(self, updates: DataFrame) -> DataFrame:
        """Upsert a batch of updates and return the bars that are new or whose signal changed."""
        with self.tables.update() as draft:
            draft.keep_settings(period=self._period)
            context_bars = self._STORED.around(draft, updates, reach=self._period + 1)
            upserted = self._STORED.upsert(
                draft,
                compute_signal_upserts(context_bars, updates, self._period),
                context_bars,
            )
        return upserted.where("relabelled").select(
            *self._SIGNAL, "old_mms", "old_status"
        )

    def read(self) -> DataFrame:
        """Return the current signals."""
        return self.tables.read(self.SIGNALS).select(*self._SIGNAL)


class RevisionStore:
    """SCD Type 2 history of every bar, with validity intervals bounded by run timestamps."""

    VERSIONS = Table(
        "versions",
        "ticker STRING, datetime TIMESTAMP_NTZ, version_no INT, open DOUBLE, high DOUBLE, "
        "low DOUBLE, close DOUBLE, volume BIGINT, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ",
        key=(*BAR_KEY, "version_no"),
    )
    RUNS = Table("runs", "run_at TIMESTAMP_NTZ")

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.tables = TableSet(spark, location)

    def add_runs(self, payloads: DataFrame) -> None:
        """Close and open versions for unprocessed runs, which must be newer than all processed runs."""
        with self.tables.update() as draft:
            processed_runs = draft.read(self.RUNS)
            if (watermark := get_max_timestamp(processed_runs, "run_at")) is not None:
                is_newer = F.col("run_at") > time_literal(watermark)
                if (
                    not payloads.where(~is_newer)
                    .select("run_at")
                    .subtract(processed_runs)
                    .isEmpty()
                ):
                    raise ValueError(
                        f"a run before {watermark} was never added; rebuild the versions"
                    )
                payloads = payloads.where(is_newer)
            stored_versions = draft.read_days_of(
                self.VERSIONS, extract_run_bars(decode_final_responses(payloads))
            )
            draft.add(
                self.VERSIONS,
                compute_version_changes(
                    stored_versions.where(F.isnull("valid_to")), payloads
                ),
            )
            draft.replace(
                self.RUNS, processed_runs.union(payloads.select("run_at")).distinct()
            )

    def read(self) -> DataFrame:
        """Return all bar versions."""
        return self.tables.read(self.VERSIONS)
