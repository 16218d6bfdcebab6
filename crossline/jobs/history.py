"""Build history tables from the CSV snapshot folder.

Each table tracks the snapshots it has processed, so hourly loads can be incremental.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import time_literal
from crossline.operators.runs import get_latest_versions
from crossline.operators.signals import signals
from crossline.settings import PERIOD, SNAPSHOT_PREFIX, require_text
from crossline.sources.snapshots import (
    read_history,
    list_replaced_versions,
    list_snapshots,
    parse_snapshot_time,
    time_in_name,
)
from crossline.sources.table_set import DraftVersion, Table, TableSet
from crossline.sources.tables import read_runs, overwrite_run_partitions
from crossline.sources.workspace import cached

HISTORY_SCHEMA = f"{schemas.SIGNALS}, run_ts TIMESTAMP_NTZ"
CONSOLIDATED = Table("consolidated", HISTORY_SCHEMA)

_SEEN_SNAPSHOTS = Table(
    "seen_snapshots", "name STRING, version STRING, is_current BOOLEAN"
)


class _SnapshotChanges(NamedTuple):
    """Names of the snapshots that currently exist, are unprocessed, or had their loaded rows invalidated by a rerun."""

    present: set[str]
    unread: set[str]
    voided: set[str]


def load_history(
    spark: SparkSession,
    snapshots: str,
    output: str,
    prefix: str = SNAPSHOT_PREFIX,
    only_new: bool = False,
) -> DataFrame:
    """Load all snapshots into the history table and return it. Reloading a run overwrites its partition.

    A run's rows are deleted if a rerun removed its snapshot, but retained if the snapshot only expired.
    With ``only_new``, only snapshots written since the last load are read.
    """
    require_text(snapshots=snapshots, output=output)
    with TableSet(spark, f"{output}/_loads").update() as draft:
        changes = _detect_snapshot_changes(spark, snapshots, prefix, draft)
        names_to_load = changes.unread if only_new else changes.present
        history_df = read_history(
            spark, snapshots, prefix, lambda name: name in names_to_load
        )
        overwrite_run_partitions(
            history_df,
            output,
            runs=map(time_in_name, changes.voided),
            file_stamp=parse_snapshot_time(prefix),
        )
    return read_runs(spark, output, HISTORY_SCHEMA)


def consolidate_history(
    spark: SparkSession,
    snapshots: str,
    output: str,
    prefix: str = SNAPSHOT_PREFIX,
    period: int = PERIOD,
    only_new: bool = False,
) -> DataFrame:
    """Overwrite and return one continuous series per ticker, recomputing signals from each bar's latest version.

    Duplicate bars within a snapshot resolve to the last line. With ``only_new``, the existing table is
    used in place of already processed snapshots. After a rerun, earlier snapshots are reloaded because
    they may contain a bar that the rerun dropped.
    """
    require_text(snapshots=snapshots)
    with TableSet(spark, output).update() as draft:
        changes = _detect_snapshot_changes(spark, snapshots, prefix, draft)
        latest_invalidated = max(changes.voided, default="")
        names_to_load = changes.unread | {
            name
            for name in changes.present
            if name < latest_invalidated or not only_new
        }
        # Each snapshot file is read sequentially by a single task, so these IDs preserve line order.
        history_df = read_history(
            spark, snapshots, prefix, lambda name: name in names_to_load
        ).withColumns(
            {
                "part": F.col("_metadata.file_name"),
                "line": F.monotonically_increasing_id(),
            }
        )
        if only_new:
            is_invalidated = F.col("run_ts").isin(
                [time_literal(time_in_name(name)) for name in changes.voided]
            )
            history_df = history_df.unionByName(
                draft.read(CONSOLIDATED).where(~is_invalidated),
                allowMissingColumns=True,
            )
        with cached(
            get_latest_versions(history_df, ["run_ts", "part", "line"]).drop(
                "part", "line"
            )
        ) as latest_bars:
            return draft.replace(CONSOLIDATED, signals(latest_bars, period))


def _detect_snapshot_changes(
    spark: SparkSession, snapshots: str, prefix: str, draft: DraftVersion
) -> _SnapshotChanges:
    """Diff the folder against processed snapshots and record new entries in ``draft``, one per run or rerun."""
    replaced_versions = list_replaced_versions(spark, snapshots, prefix)
    current_names = set(list_snapshots(spark, snapshots, prefix))
    # A snapshot's current version is identified by the list of versions it replaced.
    entries = {
        (name, " ".join(replaced_versions.get(name, [])), True)
        for name in current_names
    }
    entries |= {
        (name, version, False)
        for name, versions in replaced_versions.items()
        for version in versions
    }
    new_entries = entries - set(map(tuple, draft.read(_SEEN_SNAPSHOTS).collect()))
    if new_entries:
        draft.add(
            _SEEN_SNAPSHOTS,
            spark.createDataFrame(
                pa.table(list(zip(*new_entries)), names=_SEEN_SNAPSHOTS.columns)
            ).coalesce(1),
        )
    invalidated_names = {name for name, _, is_current in new_entries if not is_current}
    return _SnapshotChanges(
        current_names,
        current_names & {name for name, _, _ in new_entries},
        invalidated_names,
    )
