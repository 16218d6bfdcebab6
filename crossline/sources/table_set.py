"""Sets of Parquet tables with atomic multi-table commits.

A job writes new folders and then commits a small manifest that lists the folders of every table.
Readers use the latest manifest, so a job that fails midway leaves the previous version readable
and can safely be rerun. A set supports only one writer at a time.

A writer deletes folders it created once none of the last :data:`KEPT_VERSIONS` versions references
them, so a long-running stream does not accumulate stale state. It never deletes anything else.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossline.operators.bars import (
    get_distinct_epoch_days,
    filter_matching_tickers,
    build_day_range_filter,
)
from crossline.operators.skew import last_per_key
from crossline.settings import SettingsError, require_text
from crossline.sources.files import Folder
from crossline.sources.tables import empty_dataframe, write_and_count

MAX_FOLDERS = 24
KEPT_VERSIONS = 10

_DAY = "epoch_day"


@dataclass(frozen=True)
class Table:
    """Definition of a table in a set. If ``key`` is set, new rows are upserted on that key.

    ``daily`` optionally names a non-null timestamp column used to partition the table by UTC day.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    daily: str | None = None

    @property
    def columns(self) -> list[str]:
        """Column names in schema order."""
        return StructType.fromDDL(self.schema).names


class Version:
    """The table state described by one manifest, with the writer's metadata in ``notes``.

    ``folders`` maps each table to its folders, oldest first, and their row counts. ``days`` lists
    the day partitions in each folder of a daily table.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, manifest: dict[str, Any]
    ) -> None:
        self._spark = spark
        self._root = root
        self.number: int = manifest["number"]
        self.folders: dict[str, dict[str, int]] = manifest["folders"]
        self.days: dict[str, list[int]] = manifest.get("days", {})
        self.notes: dict[str, Any] = manifest["notes"]

    def read(self, table: Table, days: Collection[int] | None = None) -> DataFrame:
        """Read ``table``, returning an empty DataFrame if it has never been written.

        For a daily table, only the partitions in ``days`` (days since the Unix epoch) are listed and read.
        """
        return self._resolve(table, list(self.folders.get(table.name, {})), days)

    def read_days_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read ``table`` pruned to the days covered by ``df``, using its daily column or else ``datetime``.

        The cost of joining an incoming batch then scales with the days it covers, not with the full history.
        """
        if table.name not in self.folders:
            return self.read(table)
        if table.daily:
            return self.read(table, get_distinct_epoch_days(df, table.daily))
        return self.read(table).where(build_day_range_filter(df))

    def read_tickers_of(self, table: Table, df: DataFrame) -> DataFrame:
        """Read ``table`` filtered to the tickers in ``df``."""
        stored = self.read(table)
        return (
            filter_matching_tickers(stored, df)
            if table.name in self.folders
            else stored
        )

    def _resolve(
        self, table: Table, folders: list[str], days: Collection[int] | None = None
    ) -> DataFrame:
        """Merge ``folders`` on read, keeping the row from the latest folder for each key."""
        path_groups = [
            paths for folder in folders if (paths := self._paths(folder, days))
        ]
        if not table.key or len(path_groups) < 2:
            return self._scan(table, path_groups)
        upserts = self._scan(table, path_groups[1:])
        unchanged = self._scan(table, path_groups[:1]).join(
            upserts, list(table.key), "left_anti"
        )
        if len(path_groups) > 2:
            with_file_path = upserts.withColumn("_file", F.col("_metadata.file_path"))
            upserts = last_per_key(with_file_path, table.key, ["_file"]).drop("_file")
        return upserts.unionByName(unchanged)

    def _paths(self, folder: str, days: Collection[int] | None) -> list[str]:
        if days is None or folder not in self.days:
            return [folder]
        return [
            f"{folder}/{_DAY}={day}"
            for day in sorted(set(days).intersection(self.days[folder]))
        ]

    def _scan(self, table: Table, path_groups: list[list[str]]) -> DataFrame:
        if not path_groups:
            return empty_dataframe(self._spark, table.schema)
        locations = [self._root.path(path) for paths in path_groups for path in paths]
        return self._spark.read.schema(table.schema).parquet(
            *locations, recursiveFileLookup=True
        )


class DraftVersion(Version):
    """The next, uncommitted version, with read-your-writes semantics.

    ``written`` maps each table name to the row count of its latest append, upsert or overwrite, and
    ``created`` lists the folders created by this draft.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, previous: dict[str, Any]
    ) -> None:
        super().__init__(spark, root, {**previous, "number": previous["number"] + 1})
        self.written: dict[str, int] = {}
        self.created: list[str] = []

    def keep_settings(self, **settings: Any) -> None:
        """Record settings that the stored data depends on; raise if they conflict with recorded values."""
        for name, value in settings.items():
            if self.notes.setdefault(name, value) != value:
                raise SettingsError(
                    f"{self._root.location} was built with {name}={self.notes[name]}"
                )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the rows as stored."""
        self.folders.pop(table.name, None)
        return self.add(table, df)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert ``df`` and return the rows as stored. Write at most one row per key per version."""
        folder, row_count = self._write(table, df)
        self.written[table.name] = row_count
        if row_count == 0:
            return self._scan(table, [])
        self.folders.setdefault(table.name, {})[folder] = row_count
        if len(self.folders[table.name]) > MAX_FOLDERS:
            self._merge_small_folders(table)
        return self._scan(table, [[folder]])

    def _merge_small_folders(self, table: Table) -> None:
        """Compact the latest folders, skipping older ones that are larger than all later folders combined."""
        row_counts = self.folders[table.name]
        to_compact = list(row_counts)
        while len(to_compact) > 2 and row_counts[to_compact[0]] > sum(
            row_counts[name] for name in to_compact[1:]
        ):
            to_compact.pop(0)
        compacted_folder, compacted_count = self._write(
            table, self._resolve(table, to_compact)
        )
        retained_folders = {
            name: count for name, count in row_counts.items() if name not in to_compact
        }
        self.folders[table.name] = {
            **retained_folders,
            compacted_folder: compacted_count,
        }

    def _write(self, table: Table, df: DataFrame) -> tuple[str, int]:
        folder = self._root.new_name(f"{table.name}/{self.number:010d}")
        self.created.append(folder)
        conformed = df.to(StructType.fromDDL(table.schema))
        location = self._root.path(folder)
        if table.daily:
            with_day = conformed.withColumn(
                _DAY, F.unix_date(F.to_date(table.daily))
            ).hint("rebalance", _DAY)
            with_day.sortWithinPartitions(
                _DAY, *table.key, table.daily
            ).write.partitionBy(_DAY).parquet(location)
            entries = (
                name.partition("=") for name in Folder(self._spark, location).names()
            )
            self.days[folder] = [
                int(day) for column, _, day in entries if column == _DAY
            ]
            return folder, self._scan(table, [[folder]]).count()
        # Sort so readers can use Parquet statistics for data skipping on days or tickers.
        sort_columns = [name for name in ("datetime", "ticker") if name in table.key][
            :1
        ]
        return folder, write_and_count(
            (
                conformed.sortWithinPartitions(*sort_columns)
                if sort_columns
                else conformed
            ),
            location,
        )


class TableSet:
    """A versioned set of tables under one root location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        require_text(location=location)
        self._spark = spark
        self._root = Folder(spark, location)
        self._manifests = Folder(spark, self._root.path("_versions"))
        self._newest_seen = 0
        self._last_listed: dict[str, int] = {}

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        return Version(self._spark, self._root, self._newest_manifest())

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of one table. Use :meth:`current` for consistent reads across tables."""
        return self.current().read(table)

    @contextmanager
    def update(self) -> Iterator[DraftVersion]:
        """Yield a draft of the next version and commit it only if the block exits without an error."""
        draft = DraftVersion(self._spark, self._root, self._newest_manifest())
        yield draft
        referenced_folders = {
            folder for folders in draft.folders.values() for folder in folders
        }
        days = {
            folder: days
            for folder, days in draft.days.items()
            if folder in referenced_folders
        }
        manifest = {
            "number": draft.number,
            "folders": draft.folders,
            "days": days,
            "notes": draft.notes,
        }
        self._manifests.publish_text(_manifest_name(draft.number), json.dumps(manifest))
        self._expire(draft, referenced_folders)

    def _expire(self, committed: DraftVersion, referenced_folders: set[str]) -> None:
        in_use = [
            *committed.created,
            *referenced_folders.intersection(self._last_listed),
        ]
        self._last_listed.update(dict.fromkeys(in_use, committed.number))
        for folder, number in list(self._last_listed.items()):
            if number <= committed.number - KEPT_VERSIONS:
                self._root.remove_own(folder)
                del self._last_listed[folder]

    def _newest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest using exponential search, which relies on consecutive version numbers."""

        def is_missing(number: int) -> bool:
            return not self._manifests.has(_manifest_name(number))

        latest, step = self._newest_seen, 1
        while not is_missing(latest + step):
            latest, step = latest + step, 2 * step
        latest += bisect_left(range(latest + 1, latest + step), True, key=is_missing)
        self._newest_seen = latest
        if not latest:
            return {"number": 0, "folders": {}, "notes": {}}
        return json.loads(self._manifests.read_text(_manifest_name(latest)))


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"
