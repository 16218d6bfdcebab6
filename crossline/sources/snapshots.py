"""Read and write timestamped per-run CSV snapshots, and read their combined history.

A snapshot is named ``<prefix>_YYYY-MM-DD_HH-MM-SS.csv`` after the run's start in exchange local time.
It is a folder of part files that preserve row order when read in name order. A single Spark job writes any
number of runs to a hidden staging folder, and each completed snapshot is then atomically renamed into
place. Snapshots superseded by a rerun are archived under ``_replaced``. Single files that follow the
naming pattern are also read as snapshots.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import RUN_STAMP_FORMAT, market_time, format_run_stamp
from crossline.functions.volumes import EXACT_TYPE, volume_to_bigint
from crossline.settings import SNAPSHOT_PREFIX, SettingsError
from crossline.sources.files import Folder

FILE_NAME = "file_name"
REPLACED = "_replaced"

_TIMESTAMP_LENGTH = len("YYYY-MM-DD_HH-MM-SS")
_SUFFIX_LENGTH = _TIMESTAMP_LENGTH + len(".csv")
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def validate_prefix(prefix: str) -> None:
    """Raise ``SettingsError`` unless ``prefix`` is a safe file name prefix on every file system."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", prefix or ""):
        raise SettingsError(
            f"prefix must be a letter and then letters, digits, _ or -, not {prefix!r}"
        )


def snapshot_name(run_at: Column, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Build the snapshot name for the run that started at ``run_at`` (UTC)."""
    validate_prefix(prefix)
    return F.concat(
        F.lit(f"{prefix}_"), format_run_stamp(market_time(run_at)), F.lit(".csv")
    )


def snapshot_time(name: Column) -> Column:
    """Parse the timestamp, in exchange local time, from a snapshot name."""
    return F.to_timestamp_ntz(
        F.right(name, F.lit(_SUFFIX_LENGTH)), F.lit("yyyy-MM-dd_HH-mm-ss'.csv'")
    )


def parse_snapshot_time(prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Extract the snapshot's raw timestamp string from each row's source file path."""
    return F.left(_file_path_after_prefix(prefix), F.lit(_TIMESTAMP_LENGTH))


def snapshot_timestamp_string(df: DataFrame, location: str) -> None:
    """Write ``df`` as CSV with a header and nulls as empty fields, overwriting ``location``."""
    _csv_writer(df).csv(location)


def read_csv(spark: SparkSession, locations: str | list[str], schema: str) -> DataFrame:
    """Read CSV files in the snapshot format, failing on records that do not match ``schema``."""
    # Other tools write a volume of 500 as 500.0, which Spark does not parse as BIGINT.
    reader = spark.read.schema(
        schema.replace("volume BIGINT", "volume STRING")
    ).options(**_CSV_OPTIONS)
    df = reader.csv(
        locations, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    if "volume" in df.columns:
        volume = F.col("volume")
        df = df.withColumn(
            "volume", volume_to_bigint(volume.cast("double"), volume.cast(EXACT_TYPE))
        )
    # CSV cannot distinguish an empty ticker from a null one, and tickers are never null.
    return df.withColumn("ticker", F.coalesce("ticker", F.lit("")))


def write_snapshots(df: DataFrame, folder: str, names: Iterable[str]) -> None:
    """Replace only the snapshots listed in ``names`` with the rows that have the matching ``file_name``.

    A name with no rows ends up with no snapshot. ``df`` must be range-partitioned and sorted, with
    ``file_name`` as the leading key.
    """
    snapshot_folder = Folder(df.sparkSession, folder)
    staging_name = snapshot_folder.new_name("_draft")
    _csv_writer(df).partitionBy(FILE_NAME).csv(snapshot_folder.path(staging_name))
    for name in names:
        if snapshot_folder.has(name):
            Folder(df.sparkSession, snapshot_folder.path(REPLACED)).create()
            snapshot_folder.publish(
                name, snapshot_folder.new_name(f"{REPLACED}/{name}")
            )
        if snapshot_folder.has(
            staged_partition := f"{staging_name}/{FILE_NAME}={name}"
        ):
            snapshot_folder.publish(staged_partition, name)
    snapshot_folder.remove_own(staging_name)


def list_snapshots(
    spark: SparkSession, folder: str, prefix: str = SNAPSHOT_PREFIX
) -> list[str]:
    """List the snapshot names in a folder, oldest first, ignoring other entries."""
    validate_prefix(prefix)
    return [
        name
        for name in Folder(spark, folder).names()
        if _is_snapshot_name(name, prefix)
    ]


def list_replaced_versions(
    spark: SparkSession, folder: str, prefix: str = SNAPSHOT_PREFIX
) -> dict[str, list[str]]:
    """Map each snapshot that a rerun replaced or removed to the IDs of its archived versions."""
    versions = defaultdict(list)
    for entry in Folder(spark, Folder(spark, folder).path(REPLACED)).names():
        name, _, version_id = entry.rpartition("-")
        if _is_snapshot_name(name, prefix):
            versions[name].append(version_id)
    return dict(versions)


def time_in_name(name: str) -> datetime:
    """Parse the timestamp from one snapshot name; the Python equivalent of :func:`snapshot_time`."""
    return datetime.strptime(name[-_SUFFIX_LENGTH:], f"{RUN_STAMP_FORMAT}.csv")


def read_snapshots(
    spark: SparkSession,
    folder: str,
    prefix: str = SNAPSHOT_PREFIX,
    schema: str = schemas.SIGNALS,
    wanted: Callable[[str], bool] = bool,
) -> DataFrame:
    """Read the snapshots whose names match the ``wanted`` predicate, prepending a ``file_name`` column."""
    snapshot_folder = Folder(spark, folder)
    locations = [
        snapshot_folder.path(name)
        for name in list_snapshots(spark, folder, prefix)
        if wanted(name)
    ]
    df = read_csv(spark, locations, schema)
    file_name = F.concat(
        F.lit(f"{prefix}_"),
        F.left(_file_path_after_prefix(prefix), F.lit(_SUFFIX_LENGTH)),
    )
    return df.select(file_name.alias(FILE_NAME), *df.columns)


def read_history(
    spark: SparkSession,
    folder: str,
    prefix: str = SNAPSHOT_PREFIX,
    wanted: Callable[[str], bool] = bool,
) -> DataFrame:
    """Read the snapshots that match ``wanted``, adding ``run_ts`` parsed from each snapshot's name."""
    df = read_snapshots(spark, folder, prefix, wanted=wanted)
    return df.withColumn("run_ts", snapshot_time(F.col(FILE_NAME))).drop(FILE_NAME)


def _file_path_after_prefix(prefix: str) -> Column:
    return F.substring_index("_metadata.file_path", f"{prefix}_", -1)


def _is_snapshot_name(name: str, prefix: str) -> bool:
    pattern = f"{prefix}_{RUN_STAMP_FORMAT}.csv"
    try:
        return datetime.strptime(name, pattern).strftime(pattern) == name
    except ValueError:
        return False


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**_CSV_OPTIONS)
