"""Stage and cache intermediate results in a way that tolerates executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from crossline.session import is_local, session_options
from crossline.settings import SettingsError
from crossline.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_COALESCE_SHUFFLES = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_STAGING_FOLDER: ContextVar[str | None] = ContextVar("staging_folder", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the shared checkpoint directory that is deleted on application exit."""
    return Folder(spark, _get_checkpoint_dir(spark)).create_temporary(label)


def stage(frame: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``frame`` by writing it to a scratch table and reading it back.

    Unlike ``checkpoint()``, Parquet gives downstream steps column pruning and accurate size statistics.
    """
    location = f"{_STAGING_FOLDER.get() or create_scratch_folder(frame.sparkSession, 'stage')}/{label}-{uuid4().hex}"
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def compact_partitions(df: DataFrame) -> DataFrame:
    """Avoid writing one small file per shuffle partition for a narrow table of IDs or counts.

    Adaptive query execution handles this by default. If coalescing is disabled, this produces one file per core.
    """
    spark = df.sparkSession
    if all(spark.conf.get(setting).lower() == "true" for setting in _COALESCE_SHUFFLES):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by :func:`stage` within a block, such as a micro-batch, when it exits."""
    checkpoint_folder = Folder(spark, _get_checkpoint_dir(spark))
    name = checkpoint_folder.new_name("stages")
    reset_token = _STAGING_FOLDER.set(checkpoint_folder.path(name))
    try:
        yield
    finally:
        _STAGING_FOLDER.reset(reset_token)
        checkpoint_folder.remove_own(name)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a block; lost partitions are recomputed.

    Partitions are coalesced to fit the data size. By default a cached DataFrame keeps every shuffle
    partition, so each table written from it would have that many files.
    """
    with session_options(frame.sparkSession, {_COALESCE_CACHED: "true"}):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise SettingsError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crossline-"))
    return sc.getCheckpointDir()
