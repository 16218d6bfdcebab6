"""Read and write Parquet tables. Reads always use an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crossline.functions.times import RUN_STAMP_FORMAT, format_run_stamp
from crossline.schemas import INPUT_TABLE_SCHEMAS
from crossline.sources.files import Folder


def read_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema, without schema inference."""
    return spark.read.schema(schema).parquet(location)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins against it are optimized away."""
    return spark.read.schema(schema).parquet().limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table defined in :data:`crossline.schemas.INPUT_TABLE_SCHEMAS`."""
    return read_parquet(spark, table_path(data_dir, name), INPUT_TABLE_SCHEMAS[name])


def write_and_count(df: DataFrame, location: str, mode: str = "errorifexists") -> int:
    """Write a Parquet table and return its row count, computed in the same pass."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.mode(mode).parquet(
        location
    )
    return observation.get["rows"]


def overwrite_run_partitions(
    df: DataFrame,
    location: str,
    run_time_column: str = "run_at",
    runs: Iterable[datetime] = (),
    file_stamp: Column | None = None,
) -> None:
    """Write to a table partitioned by run, overwriting only the partitions present in ``df``.

    Partitions listed in ``runs`` are overwritten even if ``df`` has no rows for them. Rebalancing writes a
    small run to one file while spreading a large run across many tasks. Rows read from single-run files are
    already grouped: pass ``file_stamp``, the run timestamp as formatted in file names, to skip the shuffle
    and write no more files than were read.
    """
    spark = df.sparkSession
    table_folder = Folder(spark, location)
    partition_names = {f"run={run:{RUN_STAMP_FORMAT}}" for run in runs}.intersection(
        table_folder.names()
    )
    partitions = [Folder(spark, table_folder.path(name)) for name in partition_names]
    files_before = [partition.names() for partition in partitions]
    if file_stamp is None:
        with_run = df.withColumn("run", format_run_stamp(F.col(run_time_column))).hint(
            "rebalance", "run"
        )
    else:
        with_run = df.withColumn("run", file_stamp)
    with_run.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run").parquet(location)
    for partition, files in zip(partitions, files_before):
        if partition.names() == files:
            df.limit(0).write.mode("overwrite").parquet(partition.location)


def read_runs(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read all runs from a table written by :func:`overwrite_run_partitions`."""
    return read_parquet(spark, location, f"{schema}, run STRING").drop("run")
