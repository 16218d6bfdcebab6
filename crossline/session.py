"""Helpers for building a Spark session and temporarily overriding its configuration."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session, leaving cluster sizing and the master to ``spark-submit`` by default."""
    builder = SparkSession.builder.appName("crossline").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Recording the Python call site of every column expression slows planning down.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Let micro-batches and restarted streams reuse code that is already compiled.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Prices compress well, so even a small shuffle holds enough rows for every core.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            **(config or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    environment = spark.sparkContext.environment
    python_paths = [
        entry for entry in environment.get("PYTHONPATH", "").split(os.pathsep) if entry
    ]
    library_root = str(Path(__file__).resolve().parents[1])
    if is_local(spark) and library_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, library_root])


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set ``options`` on the session, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
