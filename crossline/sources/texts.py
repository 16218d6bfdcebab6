"""Helpers for parsing large text columns in parallel and avoiding repeated parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Text compresses so well that a single split can take minutes to parse. Large inputs already have
    enough splits and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns while preventing predicate pushdown.

    Catalyst would push a plain filter below the parsing step and inline the parse expression once per
    column reference. A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )
