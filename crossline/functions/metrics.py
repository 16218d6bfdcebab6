"""Aggregate expressions for error metrics and status counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mae(error: Column) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def status_counts(*statuses: str, suffix: str = "count") -> list[Column]:
    """Return one row count aggregate per status, with aliases such as ``buy_count``."""
    return [
        F.count_if(F.col("status") == status).alias(f"{status.lower()}_{suffix}")
        for status in statuses
    ]
