"""Compute global running totals without shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sums(
    df: DataFrame, order: Column, band: Column, sums: Mapping[str, str]
) -> DataFrame:
    """For each ``name: column`` in ``sums``, add ``name`` as the sum of ``column`` over all preceding rows.

    ``order`` must be unique, and ``band`` must bucket it into ordered ranges. Rows are summed within
    each band, so the single-partition window sees only one row per band. ``df`` is read twice.
    """
    banded = df.withColumn("_band", band)
    preceding_bands = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy("_band")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_offsets = (
        banded.groupBy("_band")
        .agg(*[F.sum(column).alias(name) for name, column in sums.items()])
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(preceding_bands)) for name in sums}
        )
    )
    local_sums = {
        name: F.zeroifnull(F.sum(column).over(preceding_rows))
        for name, column in sums.items()
    }
    global_sums = {name: F.col(name) + local_sums[name] for name in sums}
    return banded.join(band_offsets, "_band").withColumns(global_sums).drop("_band")
