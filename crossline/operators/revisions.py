"""Version history (SCD Type 2) of bars revised by later runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from crossline.operators.running import running_sum
from crossline.operators.runs import decode_final_responses, extract_run_bars
from crossline.operators.series import Series
from crossline.operators.skew import find_hot_keys, last_per_key
from crossline.schemas import BAR_COLUMNS, BAR_KEY, RUN_KEY, VALUE_COLUMNS


def compute_version_changes(open_versions: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return the versions created by newer runs and the rows of ``open_versions`` that they close.

    A version starts with the first run that contains a bar and whenever a run's values differ from the
    previous run's, even if they revert to earlier values. It is valid until the next version starts.
    """
    run_bars = last_per_key(
        extract_run_bars(decode_final_responses(payloads)),
        [*RUN_KEY, "datetime"],
        ["bar_no"],
    )
    stored_versions = open_versions.select(
        *BAR_COLUMNS, "valid_from", F.col("version_no").alias("_stored_no")
    )
    timeline = run_bars.select(
        *BAR_COLUMNS, F.col("run_at").alias("valid_from")
    ).unionByName(stored_versions, allowMissingColumns=True)
    values = F.struct(*VALUE_COLUMNS)

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("_differs", ~values.eqNullSafe(F.lag(values).over(window)))

    def add_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead("valid_from").over(window))

    # Detect skew from the payloads: they are cheap to count, and a bar occurs at most once per payload of its ticker.
    hot_keys = find_hot_keys(payloads, ["ticker"])
    versions = (
        Series.split(timeline, BAR_KEY, ["valid_from"], hot_keys)
        .rolling(flag_changes, before=1)
        .where(F.col("_differs"))
        .rolling(add_valid_to, after=1)
        .running(version_no=running_sum(F.coalesce("_stored_no", F.lit(1))))
    )
    return versions.frame.where(
        F.isnull("_stored_no") | F.isnotnull("valid_to")
    ).select(
        *BAR_KEY,
        F.col("version_no").cast("int"),
        *VALUE_COLUMNS,
        "valid_from",
        "valid_to",
    )
