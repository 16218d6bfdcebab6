"""Tests that hot keys are split evenly and that splitting does not change results."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from crossline.operators.asof import asof_join
from crossline.operators.running import (
    running_count,
    running_last,
    running_max,
    running_sum,
)
from crossline.operators.series import Series
from crossline.operators.skew import find_hot_keys, lookup_join, salted_join
from tests.support import assert_same_rows, frame, slot_time

pytestmark = pytest.mark.usefixtures("tiny_pieces")

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key, and half of those share one time."""
    return spark.range(ROWS).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 100)) AS key",
        "if(id % 6 = 0, 500, pmod(hash(id), 1000)) AS time",
        "id",
        "pmod(hash(id, 1), 1000000) AS value",
    )


def assert_split_matches_unsplit(df, transform):
    split = Series.of(df, ["key"], ["time", "id"])
    assert split.hot
    unsplit = Series.bounded(df, ["key"], ["time", "id"])
    assert_same_rows(
        transform(split).frame.collect(), transform(unsplit).frame.collect()
    )


def test_only_keys_exceeding_per_partition_share_are_hot(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert list(hot_keys.rows.values()) == [ROWS // 3]
    assert skewed.where(hot_keys.is_hot()).select("key").distinct().collect() == [
        ("hot",)
    ]
    assert not find_hot_keys(skewed, ["id"])
    assert (
        find_hot_keys(skewed.groupBy("key").count(), ["key"], weight="count")
        == hot_keys
    )


@pytest.mark.parametrize(("before", "after"), [(20, 1), (0, 7), (200, 0), (5000, 5000)])
def test_rolling_windows_span_split_boundaries(skewed, before, after):
    def add_lag_and_lead(df, window):
        lag_id = F.lag("id", before).over(window)
        lead_id = F.lead("id", after).over(window)
        return df.withColumns({"first": lag_id, "last": lead_id})

    assert_split_matches_unsplit(
        skewed, lambda series: series.rolling(add_lag_and_lead, before, after)
    )


def test_running_aggregates_carry_across_splits_including_empty_ones(skewed):
    value = F.col("value")
    assert_split_matches_unsplit(
        skewed,
        lambda series: series.running(
            count=running_count(),
            total=running_sum(value),
            record=running_max(value, include_current=False),
            rare=running_last(F.when(value % 4000 == 0, value)),
        )
        .where(F.col("time") != 500)
        .running(second=running_sum(F.col("count"))),
    )


def test_window_partition_size_is_bounded(skewed):
    def add_partition_size(df, window):
        return df.withColumn(
            "size", F.count("*").over(window.rowsBetween(-(2**63), 2**63))
        )

    series = Series.of(skewed, ["key"], ["time", "id"]).rolling(
        add_partition_size, before=20, after=1
    )
    assert series.frame.agg(F.max("size")).first()[0] < ROWS / 15


def test_heavily_duplicated_rows_are_deduplicated(spark, skewed):
    duplicates_df = spark.range(ROWS).selectExpr(
        "'hot' AS key", "7 AS time", "-1L AS id", "0 AS value"
    )
    series = Series.of(
        skewed.union(skewed).union(duplicates_df), ["key"], ["time", "id"]
    )
    assert series.without_copies().frame.count() == ROWS + 1


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how, join):
    lookup_df = frame(
        spark, [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4)], "key STRING, tag INT"
    )
    joined_df = join(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_finds_nearest_row_and_breaks_ties(spark, forward):
    rng = Random(3)
    left, right = (
        [
            (
                rng.choice("AAAAAAAAAABC" + unmatched_key),
                slot_time(rng.randrange(60)),
                n - 99,
            )
            for n in range(300)
        ]
        for unmatched_key in "LR"
    )

    def find_nearest(key, time):
        candidates = [
            (ts, n)
            for k, ts, n in right
            if k == key and (ts >= time if forward else ts <= time)
        ]
        return (min if forward else max)(candidates, default=(None, None))[1]

    dfs = [
        frame(spark, rows, "key STRING, time TIMESTAMP_NTZ, n BIGINT")
        for rows in (left, right)
    ]
    hot_keys = find_hot_keys(dfs[0], ["key"])
    series = [Series.split(df, ["key"], ["time", "n"], hot_keys) for df in dfs]
    matched_df = asof_join(*series, ["n"], forward).select("n", "match.n")
    assert_same_rows(
        matched_df.collect(), [(n, find_nearest(key, time)) for key, time, n in left]
    )
