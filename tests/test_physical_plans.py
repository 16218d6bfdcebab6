"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from crossline.analytics.backtest import performance
from crossline.analytics.execution import intrabar_crosses
from crossline.jobs.csv_analysis import compute_sorted_signals
from crossline.operators.signals import trade_signals
from crossline.operators.skew import find_hot_keys
from crossline.plans.catalog import discover_queries
from crossline.session import session_options
from crossline.sources.csv_bars import parse_lines
from crossline.sources.tables import read_table
from crossline.sources.workspace import stage


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "crossover_signals",
        "tick_signals",
        "ohlcv_bars",
        "multi_interval_signals",
        "ema_signals",
        "latest_status",
        "recent_alerts",
        "period_sweep",
        "trend_spells",
        "trend_chart_points",
        "signal_round_trips",
        "signal_performance",
        "walk_forward_period",
    ],
)
def test_unskewed_input_uses_one_scan_one_shuffle_and_no_python_udfs(plan_of, name):
    operators = extract_operators(plan_of(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not re.search("Python|Pandas|Arrow", " ".join(operators))


@pytest.mark.parametrize(
    "name", ["crossover_signals", "period_sweep", "signal_performance"]
)
def test_all_windows_share_one_sort(plan_of, name):
    assert extract_operators(plan_of(name)).count("Sort") == 1


def test_csv_signals_are_ordered_with_one_shuffle_and_one_sort(
    spark, small_dir, capsys
):
    lines_df = stage(parse_lines(read_table(spark, small_dir, "bar_files")), "lines")
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        signals_df = compute_sorted_signals(lines_df)
        signals_df.explain("formatted")
        keys = [(row.ticker, row.datetime) for row in signals_df.collect()]
    operators = extract_operators(capsys.readouterr().out)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert keys == sorted(set(keys))


def test_unused_columns_are_pruned(plan_of):
    columns = "bar_id:bigint,ticker:string,datetime:timestamp_ntz,close:double"
    assert f"ReadSchema: struct<{columns}>" in plan_of("trend_series")


def test_lookback_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(datetime", plan_of("lookback_signals")
    )


def test_latest_status_applies_window_group_limit_before_shuffle(plan_of):
    operators = extract_operators(plan_of("latest_status"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["parse_quotes", "run_error_metrics", "run_ledger", "fetch_outages"]
)
def test_well_formed_body_is_parsed_once(plan_of, name):
    assert (
        plan_of(name).count(
            "from_json(StructField(values,ArrayType(StructType(StructField(hist"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["alert_first_trade", "intrabar_crosses", "missing_bars"]
)
def test_time_range_queries_avoid_nested_loop_and_cartesian_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian", plan_of(name))


@pytest.mark.usefixtures("tiny_pieces")
@pytest.mark.parametrize(
    ("compute", "tables"),
    [
        (performance, ["bars"]),
        (trade_signals, ["ticks"]),
        (intrabar_crosses, ["bars", "ticks"]),
    ],
)
def test_table_with_hot_key_is_scanned_three_times(spark, awkward_dir, compute, tables):
    def with_row_counter(df, counter):
        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    input_dfs = [read_table(spark, awkward_dir, name) for name in tables]
    counters = [spark.sparkContext.accumulator(0) for _ in tables]
    assert find_hot_keys(input_dfs[-1], ["ticker"])
    compute(*map(with_row_counter, input_dfs, counters)).collect()
    assert [counter.value for counter in counters] == [
        3 * df.count() for df in input_dfs
    ]


@pytest.mark.usefixtures("tiny_pieces")
def test_hot_key_filter_is_pushed_down(spark, awkward_dir, capsys):
    bars_df = read_table(spark, awkward_dir, "bars")
    bars_df.where(find_hot_keys(bars_df, ["ticker"]).is_hot()).explain("formatted")
    assert re.search(r"PushedFilters: .*ticker, ?\[?BUSY3", capsys.readouterr().out)
