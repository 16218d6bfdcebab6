"""Test CLI commands using the shared test SparkSession."""

from __future__ import annotations

import shlex

import pytest

from crossline import cli
from crossline.sources.snapshots import read_history
from tests.support import collect_column, slot_time


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda line: cli.main(
        [arg.format(data=small_dir, out=tmp_path) for arg in shlex.split(line)]
    )


@pytest.mark.parametrize(
    "line",
    [
        "analyze --payloads {data}/quote_payloads.parquet --output {out} --compact --tickers CSTZV4",
        "analyze-csv --table {data}/bar_files.parquet --output {out}",
        "analyze-ticks --ticks {data}/ticks.parquet --output {out} --interval-minutes 5",
        "analyze-watchlists --watchlists {data}/watchlists.parquet --bars {data}/bars.parquet "
        "--output {out}",
        "dashboard --payloads {data}/quote_payloads.parquet --output {out}/o --export {out}/plain",
        "repair --bars {data}/bars.parquet --files {data}/bar_files.parquet --ticks {data}/ticks.parquet "
        "--sessions {data}/market_sessions.parquet --output {out}",
        "validate-bars --bars {data}/bars.parquet --output {out}",
        "quarantine-payloads --payloads {data}/quote_payloads.parquet --output {out}",
        "merge-bars --store {out} --updates {data}/bar_updates.parquet",
        "update-signals --store {out} --bars {data}/bars.parquet --period 5",
        "track-revisions --payloads {data}/quote_payloads.parquet --store {out}",
        "backfill --bars {data}/bars.parquet --runs {data}/job_runs.parquet --output {out}",
        "train --model bad-quotes --bars {data}/bars.parquet --model-path {out}/m --output {out}/o",
        "stream --job silences --inbox {out}/inbox --output {out}/o --finish "
        "--sessions {data}/market_sessions.parquet",
        "query --name latest_status --data {data} --output {out}/o",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output(run, tmp_path, line):
    run(line)
    assert list(tmp_path.rglob("part-*"))


def test_collect_load_history_and_consolidate_end_to_end(
    run, spark, small_dir, tmp_path
):
    payloads = spark.read.parquet(f"{small_dir}/quote_payloads.parquet")
    valid_payload = payloads.orderBy(
        payloads.body.like('{"symbol"%}').desc(), "request_id"
    ).first()
    run(
        f"collect --provider {{data}}/quote_payloads.parquet --tickers {valid_payload.ticker} UNKNOWN "
        f"--run-at '{valid_payload.run_at}' --landing {{out}}/landing --snapshots {{out}}/snapshots"
    )
    run("load-history --snapshots {out}/snapshots --output {out}/history")
    run("consolidate --snapshots {out}/snapshots --output {out}/series")
    assert set(
        collect_column(read_history(spark, f"{tmp_path}/snapshots"), "ticker")
    ) == {valid_payload.ticker}
    assert list((tmp_path / "history").rglob("part-*"))
    assert list((tmp_path / "series").rglob("part-*"))


def test_analyze_csv_reads_input_folder(run, spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "A_1.csv").write_text(
        f"{slot_time(0)},,,,1,\n{slot_time(1)},,,,0.5,\n"
    )
    (tmp_path / "in" / "A_2.csv").write_text(f"{slot_time(1)},,,,2,\n")
    run("analyze-csv --folder {out}/in --output {out}/result")
    signals_df = spark.read.csv(f"{tmp_path}/result/signals.csv", header=True)
    assert collect_column(signals_df, "status") == ["HOLD", "BUY"]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("analyze --payloads {data}/quote_payloads.parquet", "--output"),
        (
            "analyze --payloads {data}/quote_payloads.parquet --output {out} --period 0",
            "period",
        ),
        ("analyze-csv --output {out}", "--folder"),
        ("stream --job silences --inbox {out} --output {out}", "sessions"),
        (
            "stream --job screened-signals --inbox {out} --output {out} --model-path {out}",
            "no quote profiles",
        ),
        (
            "collect --provider x --tickers A --landing {out} --attempts 3 --refusal-wait-seconds 0",
            "refusal_wait",
        ),
        ("query --name nothing --data {data}", "crossover_signals"),
    ],
)
def test_invalid_arguments_exit_with_code_2(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2
    assert complaint in capsys.readouterr().err
