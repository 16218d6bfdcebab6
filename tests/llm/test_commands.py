"""Tests for the corpus CLI commands and named queries, using the shared Spark session."""

from __future__ import annotations

import pytest

from crossline import cli
from crossline.llm import queries
from crossline.llm.__main__ import COMMANDS
from crossline.llm.tokens import Vocabulary
from crossline.plans.catalog import discover_queries
from tests.llm.corpora import write_corpus


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("query --name token_counts --data {data}", "part-*"),
        (
            "export-tokens --documents {data}/documents.parquet --tokenizer {tokenizer}",
            "tokens-*.bin",
        ),
        (
            "pack --documents {data}/documents.parquet --tokenizer {tokenizer} --end-id 0 --capacity 512",
            "part-*",
        ),
    ],
)
def test_command_writes_output(spark, small_dir, tmp_path, monkeypatch, line, written):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    args = [
        arg.format(data=small_dir, tokenizer=Vocabulary.named().path)
        for arg in line.split()
    ]
    cli.main([*args, "--output", str(tmp_path / "output")], COMMANDS)
    assert list((tmp_path / "output").glob(written))


@pytest.mark.parametrize("name", discover_queries([queries]))
def test_query_handles_all_null_columns(spark, tmp_path, name):
    nulls = [None] * 4
    tables = {
        "documents": [(1, *nulls), (2, *nulls)],
        "labels": [(1, None, None)],
        "benchmark": [(None, None)],
    }
    result = discover_queries([queries])[name](spark, write_corpus(tmp_path, **tables))
    assert len(result.collect()) == {"token_counts": 1, "benchmark_leaks": 0}.get(
        name, 2
    )
