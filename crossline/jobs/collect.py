"""Ingest quote payloads into a landing table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.operators.skew import top_n_per_key
from crossline.settings import require_text
from crossline.sources.quote_client import RATE_LIMITED, ProviderConfig
from crossline.sources.quotes import ANSWERS, fetch_quotes, limit_arrow_batch_size
from crossline.sources.tables import read_runs, overwrite_run_partitions
from crossline.sources.workspace import stage

log = logging.getLogger(__name__)

_MAX_LOGGED_TICKERS = 20


def collect_quotes(
    requests: DataFrame, provider: ProviderConfig, landing: str
) -> DataFrame:
    """Write one response per ``run_at, ticker`` in ``requests`` and return the full landing table.

    A rerun overwrites only its own partition. Logs each run's rate-limit count and a sample of the
    tickers that exhausted their retries as a result; :func:`given_up` returns the full list.
    """
    require_text(landing=landing)
    # Stage the responses so that downstream recomputation does not call the provider again.
    with limit_arrow_batch_size(requests.sparkSession):
        responses = stage(fetch_quotes(requests, provider), "answers")
    overwrite_run_partitions(responses, landing)
    for run in (
        build_refusal_report(responses)
        .where("refusal_count > 0")
        .orderBy("run_at")
        .collect()
    ):
        log.warning(
            "run %s was refused %d times and gave up %d tickers, among them %s", *run
        )
    return read_runs(requests.sparkSession, landing, f"request_id BIGINT, {ANSWERS}")


def given_up(responses: DataFrame) -> DataFrame:
    """Return ``run_at, ticker`` for requests that were still rate-limited on their final attempt."""
    return responses.where(F.col("error") == RATE_LIMITED).select("run_at", "ticker")


def build_refusal_report(responses: DataFrame) -> DataFrame:
    """Return ``run_at, refusal_count, given_up_count`` per run, with the first few tickers that exhausted retries."""
    counts = responses.groupBy("run_at").agg(
        F.sum("refusals").alias("refusal_count"),
        F.count_if(F.col("error") == RATE_LIMITED).alias("given_up_count"),
    )
    failed_sample = top_n_per_key(
        given_up(responses), ["run_at"], [F.asc("ticker")], _MAX_LOGGED_TICKERS, "place"
    )
    tickers_by_run = failed_sample.groupBy("run_at").agg(
        F.sort_array(F.collect_list("ticker")).alias("first_given_up")
    )
    return counts.join(tickers_by_run, "run_at", "left").withColumn(
        "first_given_up", F.coalesce("first_given_up", F.array())
    )
