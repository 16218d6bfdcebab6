"""Distributed quote source that maps a DataFrame of requests to a DataFrame of responses."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline import schemas
from crossline.functions.times import time_literal
from crossline.operators.skew import top_n_per_key
from crossline.schemas import RUN_KEY
from crossline.session import session_options
from crossline.settings import SettingsError, require_positive, require_text
from crossline.sources import quote_client
from crossline.sources.quote_client import ProviderConfig
from crossline.sources.tables import read_parquet

ANSWERS = (
    "run_at TIMESTAMP_NTZ, ticker STRING, attempts INT, refusals INT, answered_at TIMESTAMP_NTZ, "
    "body STRING, error STRING"
)

cloudpickle.register_pickle_by_value(quote_client)


def build_requests(
    spark: SparkSession, tickers: Sequence[str], run_at: datetime | str
) -> DataFrame:
    """Build one request row per distinct ticker for a single run."""
    if not tickers:
        raise SettingsError("missing setting: tickers")
    symbols = F.explode(F.lit(sorted(set(tickers))))
    return spark.range(1).select(
        time_literal(run_at).alias("run_at"), symbols.alias("ticker")
    )


def fetch_quotes(requests: DataFrame, provider: ProviderConfig) -> DataFrame:
    """Fetch quotes for each row of ``requests``, which must be unique on ``run_at, ticker``.

    The result has the :data:`ANSWERS` columns plus ``request_id``, so it can be used as a payload table.
    A request that ultimately fails produces a row with ``error`` set and does not affect other requests.
    Every action resends the requests, so write the result under :func:`limit_arrow_batch_size` before reusing it.
    """
    require_text(
        location=provider.location, interval=provider.interval, range=provider.range
    )
    require_positive(
        timeout_seconds=provider.timeout_seconds,
        attempts=provider.attempts,
        refusal_wait_seconds=provider.refusal_wait_seconds,
        requests_per_second=provider.requests_per_second,
        connections=provider.connections,
    )
    request_rows = requests.select(*RUN_KEY)
    if provider.is_remote:
        request_rows = request_rows.repartition(provider.connections, *RUN_KEY)
    else:
        request_rows = request_rows.join(
            _read_recorded_responses(requests.sparkSession, provider),
            list(RUN_KEY),
            "left",
        )
    responses = request_rows.sortWithinPartitions(*RUN_KEY).mapInArrow(
        partial(quote_client.answer_batches, provider), ANSWERS
    )
    return responses.withColumn("request_id", F.xxhash64(*RUN_KEY))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at 1 MiB, so recorded bodies are not sent to Python 10,000 at a time."""
    return session_options(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(quote_client.BATCH_BYTES)},
    )


def _read_recorded_responses(
    spark: SparkSession, provider: ProviderConfig
) -> DataFrame:
    """Return the ordered recorded responses for each run and ticker, up to the attempt limit.

    Simulated throttling generates its own rate limit errors, so only the last response is replayed in that mode.
    """
    payloads = read_parquet(spark, provider.location, schemas.QUOTE_PAYLOADS_SCHEMA)
    sort_order, limit = (
        (F.desc, 1) if provider.throttled_seconds else (F.asc, provider.attempts)
    )
    replay_payloads = top_n_per_key(
        payloads, RUN_KEY, [sort_order("request_id")], limit, "attempt"
    )
    sorted_responses = F.sort_array(
        F.collect_list(F.struct("attempt", "body", "error"))
    )
    return replay_payloads.groupBy(*RUN_KEY).agg(sorted_responses.alias("recorded"))
