"""Poll the quote provider for all watched tickers to feed the run-based streaming jobs."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from crossline import schemas
from crossline.functions.times import RUN_STAMP_FORMAT, time_literal
from crossline.operators.watchlists import get_watched_tickers
from crossline.settings import require_text
from crossline.sources.files import Folder
from crossline.sources.quote_client import ProviderConfig
from crossline.sources.quotes import fetch_quotes, limit_arrow_batch_size
from crossline.sources.tables import read_parquet

log = logging.getLogger(__name__)


class QuotePoller:
    """Write one run of quote payloads to ``inbox`` per poll.

    Watchlists are reloaded on every poll, and tickers are deduplicated across them before fetching.
    Requests respect the rate limit configured in ``provider``.
    """

    def __init__(
        self, spark: SparkSession, watchlists: str, provider: ProviderConfig, inbox: str
    ) -> None:
        require_text(watchlists=watchlists, inbox=inbox)
        self._spark = spark
        self._watchlists = watchlists
        self._provider = provider
        self._inbox = Folder(spark, inbox)

    def poll(self, run_at: datetime) -> str:
        """Fetch and publish the run starting at ``run_at`` (UTC) unless it already exists, and return its path."""
        run_dir = f"run-{run_at:{RUN_STAMP_FORMAT}}"
        if not self._inbox.has(run_dir):
            watchlists = read_parquet(
                self._spark, self._watchlists, schemas.WATCHLISTS_SCHEMA
            )
            requests = get_watched_tickers(watchlists).withColumn(
                "run_at", time_literal(run_at)
            )
            staging_dir = f"_{run_dir}-{uuid4().hex[:8]}"
            with limit_arrow_batch_size(self._spark):
                fetch_quotes(requests, self._provider).write.parquet(
                    self._inbox.path(staging_dir)
                )
            self._inbox.publish(staging_dir, run_dir)
            log.info("delivered %s", self._inbox.path(run_dir))
        return self._inbox.path(run_dir)

    def start(self, every: str = "1 hour") -> StreamingQuery:
        """Poll immediately and then at each multiple of ``every``. Missed polls are not backfilled."""
        trigger_stream = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        return (
            trigger_stream.writeStream.foreachBatch(
                lambda batch, batch_id: self.poll(utc_now())
            )
            .option("checkpointLocation", self._inbox.path("_poller"))
            .trigger(processingTime=every)
            .start()
        )


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime truncated to seconds, as used to identify runs."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
