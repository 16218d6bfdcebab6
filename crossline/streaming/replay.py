"""Replay a recorded feed through a streaming job to rebuild its tables or test it."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossline.functions.times import epoch_micros
from crossline.settings import require_positive
from crossline.sources.files import Folder
from crossline.streaming.live_job import LiveJob


def replay(feed: DataFrame, job: LiveJob, deliveries: int = 3) -> DataFrame:
    """Replay every row of ``feed``, unchanged and in arrival order, and return the job's result.

    The feed is split into at most ``deliveries`` batches of similar size. Rows with the same arrival
    time stay in the same batch. The job stops after each batch and resumes from its checkpoint for the next.
    """
    require_positive(deliveries=deliveries)
    inbox = Folder(job.spark, job.inbox)
    replay_id = f"replay-{uuid4().hex[:8]}"
    staging_dir = Folder(job.spark, inbox.path(f"_{replay_id}"))
    delivery_col = _delivery_number(feed, job.arrival_column, deliveries)
    feed.withColumn("delivery", delivery_col).write.partitionBy("delivery").parquet(
        staging_dir.location
    )
    for delivery in range(deliveries):
        if staging_dir.has(f"delivery={delivery}"):
            inbox.publish(
                f"_{replay_id}/delivery={delivery}", f"{replay_id}-{delivery}"
            )
            job.catch_up()
    job.finish()
    return job.result()


def _delivery_number(feed: DataFrame, arrival_column: str, deliveries: int) -> Column:
    arrival_micros = epoch_micros(F.col(arrival_column))
    quantiles = [delivery / deliveries for delivery in range(deliveries)]
    lower_bounds = (
        feed.agg(F.percentile_approx(arrival_micros, quantiles, 1000)).first()[0] or []
    )
    return sum(
        ((arrival_micros >= bound).cast("int") for bound in lower_bounds[1:]), F.lit(0)
    )
