"""Base classes for streaming jobs: file source, trigger and exactly-once output."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crossline.functions.times import time_literal
from crossline.settings import require_positive, require_text
from crossline.sources.files import Folder
from crossline.sources.table_set import DraftVersion, TableSet
from crossline.sources.tables import empty_dataframe
from crossline.sources.workspace import short_lived_stages

log = logging.getLogger(__name__)


class LiveJob(ABC):
    """Base class for streaming jobs that read Parquet files as they land in ``inbox``.

    Stage multi-file deliveries in a directory prefixed with ``_`` and then rename it, so that the files
    become visible atomically. The checkpoint is stored inside ``output`` and must be kept with it.
    """

    input_schema: str
    arrival_column: str = "received_at"

    def __init__(self, spark: SparkSession, inbox: str, output: str) -> None:
        require_text(inbox=inbox, output=output)
        self.spark = spark
        self.inbox = inbox
        self.output = output

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 hour"``, or with ``availableNow`` if omitted."""
        Folder(self.spark, self.inbox).create()
        source = self.spark.readStream.schema(self.input_schema).parquet(
            self.inbox, recursiveFileLookup=True
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            source.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all input that arrived since the last checkpoint, blocking until done."""
        self.start().awaitTermination()

    def finish(self) -> None:
        """Signal the end of the input so that jobs can flush any buffered results."""

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch. After a failure, the same batch is retried with the same ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has produced so far."""


class TableJob(LiveJob):
    """Base class for jobs that commit their output and state tables together once per micro-batch.

    Moving average state is only a few rows per ticker. Storing it in a table lets each micro-batch
    reuse the batch operators, which spread a hot ticker across many tasks. A per-key stateful
    function would have to sort all of that ticker's rows in a single task.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, output: str, **settings: int
    ) -> None:
        super().__init__(spark, inbox, output)
        require_positive(**settings)
        self.tables = TableSet(spark, output)
        self._settings = settings

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tables.current().notes.get("batch_id", -1):
            log.info("batch %d was published before the last stop", batch_id)
            return
        with short_lived_stages(self.spark), self.tables.update() as draft:
            draft.keep_settings(**self._settings)
            draft.notes["batch_id"] = batch_id
            self.update(batch, draft)

    @abstractmethod
    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        """Apply one micro-batch to the tables in ``draft``."""


class WatermarkedJob(TableJob):
    """Base class for jobs that read a feed in arrival order and finalize results as the watermark advances.

    The watermark is the maximum ``received_at`` seen so far. More rows with that exact timestamp may
    still arrive. Older rows are assumed to be redeliveries and cannot change finalized results. Their
    count is logged and accumulated in ``draft.notes["behind_clock"]``.
    """

    def update(self, batch: DataFrame, draft: DraftVersion) -> None:
        received_at = F.col("received_at")
        prev_watermark = time_literal(draft.notes.get("clock"))
        late_count, watermark = batch.agg(
            F.count_if(received_at < prev_watermark),
            _advance_watermark(F.max(received_at), draft),
        ).first()
        draft.notes["behind_clock"] = draft.notes.get("behind_clock", 0) + late_count
        if late_count:
            log.warning(
                "%d rows were received before %s and are delivered only now",
                late_count,
                draft.notes["clock"],
            )
        self._move_clock(batch, draft, watermark)

    def finish(self) -> None:
        with self.tables.update() as draft:
            draft.keep_settings(**self._settings)
            empty_batch = empty_dataframe(self.spark, self.input_schema)
            watermark = (
                self.all_final_at(draft)
                .toDF("time")
                .select(_advance_watermark(F.col("time"), draft))
                .first()[0]
            )
            self._move_clock(empty_batch, draft, watermark)

    @abstractmethod
    def advance(
        self,
        batch: DataFrame,
        draft: DraftVersion,
        prev_watermark: Column,
        watermark: Column,
    ) -> None:
        """Process ``batch`` and emit the results finalized between ``prev_watermark`` and ``watermark``."""

    @abstractmethod
    def all_final_at(self, draft: DraftVersion) -> DataFrame:
        """Return a single row with the watermark at which all pending results become final."""

    def _move_clock(
        self, batch: DataFrame, draft: DraftVersion, watermark: str | None
    ) -> None:
        prev_watermark = time_literal(draft.notes.get("clock"))
        draft.notes["clock"] = watermark
        self.advance(batch, draft, prev_watermark, time_literal(watermark))


def _advance_watermark(timestamp: Column, draft: DraftVersion) -> Column:
    """Return the later of ``timestamp`` and the stored watermark as a string, keeping the watermark monotonic."""
    return F.greatest(timestamp, time_literal(draft.notes.get("clock"))).cast("string")
