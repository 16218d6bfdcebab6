"""Window functions over series too large for one task, computed in consecutive chunks.

Chunk boundaries are taken at regular intervals from an ordered sample of the series. The sample is a
subset of the rows, so the sampled row ``n`` positions before a boundary is at least ``n`` rows before
it in the full series. A chunk that starts reading there has all the overlap its windows need, without
a second pass. Sampling only determines the boundaries; no rows are dropped.

Computing the boundaries and the totals of preceding chunks takes one extra pass each. The rows are
staged before each such pass to avoid recomputing their lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crossline.operators.running import RunningAggregate
from crossline.sources.workspace import stage

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

_CHUNK_COLUMN = "_piece"
_MIN_SAMPLES_PER_CHUNK = 32
_CHUNK_TO_OVERLAP_RATIO = 6


@dataclass(frozen=True)
class HotKeyChunks:
    """The rows of hot keys, processed in chunks of about ``piece_rows`` rows.

    Both broadcast tables have one entry per chunk boundary, and
    :class:`~crossline.operators.skew.HotKeys` limits the number of boundaries.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    piece_rows: int

    @property
    def rows(self) -> DataFrame:
        """The rows without the chunk ID column."""
        return self.frame.drop(_CHUNK_COLUMN)

    def rolling(self, add_columns: WindowStep, before: int, after: int) -> HotKeyChunks:
        """Pad each chunk with rows from adjacent chunks, apply ``add_columns``, then drop the overlap."""
        sort_key = F.struct(*self.order)
        chunk_id = F.col(_CHUNK_COLUMN)
        target_chunks = F.array(
            chunk_id,
            F.when(sort_key >= F.get("_cuts", chunk_id)["overlap_from"], chunk_id + 1),
            F.when(
                sort_key < F.get("_cuts", chunk_id - 1)["overlap_until"], chunk_id - 1
            ),
        )
        padded = (
            self._locate(before, after)
            .withColumns({"_owner": chunk_id, "_readers": target_chunks})
            .drop("_cuts")
            .withColumn(_CHUNK_COLUMN, F.explode_outer("_readers"))
            .where(F.isnotnull(_CHUNK_COLUMN))
        )
        trimmed = add_columns(padded, self._window()).where(
            F.col(_CHUNK_COLUMN) == F.col("_owner")
        )
        return replace(self, frame=trimmed.drop("_owner", "_readers"))

    def running(self, aggregates: Mapping[str, RunningAggregate]) -> HotKeyChunks:
        """Compute running aggregates per chunk and combine them with the totals of preceding chunks."""
        is_chunked = _CHUNK_COLUMN in self.frame.columns
        chunks = (
            stage(self.frame, "pieces")
            if is_chunked
            else self._locate(0, 0).drop("_cuts")
        )
        prefix_totals, _ = _materialize_and_broadcast(
            self._carried_into(chunks, aggregates)
        )
        window, prefix = self._window(), F.col("_earlier")
        combined = (
            chunks.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
            .join(prefix_totals, [*self.keys, _CHUNK_COLUMN], "left")
            .withColumns(
                {
                    name: agg.combine(prefix[name], F.col(name))
                    for name, agg in aggregates.items()
                }
            )
        )
        return replace(self, frame=combined.drop("_earlier"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _CHUNK_COLUMN).orderBy(*self.order)

    def _locate(self, before: int, after: int) -> DataFrame:
        """Add the series' boundaries (``_cuts``) and a chunk ID: the count of boundaries at or before the row."""
        staged = stage(self.rows, "hot-rows")
        boundaries, arrow_table = _materialize_and_broadcast(
            self._cuts(staged, before, after)
        )
        max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py() or 0
        sort_key = F.struct(*self.order)
        chunk_id = F.col(_CHUNK_COLUMN)
        chunked = staged.join(boundaries, list(self.keys), "left").withColumn(
            _CHUNK_COLUMN, F.lit(0)
        )
        # Binary search, unrolled so that it stays inside generated code.
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_id = chunk_id + 2**bit
            reached_boundary = sort_key >= F.get("_cuts", candidate_id - 1)["cut"]
            chunked = chunked.withColumn(
                _CHUNK_COLUMN,
                F.when(reached_boundary, candidate_id).otherwise(chunk_id),
            )
        return chunked

    def _cuts(self, df: DataFrame, before: int, after: int) -> DataFrame:
        samples_per_chunk = max(
            _MIN_SAMPLES_PER_CHUNK, _CHUNK_TO_OVERLAP_RATIO * (before + after)
        )
        rows_per_sample = max(1, self.piece_rows // samples_per_chunk)
        window = Window.partitionBy(*self.keys).orderBy("cut")
        overlap = {
            "overlap_from": F.lag("cut", before).over(window),
            "overlap_until": F.lead("cut", after).over(window),
        }
        return (
            df.where(F.xxhash64(*self.order) % rows_per_sample == 0)
            .select(*self.keys, F.struct(*self.order).alias("cut"))
            .distinct()
            .withColumns({**overlap, "number": F.row_number().over(window)})
            .where(
                (F.col("number") % samples_per_chunk == 0)
                & F.isnotnull("overlap_until")
            )
            .groupBy(*self.keys)
            .agg(F.sort_array(F.collect_list(F.struct("cut", *overlap))).alias("_cuts"))
        )

    def _carried_into(
        self, chunks: DataFrame, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """For each chunk after the first, aggregate all preceding chunks into ``_earlier``."""
        sort_key = F.struct(*self.order)
        totals = chunks.groupBy(*self.keys, _CHUNK_COLUMN).agg(
            *[
                agg.summarise(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        window = Window.partitionBy(*self.keys).orderBy(_CHUNK_COLUMN)

        def aggregate_preceding(name: str, aggregate: RunningAggregate) -> Column:
            total = replace(aggregate, value=F.col(name), include_current=False)
            return total.over(window).alias(name)

        prefix = F.struct(*[aggregate_preceding(*item) for item in aggregates.items()])
        return totals.select(*self.keys, _CHUNK_COLUMN, prefix.alias("_earlier")).where(
            F.col(_CHUNK_COLUMN) > 0
        )


def _materialize_and_broadcast(df: DataFrame) -> tuple[DataFrame, pa.Table]:
    """Collect and broadcast a table with one entry per boundary, so later passes do not recompute it."""
    schema = df.schema.toNullable()
    arrow_table = df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, schema)),
        arrow_table,
    )
