"""Exact deduplication of long byte substrings using a sparse, distributed suffix array.

Only suffixes starting at the anchors from :mod:`crossline.llm.anchors` are sorted, which still finds every
match. Anchors are counted across the corpus. The text around repeated anchors is partitioned by anchor
and sorted within each partition by :mod:`crossline.llm.suffix_sort`.

An anchor group that is too large for one task, or exceeds its share of the load, is not sorted directly.
Its identical segments are deduplicated in salted groups, and the remaining segments are re-anchored on
longer substrings to split the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossline.llm import arrays
from crossline.llm.anchors import AnchorSelector
from crossline.llm.corpus import get_document_texts, materialise
from crossline.llm.spans import remove_spans
from crossline.operators.skew import find_hot_keys, estimate_partition_size

_SEGMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, offset BIGINT, size BIGINT, key BIGINT, anchors BIGINT"
_SPANS_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT"
_WINDOWS_PER_PIECE = 1 << 17
_ANCHORS_PER_SORT = 4096
_CHOICES_DIVISOR = 8
_FINEST_SPLIT = 32


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 8192
) -> DataFrame:
    """Remove repeated substrings from each document's UTF-8 bytes and return ``doc_id, size, n_removed, removed, text``.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in the input.
    All occurrences are removed, including overlapping ones within a document. Matches never cross document
    boundaries. ``text`` is binary because a removal may split a character, and ``removed`` lists the merged
    spans. ``max_group`` limits the number of suffixes sorted together and does not affect the result.

    Nothing is removed from null, empty or short texts. Long texts are searched in overlapping chunks.
    Identical texts with different ids count as repeats of each other. Empty input returns no rows. See
    :mod:`crossline.llm.corpus` for the handling of null or duplicate ids and extra columns.
    """
    if min_bytes < 1 or max_group < 2:
        raise ValueError("min_bytes must be at least 1, and max_group at least 2")
    texts = get_document_texts(docs).withColumn("text", F.col("text").cast("binary"))
    return remove_spans(
        texts,
        reduce(DataFrame.union, _find_repeated_spans(texts, min_bytes, max_group)),
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield the repeated spans for each anchor length. Identical windows always advance to the next length together."""
    chunks = _split_with_overlap(texts, window_size)
    anchoring = AnchorSelector(window_size, choices=window_size - window_size // 4)
    while True:
        segments = materialise(
            chunks.mapInArrow(partial(_extract_segments, anchoring), _SEGMENTS_SCHEMA),
            "segments",
        )
        anchor_counts = materialise(
            segments.groupBy("key")
            .agg(F.sum("anchors").alias("load"))
            .where("load > 1"),
            "anchors",
        )
        hot_keys = find_hot_keys(anchor_counts, ["key"], weight="load")
        candidates = hot_keys.join(
            segments, anchor_counts, spread_by=["doc_id", "start", "offset"]
        )
        candidates = materialise(
            _join_segment_text(candidates, chunks), "shared", bulky=True
        )
        target_load = estimate_partition_size(
            texts.sparkSession, anchor_counts.agg(F.sum("load")).first()[0] or 0
        )
        max_load = min(max(target_load, max_group // _FINEST_SPLIT, 2), max_group)
        is_oversized = F.col("load") > max_load

        partitioned = (
            candidates.where(~is_oversized)
            .repartition("key")
            .sortWithinPartitions("key")
        )
        yield materialise(
            partitioned.mapInArrow(partial(_sort_groups, anchoring), _SPANS_SCHEMA),
            "repeats",
        )
        if anchor_counts.where(is_oversized).isEmpty():
            return

        flagged_segments = materialise(
            _mark_duplicate_segments(candidates.where(is_oversized), max_load),
            "crowded",
        )
        yield flagged_segments.where("is_copied").select("doc_id", "start", "end")
        chunks = flagged_segments.where(F.col("text").isNotNull()).select(
            "doc_id", "start", "text"
        )
        if anchoring.choices == 1:
            # From this point, a group can only remain oversized because of hash collisions.
            max_group *= 2
        anchoring = AnchorSelector(
            window_size, max(anchoring.choices // _CHOICES_DIVISOR, 1)
        )


def _split_with_overlap(texts: DataFrame, window_size: int) -> DataFrame:
    """Split texts into overlapping ``doc_id, start, text`` chunks so that each window is in exactly one chunk."""
    starts = F.sequence(
        F.lit(0), F.length("text").cast("long") - window_size, F.lit(_WINDOWS_PER_PIECE)
    )
    return (
        texts.where(F.length("text") >= window_size)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "text",
            F.substring(
                "text", F.col("start") + 1, _WINDOWS_PER_PIECE + window_size - 1
            ),
        )
    )


def _join_segment_text(segments: DataFrame, chunks: DataFrame) -> DataFrame:
    segment_list = F.collect_list(
        F.struct("offset", "size", "key", "anchors", "load")
    ).alias("wanted")
    return (
        chunks.join(
            segments.groupBy("doc_id", "start").agg(segment_list), ["doc_id", "start"]
        )
        .select("doc_id", "start", "text", F.inline("wanted"))
        .selectExpr(
            "doc_id",
            "start + offset AS start",
            "substring(text, offset + 1, size) AS text",
            "key",
            "anchors",
            "load",
        )
    )


def _mark_duplicate_segments(segments: DataFrame, max_load: int) -> DataFrame:
    """Flag segments with an exact duplicate in the same salt bucket, keeping the text of only the first."""
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.ceil(F.col("load") / max_load))
    dedup_window = Window.partitionBy("key", salt, "text").orderBy("doc_id", "start")
    is_first = F.lag("start").over(dedup_window).isNull()
    return segments.select(
        "doc_id",
        "start",
        (F.col("start") + F.length("text")).alias("end"),
        (~is_first | F.lead("start").over(dedup_window).isNotNull()).alias("is_copied"),
        F.when(is_first, F.col("text")).alias("text"),
    )


def _extract_segments(
    anchoring: AnchorSelector, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.iter_batch_slices(batches, max_bytes=_WINDOWS_PER_PIECE):
        rows, columns = anchoring.segments(batch["text"])
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ("doc_id", "start")} | columns
        )


def _sort_groups(
    anchoring: AnchorSelector, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_key(batches):
        rows, starts, ends = anchoring.repeated_spans(
            batch["text"], batch["key"].to_numpy()
        )
        offsets = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts + offsets,
                "end": ends + offsets,
            }
        )


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup key-sorted rows into batches of a few thousand anchors without splitting a key across batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        key_starts = np.flatnonzero(arrays.run_start_mask(buffer["key"].to_numpy()))
        anchor_offsets = arrays.sizes_to_offsets(buffer["anchors"].to_numpy())[
            key_starts
        ]
        boundaries = key_starts[
            arrays.run_start_mask(anchor_offsets // _ANCHORS_PER_SORT)
        ]
        yield from (buffer[start:end] for start, end in zip(boundaries, boundaries[1:]))
        buffer = buffer[boundaries[-1] :]
    if buffer is not None:
        yield buffer
