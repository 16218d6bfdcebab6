"""Span removal for string and binary text columns."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossline.llm.arrays import iter_batch_slices

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` from each text and return ``doc_id, size, n_removed, removed, text``.

    ``spans`` has columns ``doc_id, start, end`` and may contain overlaps. ``removed`` lists the merged
    spans as offsets into the original text, and ``size`` is the original length. Offsets and lengths
    are in code points if ``text`` is a string, and in bytes if it is binary.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    schema = (
        "doc_id BIGINT, size BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, "
        f"text {texts.schema['text'].dataType.simpleString()}"
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_from_batches, schema
    )


def _remove_spans_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_batch_slices(batches):
        texts = batch["text"].to_pylist()
        merged_spans = [
            _merge_spans(spans or []) for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": [len(text) for text in texts],
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in merged_spans
                ],
                "removed": pa.array(merged_spans, _SPANS_TYPE),
                "text": pa.array(
                    map(_remove_ranges, texts, merged_spans), batch["text"].type
                ),
            }
        )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _remove_ranges(text: str | bytes, runs: list[tuple[int, int]]) -> str | bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(text)]
    return text[:0].join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
